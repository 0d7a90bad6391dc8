"""DuckDB SQL stating what the audit operators return, used to test them."""

from __future__ import annotations

from dentlake.operators.cleaning_sql import (
    CSV_LIST,
    WHITESPACE_SQL,
    RAW_COLUMNS,
    lenient_double_sql,
    lenient_int_sql,
    normalize_label_sql,
    null_count_sql,
    strip_spaces_and_dots_sql,
    strip_symbols_sql,
)
from dentlake.schema import NULL_THRESHOLD

_LABELS = "(SELECT make AS value FROM damage_raw UNION SELECT model FROM damage_raw)"

LABELS_STRIPPED_OF_SPACES_AND_DOTS = f"SELECT value, {strip_spaces_and_dots_sql('value')} AS result FROM {_LABELS}"
LABELS_LOWERCASED = f"SELECT value, lower(value) AS result FROM {_LABELS}"
LABELS_STRIPPED_OF_SYMBOLS = f"SELECT value, {strip_symbols_sql('value')} AS result FROM {_LABELS}"
LABELS_NORMALIZED = f"SELECT value, {normalize_label_sql('value')} AS result FROM {_LABELS}"
YEARS_AS_INT = f"SELECT value, {lenient_int_sql('value')} AS result FROM (SELECT DISTINCT build_year AS value FROM damage_raw)"
AMOUNTS_AS_DOUBLE = f"SELECT value, {lenient_double_sql('value')} AS result FROM (SELECT DISTINCT amount_damage AS value FROM damage_raw)"

LABEL_SPELLINGS = f"""
SELECT * FROM (
  SELECT {normalize_label_sql('make')} AS norm_make, {normalize_label_sql('model')} AS norm_model,
         make AS raw_make, model AS raw_model, count(*) AS rows
  FROM damage_raw GROUP BY make, model
) WHERE norm_make <> '' AND norm_model <> ''
"""

_BLANK = r"^[\t\n\x0B\f\r ]*$"

COLUMN_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    + (
        f"count(*) FILTER (WHERE regexp_full_match({c}, '{_BLANK}')) AS empty_rows"
        if c not in ("shard_id", "landed_at")
        else "0::BIGINT AS empty_rows"
    )
    + " FROM damage_raw"
    for c in RAW_COLUMNS
)

DUPLICATE_GROUPS = f"""
SELECT {CSV_LIST}, count(*) AS copies, count(DISTINCT shard_id) AS shards
FROM damage_raw GROUP BY ALL HAVING count(*) >= 2
"""

SHARD_ROW_COUNTS = f"""
SELECT shard_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {CSV_LIST} FROM damage_raw r WHERE r.shard_id IS NOT DISTINCT FROM s.shard_id)) AS distinct_rows,
       count(*) FILTER (WHERE {null_count_sql()} > {NULL_THRESHOLD}) AS sparse_rows
FROM damage_raw s GROUP BY shard_id
"""

REJECTED_BY_REASON = f"""
WITH d AS (SELECT DISTINCT {CSV_LIST} FROM damage_raw),
r AS (
  SELECT CASE
    WHEN {null_count_sql()} > {NULL_THRESHOLD} THEN 'too_many_nulls'
    WHEN NOT coalesce({normalize_label_sql('make')} <> '' AND {normalize_label_sql('model')} <> '' AND build_year <> '', FALSE)
      THEN 'empty_label_or_year'
    WHEN coalesce({lenient_int_sql('build_year')} < 1990, TRUE) THEN 'old_or_bad_year'
  END AS reason FROM d
)
SELECT 'duplicate' AS reason, (SELECT count(*) FROM damage_raw) - (SELECT count(*) FROM d) AS removed_rows
UNION ALL SELECT 'too_many_nulls', count(*) FILTER (WHERE reason = 'too_many_nulls') FROM r
UNION ALL SELECT 'empty_label_or_year', count(*) FILTER (WHERE reason = 'empty_label_or_year') FROM r
UNION ALL SELECT 'old_or_bad_year', count(*) FILTER (WHERE reason = 'old_or_bad_year') FROM r
"""

_REPORTED_DATE = r"""CASE
  WHEN regexp_matches(reported_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]') THEN try_strptime(substr(reported_at, 1, 10), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(reported_at, '%d/%m/%Y')::DATE
END"""

LATE_ROWS_PER_SHARD = f"""
SELECT shard_id, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', {_REPORTED_DATE}, landed_at::DATE) >= 30) AS late_rows,
       count(*) FILTER (WHERE reported_at IS NULL) AS missing_reported_at,
       count(*) FILTER (WHERE reported_at IS NOT NULL AND ({_REPORTED_DATE}) IS NULL) AS unreadable_reported_at,
       max(date_diff('day', {_REPORTED_DATE}, landed_at::DATE))::INTEGER AS max_days_late
FROM damage_raw GROUP BY shard_id
"""

COUNTRY_SPELLING_VARIANTS = f"""
WITH s AS (SELECT country AS raw_country, count(*) AS rows FROM damage_raw WHERE country IS NOT NULL GROUP BY country),
k AS (SELECT upper(trim(raw_country, {WHITESPACE_SQL})) AS country_key, raw_country, rows FROM s)
SELECT country_key, raw_country, rows FROM k
WHERE country_key IN (SELECT country_key FROM k GROUP BY country_key HAVING count(*) > 1)
"""
