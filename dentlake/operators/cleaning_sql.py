"""DuckDB SQL stating what the cleaning operators return, used to test them.

The statements read the tables as views named after them (``damage_raw`` and
so on).  The fragments below spell the cleansing rules in DuckDB's dialect.
"""

from __future__ import annotations

from dentlake.functions.labels import WHITESPACE
from dentlake.schema import CSV_COLUMNS, MIN_BUILD_YEAR, NULL_THRESHOLD

RAW_COLUMNS = (*CSV_COLUMNS, "shard_id", "landed_at")
CSV_LIST = ", ".join(CSV_COLUMNS)

# The whitespace set as a DuckDB string expression.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"
ASCII_PAD = r"[ \t\n\x0B\f\r]*"


def null_count_sql(columns=CSV_COLUMNS) -> str:
    """Number of null columns, as an int."""
    return "(" + " + ".join(f"({c} IS NULL)::INTEGER" for c in columns) + ")"


def strip_spaces_and_dots_sql(x: str) -> str:
    return f"replace(replace(trim({x}, {WHITESPACE_SQL}), '.', ''), ' ', '')"


def strip_symbols_sql(x: str) -> str:
    return rf"regexp_replace({x}, '[^A-Za-z0-9+ \t\n\x0B\f\r]', '', 'g')"


def normalize_label_sql(x: str) -> str:
    return strip_symbols_sql(f"lower({strip_spaces_and_dots_sql(x)})")


def lenient_int_sql(x: str) -> str:
    return rf"TRY_CAST(regexp_extract({x}, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)"


def lenient_double_sql(x: str) -> str:
    number = ASCII_PAD + r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + ASCII_PAD
    return (
        f"CASE WHEN regexp_full_match({x}, '{number}') "
        f"THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) "
        f"WHEN regexp_full_match({x}, '(?i){ASCII_PAD}[+-]?nan{ASCII_PAD}') THEN 'NaN'::DOUBLE "
        rf"WHEN regexp_full_match({x}, '(?i){ASCII_PAD}\+?infinity{ASCII_PAD}') THEN 'Infinity'::DOUBLE "
        f"WHEN regexp_full_match({x}, '(?i){ASCII_PAD}-infinity{ASCII_PAD}') THEN '-Infinity'::DOUBLE END"
    )


def amount_or_zero_sql(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan({x}) THEN 0.0 ELSE ({x}) END)"


def cleansed_rows_sql(source: str = "damage_raw") -> str:
    """Cleansed rows of ``source`` (a table or parenthesised query with the CSV columns)."""
    return f"""
SELECT * REPLACE ({lenient_int_sql('build_year')} AS build_year)
FROM (
  SELECT * REPLACE ({normalize_label_sql('make')} AS make, {normalize_label_sql('model')} AS model)
  FROM (SELECT *, {null_count_sql()} AS numNulls FROM (SELECT DISTINCT {CSV_LIST} FROM {source}) d) c
  WHERE numNulls <= {NULL_THRESHOLD}
) n
WHERE make <> '' AND model <> '' AND build_year <> ''
  AND {lenient_int_sql('build_year')} >= {MIN_BUILD_YEAR}
"""


CLEANSED_ROWS = cleansed_rows_sql()

DISTINCT_RAW_ROWS = "SELECT DISTINCT * FROM damage_raw"

RAW_ROWS_WITH_NULL_COUNT = f"SELECT *, {null_count_sql(RAW_COLUMNS)} AS numNulls FROM damage_raw"

RAW_ROWS_WITHIN_NULL_THRESHOLD = (
    f"SELECT * FROM ({RAW_ROWS_WITH_NULL_COUNT}) WHERE numNulls <= {NULL_THRESHOLD}"
)

RAW_ROWS_BY_NULL_COUNT = f"""
SELECT damage_id, shard_id, landed_at, numNulls,
       row_number() OVER (ORDER BY numNulls DESC, damage_id ASC NULLS FIRST,
                          landed_at ASC NULLS FIRST) AS sort_position
FROM ({RAW_ROWS_WITH_NULL_COUNT})
"""

RAW_ROWS_WITH_LABELS_AND_YEAR = """
SELECT * FROM damage_raw
WHERE make <> '' AND model <> '' AND build_year <> ''
"""

RAW_ROWS_FROM_MIN_YEAR = f"""
SELECT * REPLACE ({lenient_int_sql('build_year')} AS build_year) FROM damage_raw
WHERE {lenient_int_sql('build_year')} >= {MIN_BUILD_YEAR}
"""

FILLED_AMOUNTS = f"""
SELECT damage_id, shard_id, landed_at, {amount_or_zero_sql(lenient_double_sql('amount_damage'))} AS amount_damage
FROM damage_raw
"""

SPARSE_DISTINCT_ROWS = f"""
SELECT * FROM (SELECT *, {null_count_sql()} AS numNulls FROM (SELECT DISTINCT {CSV_LIST} FROM damage_raw))
WHERE numNulls > {NULL_THRESHOLD}
"""

CLEANSE_COUNTS = f"""
SELECT (SELECT count(*) FROM damage_raw) AS rows_read,
       (SELECT count(*) FROM damage_raw) - (SELECT count(*) FROM (SELECT DISTINCT {CSV_LIST} FROM damage_raw)) AS duplicates_removed,
       (SELECT count(*) FROM ({CLEANSED_ROWS})) AS rows_kept
"""

CLEANSED_ROWS_OF_2016 = f"SELECT * FROM ({CLEANSED_ROWS}) WHERE build_year = 2016"
