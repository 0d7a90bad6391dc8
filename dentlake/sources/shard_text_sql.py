"""DuckDB SQL stating what the shard-text readers return, used to test them.

Fields are split with a regular expression: a field is either a quoted run
(with doubled quotes inside) or text up to the next comma.
"""

from __future__ import annotations

from dentlake.schema import CSV_COLUMNS

_FIELD = r"""(?:^|,)("(?:[^"]|"")*"|[^,]*)"""


def _field(i: int) -> str:
    f = f"f[{i}]"
    return (
        f"CASE WHEN {f} IS NULL OR {f} = '' OR {f} = '\"\"' THEN NULL "
        f"WHEN starts_with({f}, '\"') AND ends_with({f}, '\"') AND length({f}) >= 2 "
        f"THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END"
    )


def shard_records_sql(lines: str = "shard_lines") -> str:
    """Records of the data lines of ``lines``: shard_id, line_no and the 28 values."""
    cols = ",\n       ".join(f"{_field(i + 1)} AS {c}" for i, c in enumerate(CSV_COLUMNS))
    return f"""
SELECT shard_id, line_no,
       {cols}
FROM (SELECT shard_id, line_no, regexp_extract_all(line, '{_FIELD}', 1) AS f
      FROM {lines} WHERE line_no > 1 AND line <> '')
"""


SHARD_RECORDS = shard_records_sql()

RAGGED_LINES = """
SELECT shard_id, line_no, fields FROM (
  SELECT shard_id, line_no,
         (length(regexp_replace(line, '"[^"]*("|$)', '', 'g'))
          - length(replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',', '')) + 1)::INTEGER AS fields
  FROM shard_lines WHERE line_no > 1 AND line <> ''
) WHERE fields <> 28
"""

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in CSV_COLUMNS) + "]"

HEADER_CHECK = f"""
SELECT shard_id, first_mismatch IS NULL AS header_ok, first_mismatch FROM (
  SELECT shard_id,
         list_min(list_filter(range(1, greatest(len(h), 28) + 1),
                  lambda i: h[i] IS DISTINCT FROM {_EXPECTED}[i]))::INTEGER AS first_mismatch
  FROM (SELECT shard_id, string_split(line, ',') AS h FROM shard_lines WHERE line_no = 1)
)
"""
