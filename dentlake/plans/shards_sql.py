"""DuckDB SQL stating what the shard bookkeeping queries return, used to test them."""

from __future__ import annotations

from dentlake.schema import CSV_COLUMNS

MISSING_SHARDS = """
SELECT shard_id, min(shard_file) AS shard_file, min(listed_at) AS first_listed, count(*) AS entries
FROM shard_listing
WHERE shard_id NOT IN (SELECT shard_id FROM damage_raw UNION SELECT shard_id FROM shard_lines)
GROUP BY shard_id
"""

SHARDS_TO_RESUME = """
SELECT l.shard_id, l.shard_file, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM (SELECT shard_id, min(shard_file) AS shard_file FROM shard_listing GROUP BY shard_id) l
LEFT JOIN (
  SELECT shard_id, count(*) AS attempts, arg_max(status, attempt) AS last_status,
         bool_or(status = 'ok') AS landed
  FROM landing_log GROUP BY shard_id
) a ON l.shard_id = a.shard_id
WHERE NOT coalesce(a.landed, FALSE)
"""

ROW_RECONCILIATION = """
SELECT l.shard_id, l.shard_file, l.declared_rows, coalesce(d.landed_rows, 0) AS landed_rows, w.written_rows,
       coalesce(l.declared_rows = coalesce(d.landed_rows, 0), TRUE)
         AND coalesce(w.written_rows = coalesce(d.landed_rows, 0), TRUE) AS consistent
FROM (SELECT shard_id, min(shard_file) AS shard_file,
             arg_max(declared_rows, (listed_at, declared_rows)) AS declared_rows
      FROM shard_listing GROUP BY shard_id) l
LEFT JOIN (SELECT shard_id, count(*) AS landed_rows FROM damage_raw GROUP BY shard_id) d ON l.shard_id = d.shard_id
LEFT JOIN (SELECT shard_id, arg_max(rows_written, (attempt, run_id)) AS written_rows
           FROM landing_log WHERE status = 'ok' GROUP BY shard_id) w ON l.shard_id = w.shard_id
"""

LANDING_ATTEMPTS = f"""
WITH wanted AS (
  SELECT shard_id FROM shard_listing WHERE shard_id NOT IN (SELECT shard_id FROM landing_log WHERE status = 'ok')
  UNION SELECT shard_id FROM delivery_lines
), text AS (
  SELECT * FROM delivery_lines
  UNION ALL SELECT * FROM shard_lines WHERE shard_id NOT IN (SELECT shard_id FROM delivery_lines)
), counts AS (
  SELECT shard_id, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS rows_written,
         coalesce(bool_or(line = '{",".join(CSV_COLUMNS)}') FILTER (WHERE line_no = 1), FALSE) AS header_ok,
         count(*) FILTER (WHERE line_no > 1 AND line <> ''
                          AND len(string_split(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',')) <> 28) AS ragged_lines
  FROM text GROUP BY shard_id
)
SELECT shard_id, coalesce((SELECT max(attempt) FROM landing_log l WHERE l.shard_id = w.shard_id), 0) + 1 AS attempt,
       CASE WHEN c.header_ok IS NULL THEN 'failed' ELSE 'ok' END AS status, c.rows_written, c.header_ok, c.ragged_lines
FROM wanted w LEFT JOIN counts c USING (shard_id)
"""
