"""DuckDB SQL stating what landing gzip shards returns, used to test it."""

from __future__ import annotations

# Records landed per arrived shard: its non-empty lines after the header.
LANDED_ROWS_PER_SHARD = """
SELECT s.shard_id, n.shard_file, count(*) FILTER (WHERE s.line_no > 1 AND s.line <> '') AS landed_rows
FROM shard_lines s
JOIN (SELECT DISTINCT shard_id, shard_file FROM shard_listing) n ON s.shard_id = n.shard_id
GROUP BY s.shard_id, n.shard_file
"""
