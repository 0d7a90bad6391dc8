"""DuckDB SQL stating what the merges of arrived shards return, used to test them.

After a merge, every output equals the batch computation over the union of
the landed rows and the records of the arrived shard text.
"""

from __future__ import annotations

from dentlake.operators.cleaning_sql import CSV_LIST, cleansed_rows_sql
from dentlake.operators.reporting_sql import damage_report_sql, top_ten_sql
from dentlake.schema import REPORT_YEAR
from dentlake.sources.shard_text_sql import shard_records_sql

UNION_OF_LANDED_AND_ARRIVED = (
    f"(SELECT {CSV_LIST} FROM damage_raw UNION ALL SELECT {CSV_LIST} FROM ({shard_records_sql()}))"
)

CLEANSED_ROWS_OF_UNION = cleansed_rows_sql(UNION_OF_LANDED_AND_ARRIVED)

REPORT_OF_UNION = damage_report_sql(CLEANSED_ROWS_OF_UNION)

TOP_TEN_OF_2016_OF_UNION = top_ten_sql(REPORT_OF_UNION, where=f"build_year = {REPORT_YEAR}")

# Delivered shards replace their landed rows.
_WITH_DELIVERY = f"""(
  SELECT {CSV_LIST} FROM damage_raw WHERE shard_id NOT IN (SELECT shard_id FROM delivery_lines)
  UNION ALL SELECT {CSV_LIST} FROM ({shard_records_sql('delivery_lines')})
)"""

REPORT_WITH_DELIVERY = damage_report_sql(cleansed_rows_sql(_WITH_DELIVERY))
