"""DuckDB SQL stating what the ranking over time and its evidence hold, used to test them."""

from __future__ import annotations

from dentlake.operators.cleaning_sql import CLEANSED_ROWS, CSV_LIST, amount_or_zero_sql, cleansed_rows_sql, lenient_double_sql
from dentlake.operators.reporting_sql import TOP_TEN_OF_2016, damage_report_sql, top_ten_sql
from dentlake.schema import REPORT_YEAR

#: A run takes place at 09:30 and sees the rows landed until then.
RUNS = """
SELECT DISTINCT CASE WHEN CAST(landed_at AS TIME) <= TIME '09:30:00' THEN CAST(landed_at AS DATE)
                     ELSE CAST(landed_at AS DATE) + 1 END AS run_date
FROM damage_raw
"""


def ranking_of_run_sql(run_date: str) -> str:
    """The ranking over the rows that the run of a day (YYYY-MM-DD) sees, computed afresh."""
    seen = f"(SELECT {CSV_LIST} FROM damage_raw WHERE landed_at <= TIMESTAMP '{run_date} 09:30:00')"
    ranking = top_ten_sql(damage_report_sql(cleansed_rows_sql(seen)), where=f"build_year = {REPORT_YEAR}")
    return f"SELECT DATE '{run_date}' AS run_date, * FROM ({ranking})"


EVIDENCE = f"""
SELECT c.country, r.damage_rank_in_year_country, c.make, c.model, r.avg_amount_damage,
       c.damage_id, c.vehicle_id, c.reported_at, {amount_or_zero_sql(f"({lenient_double_sql('amount_damage')})")} AS counted_amount
FROM ({CLEANSED_ROWS}) c JOIN ({TOP_TEN_OF_2016}) r
  ON c.build_year = r.build_year AND c.country IS NOT DISTINCT FROM r.country AND c.make = r.make AND c.model = r.model
"""
