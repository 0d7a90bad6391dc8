"""DuckDB SQL stating what the report and ranking operators return, used to test them."""

from __future__ import annotations

from dentlake.operators.cleaning_sql import (
    CLEANSED_ROWS,
    amount_or_zero_sql,
    cleansed_rows_sql,
    lenient_double_sql,
)
from dentlake.schema import PREVIEW_ROWS, REPORT_YEAR, TOP_N


_TRIMMED = "trim(amount_damage, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def report_sums_sql(cleansed: str) -> str:
    """Per-group totals of a cleansed rows query: exact decimal sum, double sum and counts."""
    amount = lenient_double_sql("amount_damage")
    missing = f"(({amount}) IS NULL OR isnan({amount}))"
    exact = f"(CASE WHEN {missing} THEN 0::DECIMAL(38,12) ELSE TRY_CAST({_TRIMMED} AS DECIMAL(38,12)) END)"
    finite = f"(NOT {missing} AND NOT isinf({amount}))"
    inexact = f"({finite} AND coalesce(CAST(CAST({exact} AS VARCHAR) AS DOUBLE) <> ({amount}), TRUE))"
    return f"""
SELECT build_year, country, make, model,
       sum(CASE WHEN NOT {inexact} AND ({missing} OR {finite}) THEN {exact} END) AS exact_sum,
       sum({amount_or_zero_sql(amount)}) AS amount_sum,
       count(*) AS report_rows,
       count(*) FILTER (WHERE {missing}) AS missing_amounts,
       count(*) FILTER (WHERE ({amount}) = 'Infinity'::DOUBLE) AS plus_infinite,
       count(*) FILTER (WHERE ({amount}) = '-Infinity'::DOUBLE) AS minus_infinite,
       count(*) FILTER (WHERE {inexact}) AS inexact_amounts
FROM ({cleansed}) GROUP BY build_year, country, make, model
"""


# The exact sum divided by the row count, rounded half away from zero to 12
# places, then read as a double (a correctly rounded text-to-double parse).
_UNITS = "CAST(replace(CAST(exact_sum AS VARCHAR), '.', '') AS HUGEINT)"
_QUOTIENT = (
    f"(CASE WHEN {_UNITS} >= 0 THEN (2 * {_UNITS} + report_rows) // (2 * report_rows) "
    f"ELSE -((-2 * {_UNITS} + report_rows) // (2 * report_rows)) END)"
)
_ROUNDED_MEAN = (
    f"CAST((CASE WHEN {_QUOTIENT} < 0 THEN '-' ELSE '' END) || "
    f"CAST(abs({_QUOTIENT}) // 1000000000000 AS VARCHAR) || '.' || "
    f"lpad(CAST(abs({_QUOTIENT}) % 1000000000000 AS VARCHAR), 12, '0') AS DOUBLE)"
)

MEAN_FROM_SUMS = f"""CASE
  WHEN plus_infinite > 0 AND minus_infinite > 0 THEN 'NaN'::DOUBLE
  WHEN plus_infinite > 0 THEN 'Infinity'::DOUBLE
  WHEN minus_infinite > 0 THEN '-Infinity'::DOUBLE
  WHEN inexact_amounts = 0 AND exact_sum IS NOT NULL THEN {_ROUNDED_MEAN}
  ELSE amount_sum / report_rows END"""


def damage_report_sql(cleansed: str = CLEANSED_ROWS) -> str:
    return f"""
SELECT build_year, country, make, model, {MEAN_FROM_SUMS} AS avg_amount_damage
FROM ({report_sums_sql(cleansed)})
"""


DAMAGE_REPORT = damage_report_sql()

REPORT_WITH_COUNTS = f"""
SELECT build_year, country, make, model, {MEAN_FROM_SUMS} AS avg_amount_damage,
       report_rows, missing_amounts
FROM ({report_sums_sql(CLEANSED_ROWS)})
"""

RAW_GROUP_AVERAGES = f"""
SELECT build_year, country, make, model, avg({lenient_double_sql('amount_damage')}) AS avg_amount_damage
FROM damage_raw GROUP BY build_year, country, make, model
"""

REPORT_YEAR_SLICE = f"SELECT * FROM ({DAMAGE_REPORT}) WHERE build_year = {REPORT_YEAR}"

_ORDER = "avg_amount_damage DESC, make ASC NULLS FIRST, model ASC NULLS FIRST"


def top_ten_sql(report: str, partition: str = "country", order: str = _ORDER,
                where: str = "TRUE", n: int = TOP_N) -> str:
    return f"""
SELECT * FROM (
  SELECT build_year, country, make, model, avg_amount_damage,
         row_number() OVER (PARTITION BY {partition} ORDER BY {order}) AS damage_rank_in_year_country
  FROM ({report}) WHERE {where}
) WHERE damage_rank_in_year_country <= {n}
"""


TOP_TEN_OF_2016 = top_ten_sql(DAMAGE_REPORT, where=f"build_year = {REPORT_YEAR}")

TOP_TEN_ALL_YEARS = top_ten_sql(DAMAGE_REPORT, order=_ORDER + ", build_year ASC")

TOP_TEN_EVERY_YEAR = top_ten_sql(DAMAGE_REPORT, partition="build_year, country")

RANK_IN_COUNTRY = f"""
SELECT build_year, country, make, model, avg_amount_damage,
       row_number() OVER (PARTITION BY country ORDER BY {_ORDER}, build_year ASC) AS damage_rank_in_year_country
FROM ({DAMAGE_REPORT})
"""

REPORT_PREVIEW = f"""
SELECT * FROM ({DAMAGE_REPORT})
ORDER BY build_year ASC NULLS FIRST, country ASC NULLS FIRST, make ASC NULLS FIRST, model ASC NULLS FIRST
LIMIT {PREVIEW_ROWS}
"""

OVERLONG_REPORT_ROWS = f"""
SELECT *, length(country)::INTEGER AS country_len, length(make)::INTEGER AS make_len,
       length(model)::INTEGER AS model_len
FROM ({DAMAGE_REPORT})
WHERE coalesce(length(country) > 300, FALSE) OR coalesce(length(make) > 300, FALSE)
   OR coalesce(length(model) > 3000, FALSE)
"""

__all__ = ["cleansed_rows_sql", "damage_report_sql", "top_ten_sql"]
