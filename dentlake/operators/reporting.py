"""Aggregation and ranking operators for the damage report.

The report is the mean damage amount per (build_year, country, make, model)
of the cleansed rows.  Averages are partial aggregates: each task combines
its rows per group before the shuffle, so a group holding a large share of
all rows costs one small record per task, not one per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dentlake.functions.casts import amount_or_zero, is_missing_amount, lenient_double
from dentlake.operators.ordering import number_rows
from dentlake.schema import (
    AVG_COLUMN,
    PREVIEW_ROWS,
    RANK_COLUMN,
    REPORT_COLUMNS,
    REPORT_KEYS,
    REPORT_YEAR,
    TOP_N,
)


def grouped_average(
    df: DataFrame,
    keys: Sequence[str] = REPORT_KEYS,
    value: Column | None = None,
    name: str = AVG_COLUMN,
) -> DataFrame:
    """Mean of ``value`` per ``keys``; nulls are skipped, NaN propagates.

    ``value`` defaults to the damage amount parsed leniently, so missing
    amounts are skipped rather than counted as zero.
    """
    if value is None:
        value = lenient_double("amount_damage")
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


# Amounts are summed exactly as decimals with 12 places.
EXACT_AMOUNT = "decimal(38,12)"

# Additive per-group totals: how each merges when groups of totals are combined.
SUM_COLUMNS: dict[str, str] = {
    "exact_sum": "try_sum",
    "amount_sum": "sum",
    "report_rows": "sum",
    "missing_amounts": "sum",
    "plus_infinite": "sum",
    "minus_infinite": "sum",
    "inexact_amounts": "sum",
}


SUMS_SCHEMA = T.StructType([
    T.StructField(c, {"exact_sum": T.DecimalType(38, 12), "amount_sum": T.DoubleType()}.get(c, T.LongType())) for c in SUM_COLUMNS
])


def damage_sums(cleansed: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Per-group totals of the report, which merge exactly across batches.

    ``exact_sum`` adds the finite amounts as decimals, so the mean does not
    depend on the order rows are added in (and groups with equal means get
    equal values, whose ties the ranking then breaks by make and model).
    Infinite amounts are counted apart; ``amount_sum`` (a double sum) is the
    fallback for amounts a 12-place decimal cannot hold exactly.
    """
    text = F.col("amount_damage")
    amount = lenient_double(text)
    # Parse each amount once, in a projection, and aggregate plain columns.
    parsed = cleansed.select(*keys, amount.alias("_amount"), text.alias("_text"))
    value = F.col("_amount")
    missing = is_missing_amount(value)
    exact = F.when(missing, F.lit(0).cast(EXACT_AMOUNT)).otherwise(
        F.btrim(F.col("_text"), F.lit(" \t\n\x0b\f\r")).try_cast(EXACT_AMOUNT)
    )
    finite = ~missing & (F.abs(value) != F.lit(float("inf")))
    flags = parsed.select(
        *keys,
        value.alias("_amount"),
        missing.alias("_missing"),
        finite.alias("_finite"),
        exact.alias("_exact"),
    )
    inexact = F.col("_finite") & F.coalesce(F.col("_exact").cast("double") != F.col("_amount"), F.lit(True))
    return flags.groupBy(*keys).agg(
        F.try_sum(F.when(~inexact & (F.col("_missing") | F.col("_finite")), F.col("_exact"))).alias("exact_sum"),
        F.sum(amount_or_zero(F.col("_amount"))).alias("amount_sum"),
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.col("_missing")).alias("missing_amounts"),
        F.count_if(F.col("_amount") == F.lit(float("inf"))).alias("plus_infinite"),
        F.count_if(F.col("_amount") == F.lit(float("-inf"))).alias("minus_infinite"),
        F.count_if(inexact).alias("inexact_amounts"),
    )


def merge_sums(sums: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Combine several rows of totals per group (e.g. from several batches) into one.

    A batch whose exact sum overflowed has none; then the merged group has none
    either, and its mean comes from the double sums.
    """
    aggs = {c: getattr(F, how)(F.col(c)) for c, how in SUM_COLUMNS.items()}
    complete = F.count_if(F.col("exact_sum").isNull()) == 0
    aggs["exact_sum"] = F.when(complete, aggs["exact_sum"])
    return sums.groupBy(*keys).agg(*[agg.alias(c) for c, agg in aggs.items()])


def _exact_mean(total: Column, rows: Column) -> Column:
    """``total / rows`` as the double that the fraction itself determines.

    The decimal quotient ends after 12 places; what it lacks is added back from
    the exact remainder.  Equal means of groups of different size stay equal.
    """
    unit = F.lit("0.000000000001").cast("decimal(12,12)")
    rest = F.round((total % (rows.cast("decimal(20,0)") * unit)).cast("double") * 1e12) / rows
    rounded_up = F.when(F.abs(rest) >= 0.5, F.signum(rest)).otherwise(0.0)
    return (total / rows).cast("double") + (rest - rounded_up) * 1e-12


def mean_from_sums() -> Column:
    """The mean amount of a group from its totals.

    Both infinities give NaN, one gives that infinity; otherwise the exact
    decimal sum divided by the row count, or the double sum when some amount had
    no exact decimal form.
    """
    rows = F.col("report_rows")
    return (
        F.when((F.col("plus_infinite") > 0) & (F.col("minus_infinite") > 0), F.lit(float("nan")))
        .when(F.col("plus_infinite") > 0, F.lit(float("inf")))
        .when(F.col("minus_infinite") > 0, F.lit(float("-inf")))
        .when(
            (F.col("inexact_amounts") == 0) & F.col("exact_sum").isNotNull(),
            _exact_mean(F.col("exact_sum"), rows),
        )
        .otherwise(F.col("amount_sum") / rows)
    )


def report_from_sums(sums: DataFrame) -> DataFrame:
    """Report rows from per-group totals."""
    return sums.select(*REPORT_KEYS, mean_from_sums().alias(AVG_COLUMN))


def damage_report(cleansed: DataFrame) -> DataFrame:
    """Mean damage per (build_year, country, make, model) of cleansed rows.

    Missing, unparsable, null and NaN amounts count as 0 and stay in the
    denominator; negative and infinite amounts count as they are.  A null
    country is a group of its own.
    """
    return report_from_sums(damage_sums(cleansed))


def grouped_average_with_counts(cleansed: DataFrame) -> DataFrame:
    """The report plus, per group, its row count and how many amounts were missing."""
    sums = damage_sums(cleansed)
    return sums.select(*REPORT_KEYS, mean_from_sums().alias(AVG_COLUMN), "report_rows", "missing_amounts")


def year_slice(report: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Report rows of one build year, with the five report columns."""
    return report.where(F.col("build_year") == F.lit(year)).select(*REPORT_COLUMNS)


def damage_order(with_year: bool = False) -> list[Column]:
    """Ranking order: mean damage descending (NaN above all numbers), then make, model.

    ``with_year`` appends build_year ascending, which makes the order total
    when several years are ranked together.
    """
    order = [
        F.col(AVG_COLUMN).desc(),
        F.col("make").asc_nulls_first(),
        F.col("model").asc_nulls_first(),
    ]
    if with_year:
        order.append(F.col("build_year").asc_nulls_first())
    return order


def top_n(
    report: DataFrame,
    n: int = TOP_N,
    by: Sequence[str] = ("country",),
    with_year_tiebreak: bool = False,
    name: str = RANK_COLUMN,
) -> DataFrame:
    """Keep the first ``n`` rows per ``by`` group in ranking order, numbered from 1.

    ``row_number() <= n`` is planned as a window group limit: each task keeps
    only its own first ``n`` rows per group before the shuffle, so a hot group
    sends at most ``n`` rows per task to the final window.
    """
    w = Window.partitionBy(*by).orderBy(*damage_order(with_year_tiebreak))
    ranked = report.select(*REPORT_COLUMNS, F.row_number().over(w).alias(name))
    return ranked.where(F.col(name) <= n).withColumn(name, F.col(name).cast("long"))


def top_n_per_group(report: DataFrame, year: int = REPORT_YEAR, n: int = TOP_N) -> DataFrame:
    """Top ``n`` make/model pairs per country for one build year."""
    return top_n(year_slice(report, year), n)


def top_n_all_years(report: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` per country over all years; a pair may appear once per year."""
    return top_n(report, n, by=("country",), with_year_tiebreak=True)


def top_n_every_year(report: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` make/model pairs for every (build_year, country)."""
    return top_n(report, n, by=("build_year", "country"))


def rank_in_group(report: DataFrame, name: str = RANK_COLUMN) -> DataFrame:
    """Number every report row within its country by the ranking order.

    The numbering is unbounded (every row gets a number), so it uses the
    range-partitioned :func:`number_rows` rather than one window task per
    country.
    """
    return number_rows(
        report.select(*REPORT_COLUMNS), damage_order(with_year=True), by=("country",), name=name
    )


def preview(report: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` report rows ordered by the keys, nulls first (a distributed top-k)."""
    order = [F.col(c).asc_nulls_first() for c in REPORT_KEYS]
    return report.select(*REPORT_COLUMNS).orderBy(*order).limit(rows)
