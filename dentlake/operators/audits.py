"""Data-quality audits over raw and reported damage rows.

All audits are single aggregations (plus, where needed, one more aggregation
over already-grouped rows), with partial aggregation before each shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dentlake.functions.casts import report_date
from dentlake.functions.columns import null_count, quoted
from dentlake.functions.labels import WHITESPACE, normalize_label
from dentlake.operators.cleaning import cleanse_rejection, count_copies, mark_repeats, non_empty
from dentlake.schema import (
    CSV_COLUMNS,
    LABEL_COLUMNS,
    MART_LABEL_LIMITS,
    NULL_THRESHOLD,
    REPORT_COLUMNS,
)

# The reasons cleansing removes a row, in the order the rules apply.
REJECTION_REASONS: tuple[str, ...] = (
    "duplicate",
    "too_many_nulls",
    "empty_label_or_year",
    "old_or_bad_year",
)

# Whitespace that makes a value "blank" in the null profile: tab, LF, VT, FF, CR, space.
_BLANK = r"\A[\t\n\x0B\f\r ]*\z"


def value_results(
    df: DataFrame, columns: Sequence[str], fn: Callable[[Column], Column], result_type: str | None = None
) -> DataFrame:
    """One row per distinct value of ``columns`` (null once): ``value`` and ``fn(value)``."""
    values = None
    for c in columns:
        part = df.select(F.col(quoted(c)).alias("value"))
        values = part if values is None else values.unionByName(part)
    result = fn(F.col("value"))
    if result_type:
        result = result.cast(result_type)
    return values.distinct().select("value", result.alias("result"))


def label_values(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """A label function applied to every distinct make and model value."""
    return value_results(df, LABEL_COLUMNS, fn)


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows where it is null and rows where it is empty or blank.

    One aggregation computes every count; the single result row is unpivoted
    into one row per column.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(quoted(c))
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        if dict(df.dtypes)[c] == "string":
            aggs.append(F.count_if(col.rlike(_BLANK)).alias(f"e{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"e{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("null_rows"),
                F.col(f"e{i}").alias("empty_rows"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(rows))


def duplicate_groups(raw: DataFrame, columns: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Groups of raw rows equal in ``columns`` that occur at least twice.

    Returns the values, ``copies`` and ``shards`` (distinct shard ids).  Only rows
    that may have copies are shuffled.  They are first combined per (values,
    shard), so a hot group reaches the second aggregation as at most one record
    per shard and task.
    """
    per_shard = mark_repeats(raw, columns).where("_repeats").groupBy(*columns, "shard_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_shard.groupBy(*columns)
        .agg(F.sum("_n").alias("copies"), F.count("shard_id").alias("shards"))
        .where(F.col("copies") >= 2)
    )


def shard_row_audit(raw: DataFrame, threshold: int = NULL_THRESHOLD) -> DataFrame:
    """Per shard: rows, distinct rows over the CSV columns and rows with too many nulls."""
    per_row = count_copies(raw, ("shard_id", *CSV_COLUMNS))
    sparse = null_count(CSV_COLUMNS) > threshold
    return per_row.groupBy("shard_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(sparse, F.col("_copies")).otherwise(0)).alias("sparse_rows"),
    )


def row_fingerprint(columns: Sequence[str], struct: str | None = None) -> Column:
    """A 64-bit hash of the values of ``columns`` that tells null apart from any value.

    The null flags of all columns are hashed with the values, because the
    plain hash skips nulls and would give ('a', null) and (null, 'a') one value.
    With ``struct``, the columns are read as fields of that struct column.
    """
    cols = [F.col(f"{quoted(struct)}.{quoted(c)}") if struct else F.col(quoted(c)) for c in columns]
    flags = F.array(*[c.isNull() for c in cols])
    return F.xxhash64(flags, *cols)


def approx_duplicate_audit(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct rows, in one pass.

    ``rsd=0.01`` gives 2^14 registers, a standard error of about 0.8%, so the
    estimate is within 2% of the exact count with over 95% confidence.  No
    rows are shuffled: each task merges a fixed-size sketch.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.approx_count_distinct(row_fingerprint(CSV_COLUMNS), rsd).cast("double").alias(
            "approx_distinct_rows"
        ),
    )


def label_spelling_variants(raw: DataFrame) -> DataFrame:
    """Which raw (make, model) spellings collapse into each normalised pair, with row counts."""
    pairs = raw.groupBy(F.col("make").alias("raw_make"), F.col("model").alias("raw_model")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    norm = pairs.select(
        normalize_label("raw_make").alias("norm_make"),
        normalize_label("raw_model").alias("norm_model"),
        "raw_make",
        "raw_model",
        "rows",
    )
    return norm.where(non_empty(F.col("norm_make")) & non_empty(F.col("norm_model")))


def mart_length_validation(report: DataFrame) -> DataFrame:
    """Report rows with a label longer than the mart allows, with the three lengths.

    Lengths count Unicode code points.  A non-empty result must block the load.
    """
    lengths = {f"{c}_len": F.char_length(c).cast("int") for c in MART_LABEL_LIMITS}
    too_long = None
    for c, limit in MART_LABEL_LIMITS.items():
        cond = F.coalesce(F.col(f"{c}_len") > limit, F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    return report.select(*REPORT_COLUMNS).withColumns(lengths).where(too_long)


def rejected_rows_report(raw: DataFrame) -> DataFrame:
    """Raw rows removed by cleansing, counted under the first rule that removes each.

    Rows are grouped by their CSV values with a copy count; the
    duplicates of a group are its copies beyond the first, and the group's
    first copy is judged by the remaining rules.  All four reasons appear.
    """
    groups = count_copies(raw.select(*CSV_COLUMNS))
    reason = cleanse_rejection()
    totals = groups.agg(
        F.coalesce(F.sum("_copies") - F.count(F.lit(1)), F.lit(0)).alias("duplicate"),
        *[F.count_if(reason == r).alias(r) for r in REJECTION_REASONS[1:]],
    )
    rows = F.array(
        *[F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("removed_rows"))
          for r in REJECTION_REASONS]
    )
    return totals.select(F.inline(rows))


# A row is late when it was reported at least this many days before it landed.
LATE_AFTER_DAYS = 30


def late_row_audit(raw: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per shard: rows, rows reported ``days`` or more days before they landed, and
    rows whose reported_at is missing or unreadable.

    Days are counted between calendar dates.  One aggregation per shard id,
    combined in each task before the shuffle.
    """
    reported = report_date("reported_at")
    lag = F.datediff(F.to_date("landed_at"), reported)
    return raw.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag >= days).alias("late_rows"),
        F.count_if(F.col("reported_at").isNull()).alias("missing_reported_at"),
        F.count_if(F.col("reported_at").isNotNull() & reported.isNull()).alias("unreadable_reported_at"),
        F.max(lag).alias("max_days_late"),
    )


def country_spelling_variants(raw: DataFrame) -> DataFrame:
    """Raw country values that differ only in case or surrounding whitespace.

    The report keeps countries exactly as typed (``NL``, ``nl`` and `` NL``
    are three groups); this lists, per trimmed upper-case form with more than
    one spelling, each raw spelling and its row count.  Nulls are left out.
    """
    spellings = raw.where(F.col("country").isNotNull()).groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keyed = spellings.withColumn("country_key", F.upper(F.btrim("raw_country", F.lit(WHITESPACE))))
    variants = keyed.groupBy("country_key").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        keyed.join(variants.where(F.col("_spellings") > 1), "country_key", "left_semi")
        .select("country_key", "raw_country", "rows")
    )


def country_name_variants(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Raw country values that are no country code, with the code of the country they name.

    Values are compared without surrounding whitespace and in upper case.
    ``name_rows`` counts the rows with the value, ``code_rows`` those that give the
    country by its code: the rows from which the value splits them off.
    """
    folded = lambda c: F.upper(F.btrim(F.col(c), F.lit(WHITESPACE)))
    counted = rows.where("country IS NOT NULL").groupBy(F.col("country").alias("raw_country")).agg(F.count("*").alias("name_rows"))
    counted = counted.withColumn("folded", folded("raw_country"))
    names = names.select(folded("country_name").alias("folded"), folded("country_code").alias("country_code"))
    codes = names.groupBy("folded").agg(F.min("country_code").alias("country_code"))
    by_code = counted.groupBy(F.col("folded").alias("country_code")).agg(F.sum("name_rows").alias("code_rows"))
    return (
        counted.join(names.select(F.col("country_code").alias("folded")), "folded", "left_anti")
        .join(codes, "folded", "left")
        .join(by_code, "country_code", "left")
        .select("raw_country", "country_code", "name_rows", F.coalesce("code_rows", F.lit(0)).alias("code_rows"))
    )
