"""Row-level cleaning operators and the cleansing chain.

Each operator is a lazy ``DataFrame -> DataFrame`` function that works on any
schema and composes with ``DataFrame.transform``.  Nothing here triggers a
Spark action or changes session settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dentlake.functions.casts import amount_or_zero, lenient_double, lenient_int
from dentlake.functions.columns import null_count, quoted
from dentlake.functions.labels import normalize_label
from dentlake.schema import (
    CSV_COLUMNS,
    LABEL_COLUMNS,
    MIN_BUILD_YEAR,
    NULL_COUNT_COLUMN,
    NULL_THRESHOLD,
    REQUIRED_COLUMNS,
)


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in every column (or in ``subset``); null equals null.

    Spark plans this as a hash aggregate with a map-side partial step, so a
    row copied many times is collapsed in each task before the shuffle.
    """
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def with_null_count(
    df: DataFrame, columns: Sequence[str] | None = None, name: str = NULL_COUNT_COLUMN
) -> DataFrame:
    """Append ``name``: how many of ``columns`` (default: all) are null in the row."""
    cols = list(columns) if columns is not None else df.columns
    return df.withColumn(name, null_count(cols))


def null_threshold_filter(
    df: DataFrame,
    threshold: int = NULL_THRESHOLD,
    columns: Sequence[str] | None = None,
    name: str = NULL_COUNT_COLUMN,
) -> DataFrame:
    """Keep rows with at most ``threshold`` null values (inclusive); append the count."""
    counted = with_null_count(df, columns, name)
    return counted.where(F.col(name) <= threshold)


def non_empty(column: Column) -> Column:
    """True when a text value is neither null nor the empty string (never null itself)."""
    return F.coalesce(F.length(column) > 0, F.lit(False))


def non_empty_filter(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any of ``columns`` is null or empty; blanks are kept."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & non_empty(F.col(quoted(c)))
    return df.where(cond)


def normalize_labels(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Normalise label columns in place with the cleansing rule."""
    return df.withColumns({c: normalize_label(c) for c in columns})


def min_year_filter(
    df: DataFrame, column: str = "build_year", min_year: int = MIN_BUILD_YEAR
) -> DataFrame:
    """Type ``column`` as int with the lenient rule and keep values >= ``min_year``."""
    return df.withColumn(column, lenient_int(column)).where(F.col(quoted(column)) >= min_year)


def fill_missing(df: DataFrame, column: str = "amount_damage") -> DataFrame:
    """Parse ``column`` as a double and count missing, null and NaN values as 0.0."""
    return df.withColumn(column, amount_or_zero(lenient_double(column)))


def sort_by_null_count(df: DataFrame, name: str = NULL_COUNT_COLUMN) -> DataFrame:
    """Order rows from most to fewest nulls (a global range-partitioned sort)."""
    return with_null_count(df, name=name).orderBy(F.desc(name))


def cleanse_rejection(threshold: int = NULL_THRESHOLD, min_year: int = MIN_BUILD_YEAR) -> Column:
    """Why cleansing drops a (distinct) raw row, or null when it is kept.

    The reasons follow the cleansing order: too many nulls, then an empty
    normalised label or raw year, then a year that is unreadable or too old.
    Expects the CSV columns in raw form.
    """
    nulls = null_count(CSV_COLUMNS, same_type=True)
    make = normalize_label("make")
    model = normalize_label("model")
    year_text = F.col("build_year")
    year = lenient_int("build_year")
    return (
        F.when(nulls > threshold, F.lit("too_many_nulls"))
        .when(~(non_empty(make) & non_empty(model) & non_empty(year_text)),
              F.lit("empty_label_or_year"))
        .when(year.isNull() | (year < min_year), F.lit("old_or_bad_year"))
    )


def keep_condition(
    threshold: int = NULL_THRESHOLD, min_year: int = MIN_BUILD_YEAR, year: int | None = None
) -> Column:
    """Per-row predicate on raw CSV values: True when cleansing keeps the row.

    It depends only on the row's own values, so it gives the same answer for
    every copy of a row and may be applied before or after deduplication.
    With ``year``, only rows of that build year are kept.  The cheap and
    selective year tests come first, so the label normalisation runs only
    for rows that pass them.
    """
    year_value = lenient_int("build_year")
    cond = year_value >= min_year
    if year is not None:
        cond = (year_value == year) & cond
    return (
        cond
        & (null_count(CSV_COLUMNS, same_type=True) <= threshold)
        & non_empty(F.col("build_year"))
        & non_empty(normalize_label("make"))
        & non_empty(normalize_label("model"))
    )


def cleansed_projection() -> list[Column]:
    """Select list turning distinct raw CSV rows into cleansed rows."""
    cols = []
    for c in CSV_COLUMNS:
        if c in LABEL_COLUMNS:
            cols.append(normalize_label(c).alias(c))
        elif c == "build_year":
            cols.append(lenient_int(c).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(null_count(CSV_COLUMNS, same_type=True).alias(NULL_COUNT_COLUMN))
    return cols


# Rows that may have copies are marked by their hash in one of 2^26 bits, 64 to a word.
_WORDS = 2**20


def mark_repeats(df: DataFrame, columns: Sequence[str] = CSV_COLUMNS, name: str = "_repeats") -> DataFrame:
    """Append ``name``: False only where no other row is equal in ``columns``.

    Only 8-byte hashes of the rows are shuffled.  Those that occur more than once
    become a bitmap of bounded size that every task reads.  A row without copies may
    share its bit with one that has some, so a True is a reason to compare the rows.
    ``df`` is read twice and must give the same rows each time.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*[F.col(quoted(c)) for c in columns]))
    word = F.col("_hash").bitwiseAND(F.lit(_WORDS - 1))
    bit = F.shiftrightunsigned("_hash", 58)
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    bits = F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(_hash, 58) AS int))"))
    words = repeated.groupBy(word.alias("_word")).agg(F.coalesce(bits, F.lit(0).cast("long")).alias("_bits"))
    marked = F.coalesce(F.getbit("_bits", bit.cast("int")) == 1, F.lit(False))
    return (
        hashed.withColumn("_word", word)
        .join(F.broadcast(words), "_word", "left")
        .select(*[F.col(quoted(c)) for c in df.columns], marked.alias(name))
    )


def group_copies(df: DataFrame, columns: Sequence[str] = CSV_COLUMNS, name: str = "_copies") -> DataFrame:
    """What :func:`count_copies` returns, by shuffling every row: for inputs of few or many-copied rows.

    Rows are grouped on one struct of the values (exact, nulls equal), which
    hashes one key instead of many; counts combine in each task before the
    shuffle, so a row copied many times sends one record per task.
    """
    grouped = df.groupBy(F.struct(*[F.col(quoted(c)) for c in columns]).alias("_row")).agg(
        F.count(F.lit(1)).alias(name)
    )
    return grouped.select(*[F.col("_row")[c].alias(c) for c in columns], name)


def count_copies(df: DataFrame, columns: Sequence[str] = CSV_COLUMNS, name: str = "_copies") -> DataFrame:
    """Distinct rows over ``columns`` with ``name``, the number of input rows each stands for.

    Rows that have no copy stay in the task that reads them; only rows that may
    have some are shuffled and compared, value by value (null equal to null).
    """
    marked = mark_repeats(df, columns)
    single = marked.where(~F.col("_repeats")).select(
        *[F.col(quoted(c)) for c in columns], F.lit(1).cast("long").alias(name)
    )
    return single.unionByName(group_copies(marked.where("_repeats"), columns, name))


def distinct_rows(df: DataFrame, columns: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """One copy of rows equal in ``columns`` (null equal to null), keeping only those columns."""
    return count_copies(df, columns).select(*[F.col(quoted(c)) for c in columns])


def cleanse(raw: DataFrame, threshold: int = NULL_THRESHOLD,
            min_year: int = MIN_BUILD_YEAR, year: int | None = None) -> DataFrame:
    """Raw damage rows to cleansed rows (29 columns).

    Semantics: one copy of rows equal in the 28 CSV columns, at most
    ``threshold`` nulls, normalised make and model, non-empty make, model and
    raw year, year typed as int and at least ``min_year``.  Rows that become
    equal only after normalising stay separate.

    Plan: every rule is a function of the row's raw values, so the filter runs
    before the deduplicating shuffle and rejected rows are never shuffled.
    Landing columns and any other extra columns are ignored.  With ``year``,
    only the cleansed rows of that build year are produced, filtered at the
    scan; they are few enough to be grouped in one pass.
    """
    rows, keep = raw.select(*CSV_COLUMNS), keep_condition(threshold, min_year, year)
    distinct = distinct_rows(rows).where(keep) if year is None else group_copies(rows.where(keep))
    return distinct.select(*cleansed_projection())


def cleanse_in_order(raw: DataFrame, threshold: int = NULL_THRESHOLD,
                     min_year: int = MIN_BUILD_YEAR) -> DataFrame:
    """The cleansing rules applied one operator at a time, in the job's order.

    Gives the same rows as :func:`cleanse`; kept as the readable statement of
    the rules and used to check it.
    """
    return (
        raw.select(*CSV_COLUMNS)
        .transform(deduplicate)
        .transform(lambda d: null_threshold_filter(d, threshold))
        .transform(normalize_labels)
        .transform(non_empty_filter)
        .transform(lambda d: min_year_filter(d, min_year=min_year))
    )
