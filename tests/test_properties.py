"""Properties of the operators on small generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dentlake.operators import cleaning
from dentlake.operators.ordering import number_rows
from dentlake.schema import CSV_COLUMNS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Small value pools so that duplicates, nulls and ties are common.
TEXT = st.sampled_from([None, "", " ", "a", "A", "b", "2016", "2016.9", "1989", "Audi", " B.M.W. ", "..."])
ROWS = st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=0, max_size=30)


def _raw(spark, rows):
    """Raw CSV rows: the three generated values fill make, model and build_year."""
    data = []
    for i, (make, model, year) in enumerate(rows):
        values = {c: (None if (i + j) % 3 == 0 else f"v{(i * j) % 4}") for j, c in enumerate(CSV_COLUMNS)}
        values.update(make=make, model=model, build_year=year, amount_damage=str(i % 5))
        data.append(tuple(values[c] for c in CSV_COLUMNS))
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    return spark.createDataFrame(data, schema)


def _multiset(df):
    return sorted(tuple("\0" if v is None else str(v) for v in r) for r in df.collect())


@SETTINGS
@given(rows=ROWS)
def test_deduplicate_is_idempotent(spark, rows):
    df = _raw(spark, rows)
    once = cleaning.deduplicate(df)
    assert _multiset(cleaning.deduplicate(once)) == _multiset(once)


@SETTINGS
@given(rows=ROWS, low=st.integers(0, 28), step=st.integers(0, 5))
def test_null_threshold_is_monotone(spark, rows, low, step):
    df = _raw(spark, rows)
    assert cleaning.null_threshold_filter(df, low).count() <= cleaning.null_threshold_filter(df, low + step).count()


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_cleanse_matches_stepwise_rules_and_ignores_partitioning(spark, rows, parts):
    df = _raw(spark, rows)
    stepwise = _multiset(cleaning.cleanse_in_order(df))
    assert _multiset(cleaning.cleanse(df)) == stepwise
    assert _multiset(cleaning.cleanse(df.repartition(parts))) == stepwise


@SETTINGS
@given(
    values=st.lists(st.tuples(st.sampled_from([None, "x", "y", "z"]), st.integers(0, 50)), max_size=60),
    parts=st.integers(1, 6),
)
def test_number_rows_equals_row_number(spark, values, parts):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(values)], "g string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_rows(df, order, by=["g"], name="n", partitions=parts)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert _multiset(got) == _multiset(want)
    whole = number_rows(df, order, name="n", partitions=parts)
    assert _multiset(whole) == _multiset(df.withColumn("n", F.row_number().over(Window.orderBy(*order)).cast("long")))
