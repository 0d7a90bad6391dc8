"""Rows without copies are told apart without shuffling them."""

from __future__ import annotations

from pyspark.sql import functions as F

from dentlake.operators import audits, cleaning


def _rows(spark):
    """1,000 different rows, ten of them twice and one 500 times more, with nulls in both columns."""
    ids = spark.range(1000).select(F.col("id").alias("n"))
    twice = ids.where("n < 10")
    hot = spark.range(500).select(F.lit(999).cast("long").alias("n"))
    label = F.when(F.col("n") % 3 != 0, F.concat(F.lit("label "), "n"))
    number = F.when((F.col("n") % 3 == 0) | (F.col("n") % 2 == 0), F.col("n").cast("string"))
    rows = ids.unionByName(twice).unionByName(hot).select(label.alias("make"), number.alias("odd `name`"))
    return rows.withColumn("shard_id", F.lit(1))


def test_only_rows_that_may_have_copies_are_shuffled(spark, monkeypatch):
    group, shuffled = cleaning.group_copies, []

    def counted(df, *args):
        shuffled.append(df.count())
        return group(df, *args)

    monkeypatch.setattr(cleaning, "group_copies", counted)
    rows = _rows(spark)
    copies = cleaning.count_copies(rows, ["make", "odd `name`"])
    assert sorted(r._copies for r in copies.collect())[-12:] == [1, *[2] * 10, 501]
    assert copies.count() == 1000
    assert shuffled == [10 * 2 + 501]


def test_rows_that_share_a_bit_are_still_compared(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_WORDS", 1)
    rows = _rows(spark)
    columns = ["make", "odd `name`"]
    got = cleaning.count_copies(rows, columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, cleaning.group_copies(rows, columns).collect()))


def test_groups_of_copies_are_sought_among_marked_rows_only(spark):
    groups = audits.duplicate_groups(_rows(spark).withColumnRenamed("odd `name`", "model"), ["make", "model"])
    assert sorted(r.copies for r in groups.collect()) == [*[2] * 10, 501]
    assert "getbit" in groups._jdf.queryExecution().optimizedPlan().toString()
