"""Means of tiny, tied and huge amounts, repeated mart loads and empty batches."""

from __future__ import annotations

import math

from dentlake.functions.labels import lowercase, normalize_label
from dentlake.operators.audits import country_name_variants
from dentlake.operators.reporting import damage_report, damage_sums, merge_sums, report_from_sums
from dentlake.sources.files import write_csv

COLUMNS = "build_year int, country string, make string, model string, amount_damage string"


def rows_of(spark, amounts, model="a"):
    return spark.createDataFrame([(2016, "NL", "volkar", model, a) for a in amounts], COLUMNS)


def mean(spark, *amounts):
    return damage_report(rows_of(spark, amounts)).first()["avg_amount_damage"]


def test_means_are_not_rounded(spark):
    assert math.isclose(mean(spark, "0.00001", "0", "0"), 1e-5 / 3, rel_tol=1e-15)
    assert math.isclose(mean(spark, "0.000000000001", "0", "0"), 1e-12 / 3, rel_tol=1e-15)
    assert math.isclose(mean(spark, "10", "0", "-3.01"), 6.99 / 3, rel_tol=1e-15)
    assert math.isclose(mean(spark, "-20", "0", "0"), -20 / 3, rel_tol=1e-15)


def test_equal_means_of_groups_of_different_size_are_equal(spark):
    assert mean(spark, "0.1", "0.1", "0.1") == mean(spark, "0.1")
    assert mean(spark, "1", "0", "0") == mean(spark, "2", "0", "0", "0", "0", "0")


def test_an_overflowed_batch_is_not_left_out_of_a_merge(spark):
    huge = damage_sums(rows_of(spark, ["9" * 26, "9" * 26]))
    merged = report_from_sums(merge_sums(huge.unionByName(damage_sums(rows_of(spark, ["3"])))))
    assert math.isclose(merged.first()["avg_amount_damage"], 2e26 / 3, rel_tol=1e-9)


def test_lowercase_follows_unicode(spark):
    df = spark.createDataFrame([("TITIÉ",), ("KIİA",)], "v string")
    assert [r[0] for r in df.select(lowercase("v")).collect()] == ["titié", "kii̇a"]
    assert [r[0] for r in df.select(normalize_label("v")).collect()] == ["titi", "kiia"]


def test_country_names_are_matched_to_codes(spark):
    rows = spark.createDataFrame([("NL",), (" nl",), ("Netherlands",), ("netherlands ",), ("Atlantis",), (None,)], "country string")
    names = spark.createDataFrame([("Netherlands", "NL"), ("Netherlands", "NL"), ("Holland", "NL")], "country_name string, country_code string")
    got = {tuple(r) for r in country_name_variants(rows, names).collect()}
    assert got == {("Netherlands", "NL", 1, 2), ("netherlands ", "NL", 1, 2), ("Atlantis", None, 1, 0)}
