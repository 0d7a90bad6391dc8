"""The physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import tempfile

from dentlake import jobs
from dentlake.operators import cleaning

from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_built_in_and_limits_each_country_before_the_shuffle(spark):
    plan = _plan(jobs.top_damage_by_country(spark, data_dir("sf0.001")))
    assert "Python" not in plan
    # One limit on each side of the shuffle by country.
    assert plan.count("WindowGroupLimit") >= 2


def test_flagship_filters_its_year_before_deduplicating(spark):
    df = jobs.top_damage_by_country(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    scan_side = optimized.split("Aggregate")[-1]
    assert "= 2016" in scan_side


def test_cleansing_has_no_global_sort(spark):
    plan = _plan(cleaning.cleanse(jobs.raw_rows(spark, data_dir("sf0.001"))))
    assert "Python" not in plan
    assert "rangepartitioning" not in plan.lower()
