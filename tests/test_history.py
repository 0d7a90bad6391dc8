"""The ranking over time and its evidence, on rows made up for the tests and on the tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from dentlake import jobs
from dentlake.operators import history, history_sql
from dentlake.operators.cleaning import cleanse
from dentlake.operators.reporting import damage_report
from dentlake.schema import CSV_COLUMNS

from conftest import canonical_rows, data_dir, duckdb_rows


def raw_rows(spark, rows):
    """Raw rows of (landed_at, country, make, amount, damage_id)."""
    df = spark.createDataFrame(rows, "landed_at timestamp_ntz, country string, make string, amount_damage string, damage_id string")
    others = [F.lit({"build_year": "2016", "model": "m"}.get(c, "x")).alias(c) for c in CSV_COLUMNS if c not in df.columns]
    return df.select("*", *others)


def test_rankings_change_when_a_run_sees_new_rows(spark):
    rows = raw_rows(spark, [
        (datetime(2026, 10, 1, 9, 30), "NL", "volkar", "10", "a"),
        (datetime(2026, 10, 1, 9, 30, 0, 1), None, "toyo", "5", "b"),
        (datetime(2026, 10, 2, 23), "NL", "fiala", "20", "c"),
        (datetime(2026, 10, 5, 8), "NL", "volkar", "10", "a"),  # a repeat changes no mean
        (datetime(2026, 10, 6, 8), "NL", "volkar", "50", "d"),
    ])
    got = history.ranking_by_run(rows, n=1).orderBy("run_date", "country").collect()
    assert [(r.run_date, r.country, r.make, r.avg_amount_damage, r.damage_rank_in_year_country) for r in got] == [
        (date(2026, 10, 1), "NL", "volkar", 10.0, 1),
        (date(2026, 10, 2), None, "toyo", 5.0, 1),
        (date(2026, 10, 2), "NL", "volkar", 10.0, 1),
        (date(2026, 10, 3), None, "toyo", 5.0, 1),
        (date(2026, 10, 3), "NL", "fiala", 20.0, 1),
        (date(2026, 10, 5), None, "toyo", 5.0, 1),
        (date(2026, 10, 5), "NL", "fiala", 20.0, 1),
        (date(2026, 10, 6), None, "toyo", 5.0, 1),
        (date(2026, 10, 6), "NL", "volkar", 30.0, 1),
    ]


def test_every_run_ranks_as_if_it_read_all_rows_it_sees(spark):
    tables = data_dir("odd")
    rows = jobs.daily_ranking_backfill(spark, tables).collect()
    runs = sorted(str(r[0]) for r in duckdb_rows(tables, history_sql.RUNS)[1])
    assert {str(r.run_date) for r in rows} <= set(runs)
    for run in runs:
        expected = duckdb_rows(tables, history_sql.ranking_of_run_sql(run))[1]
        assert canonical_rows(r for r in rows if str(r.run_date) == run) == canonical_rows(expected)


def test_evidence_adds_up_to_each_mean(spark):
    landed = datetime(2026, 10, 1)
    rows = raw_rows(spark, [(landed, None, "toyo", "5", "a"), (landed, None, "toyo", "n/a", "b"), (landed, None, "toyo", "n/a", "b"), (landed, "NL", "toyo", "-3", None)])
    cleansed = cleanse(rows)
    got = {(r.country, r.damage_id, r.counted_amount, r.avg_amount_damage) for r in history.ranking_evidence(cleansed, damage_report(cleansed)).collect()}
    assert got == {(None, "a", 5.0, 2.5), (None, "b", 0.0, 2.5), ("NL", None, -3.0, -3.0)}
