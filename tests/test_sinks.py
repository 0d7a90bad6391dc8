"""Sinks replace earlier content, write one file on request, and round-trip exactly."""

from __future__ import annotations

import glob
import tempfile

from dentlake import jobs
from dentlake.functions.columns import pack_text
from dentlake.operators import reporting_sql
from dentlake.schema import REPORT_SCHEMA
from dentlake.sources import files

from conftest import assert_same_rows, data_dir


def test_parquet_sink_replaces_earlier_dataset(spark):
    tables = data_dir("odd")
    target = tempfile.mkdtemp(prefix="sink-") + "/out"
    files.write_parquet(jobs.table(spark, tables, "shard_listing"), target)
    back = jobs.parquet_sink(spark, tables, target)
    assert_same_rows(back, tables, "SELECT * FROM damage_raw")


def test_csv_sink_replaces_earlier_output_and_round_trips(spark):
    tables = data_dir("odd")
    target = tempfile.mkdtemp(prefix="sink-") + "/out"
    files.write_csv(jobs.table(spark, tables, "shard_listing").select("shard_file"), target)
    back = jobs.csv_sink(spark, tables, target)
    assert_same_rows(back, tables, reporting_sql.DAMAGE_REPORT)
    headers = set()
    for path in glob.glob(f"{target}/part-*.csv"):
        with open(path, encoding="utf-8") as fh:
            headers.add(fh.readline().rstrip("\n"))
    assert headers == {"build_year,country,make,model,avg_amount_damage"}


def test_single_file_on_request(spark):
    report = jobs.report_rows(spark, data_dir("sf0.001"))
    target = tempfile.mkdtemp(prefix="sink-") + "/out"
    files.write_csv(report, target, single_file=True)
    assert len(glob.glob(f"{target}/part-*")) == 1
    assert files.read_csv(spark, target, REPORT_SCHEMA).count() == report.count()
    files.write_parquet(report, target + "-parquet", single_file=True)
    assert len(glob.glob(f"{target}-parquet/part-*")) == 1


def test_rows_written_by_year_are_shuffled_as_one_text_and_stay_exact(spark, monkeypatch):
    # Made up for the test: values that look like the marks of packed rows, and bytes that are no text.
    rows = spark.createDataFrame(
        [(1, "a", None, "", 5), (1, "\x1e", "b\x1f", "\x1f", None), (2, None, None, None, 7), (2, "", "ü\n,", " ", 8), (None, "x", "y", "z", 9)],
        "year int, `a.b` string, c string, d string, n int",
    ).unionByName(spark.sql("SELECT 3 AS year, CAST(X'C3' AS STRING) AS `a.b`, CAST(X'A9' AS STRING) AS c, 'd' AS d, 1 AS n"))
    packed = []
    monkeypatch.setattr(files, "pack_text", lambda df, columns: packed.append(pack_text(df, columns)) or packed[-1])
    target = tempfile.mkdtemp(prefix="sink-") + "/out"
    files.write_parquet(rows, target, partition_by=("year",))
    as_bytes = lambda df: sorted(map(str, df.selectExpr("year", *[f"hex({c})" for c in ("`a.b`", "c", "d")], "n").collect()))
    assert as_bytes(files.read_parquet(spark, target)) == as_bytes(rows)
    assert packed[0].columns == ["year", "n", "_packed", "_spare"]
    assert packed[0].where("_spare IS NULL").count() == 4
