"""Landing runs: what is landed, logged and rejected, and how a stopped run goes on."""

from __future__ import annotations

import gzip

import pytest

from dentlake import jobs
from dentlake.plans import landing_run
from dentlake.schema import CSV_COLUMNS
from dentlake.session import scratch_path
from dentlake.sources import files
from dentlake.schema import REPORT_SCHEMA

from conftest import canonical_rows, data_dir

HEADER = ",".join(CSV_COLUMNS)
FULL = ",".join(["v"] * 28)


def test_shards_land_again_and_failures_are_tried_again(spark):
    listing = spark.createDataFrame([(1,), (1,), (2,), (3,)], "shard_id long")
    earlier = spark.createDataFrame([(1, 1, "ok"), (2, 1, "failed"), (2, 2, "stopped")], "shard_id long, attempt int, status string")
    arrived = spark.createDataFrame([(2, 1, HEADER.upper()), (2, 2, FULL), (2, 3, "short,line"), (2, 4, ""), (1, 1, HEADER)], "shard_id long, line_no long, line string")
    area = landing_run.LandingArea(spark, scratch_path(spark, "landing"))
    nothing = arrived.limit(0)

    def entries(run, delivered=nothing):
        rows = landing_run.land(area, run, listing, earlier, arrived, delivered).collect()
        return sorted((r.shard_id, r.attempt, r.status, r.rows_written, r.header_ok, r.ragged_lines) for r in rows)

    first = [(2, 3, "ok", 2, False, 1), (3, 1, "failed", None, None, None)]
    assert entries("monday") == first
    assert entries("monday") == first
    assert [(r.line_no, r.fields, r.line) for r in area.rejects().collect()] == [(3, 2, "short,line")]
    assert entries("tuesday") == [(3, 2, "failed", None, None, None)]
    again = spark.createDataFrame([(2, 1, HEADER), (2, 2, " ")], arrived.schema)
    assert entries("wednesday", again) == [(2, 4, "ok", 1, True, 1), (3, 3, "failed", None, None, None)]
    assert [(r.shard_id, r.damage_id) for r in area.records().collect()] == [(2, " ")]
    assert area.attempts().count() == 5


def test_a_stopped_run_goes_on_where_it_stopped(spark, monkeypatch):
    tables = data_dir("odd")

    def run(area):
        cleansed, report = scratch_path(spark, "cleansed"), scratch_path(spark, "report")
        log = jobs.run_landing(spark, tables, area, "daily", cleansed, report)
        entries = sorted((r.shard_id, r.attempt, r.status, str(r.rows_written)) for r in log.collect())
        return entries, canonical_rows(area.records().collect()), canonical_rows(files.read_csv(spark, report, REPORT_SCHEMA).collect())

    whole = run(landing_run.LandingArea(spark, scratch_path(spark, "landing")))
    area = landing_run.LandingArea(spark, scratch_path(spark, "landing"))
    land, commit, done = landing_run.land, landing_run.LandingArea.commit, []

    def stop_at_third(self, step):
        if len(done) == 2:
            raise KeyboardInterrupt
        done.append(step)
        commit(self, step)

    monkeypatch.setattr(landing_run, "land", lambda *args: land(*args, shards_at_once=2))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(landing_run.LandingArea, "commit", stop_at_third)
        run(area)
    area = landing_run.LandingArea(spark, area.root)
    assert 0 < area.attempts().count() < len(whole[0])
    assert run(area) == whole
