"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("damage_raw", "shard_lines", "shard_listing", "landing_log", "delivery_lines", "country_names")


def data_dir(name: str) -> str:
    """A table folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("dentlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dentlake-test-"))
    yield session


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canonical(value):
    """A comparable form of one value: floats to 10 significant digits, NaN as text."""
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "NaN")
        if math.isinf(value):
            return (1, "inf" if value > 0 else "-inf")
        return (2, float(f"{value:.10g}"))
    if isinstance(value, datetime):
        return (3, value.replace(tzinfo=None).isoformat())
    if isinstance(value, bool):
        return (4, int(value))
    if isinstance(value, int):
        return (5, value)
    return (6, str(value))


def canonical_rows(rows) -> list[tuple]:
    return sorted(tuple(canonical(v) for v in row) for row in rows)


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """The DataFrame holds the same columns and multiset of rows as the SQL."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert canonical_rows(got) == canonical_rows(expected)
