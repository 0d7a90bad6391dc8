"""Intermediate results of jobs."""

from __future__ import annotations

import time

from dentlake.session import checkpointed


def shuffle_files(spark) -> set[str]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = manager.getAllFiles().mkString("\n").splitlines()
    return {n for n in names if "/shuffle_" in n}


def test_checkpointed_steps_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = checkpointed(spark.range(1000).repartition(4, "id").groupBy("id").count())
    deadline = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert rows.count() == 1000
