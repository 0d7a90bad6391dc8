"""Bookkeeping over the shard listing and landing attempts.

The source lists shards (a shard may be listed several times); landing
attempts are logged per shard.  These queries find what still needs landing
and what never arrived.  All are aggregations per shard id, whose size is the
number of shards, joined on shard id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_shards(listing: DataFrame) -> DataFrame:
    """One row per listed shard: shard_file, first_listed and listing entries."""
    return listing.groupBy("shard_id").agg(
        F.min("shard_file").alias("shard_file"),
        F.min("listed_at").alias("first_listed"),
        F.count(F.lit(1)).alias("entries"),
    )


def missing_shards(listing: DataFrame, landed: DataFrame, arrived_lines: DataFrame) -> DataFrame:
    """Listed shards with neither landed rows nor arrived text."""
    present = landed.select("shard_id").unionByName(arrived_lines.select("shard_id")).distinct()
    return listed_shards(listing).join(present, "shard_id", "left_anti").select(
        "shard_id", "shard_file", "first_listed", "entries"
    )


def shards_to_resume(listing: DataFrame, attempts: DataFrame) -> DataFrame:
    """Listed shards without a successful landing attempt.

    Returns shard_id, shard_file, attempts (0 when never tried) and
    last_status, the status of the attempt with the highest number (null when
    never tried).  Attempts for shards that are not listed are ignored.
    """
    per_shard = attempts.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("attempt", "started_at", "run_id")).alias("last_status"),
        F.max((F.col("status") == "ok").cast("int")).alias("_landed"),
    )
    shards = listed_shards(listing).select("shard_id", "shard_file")
    joined = shards.join(per_shard, "shard_id", "left")
    return joined.where(F.coalesce(F.col("_landed"), F.lit(0)) == 0).select(
        "shard_id",
        "shard_file",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_status",
    )


def row_reconciliation(listing: DataFrame, landed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per listed shard: rows the source declares, rows landed and rows the landing wrote.

    declared_rows comes from the shard's latest listing entry; landed_rows
    counts its rows in the landed data (0 when none); written_rows is what its
    latest successful attempt reported (null when none).  ``consistent`` is
    true when all known figures agree.
    """
    latest = listing.groupBy("shard_id").agg(
        F.min("shard_file").alias("shard_file"),
        F.max_by("declared_rows", F.struct("listed_at", "declared_rows")).alias("declared_rows"),
    )
    landed_counts = landed.groupBy("shard_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    written = (
        attempts.where(F.col("status") == "ok")
        .groupBy("shard_id")
        .agg(F.max_by("rows_written", F.struct("attempt", "run_id")).alias("written_rows"))
    )
    joined = latest.join(landed_counts, "shard_id", "left").join(written, "shard_id", "left")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    agree = (
        F.coalesce(F.col("declared_rows") == landed_rows, F.lit(True))
        & F.coalesce(F.col("written_rows") == landed_rows, F.lit(True))
    )
    return joined.select(
        "shard_id",
        "shard_file",
        "declared_rows",
        landed_rows.alias("landed_rows"),
        "written_rows",
        agree.alias("consistent"),
    )
