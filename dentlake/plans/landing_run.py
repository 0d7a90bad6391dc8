"""Landing runs: land every shard that still needs it, and log each attempt.

A run works through the shards in groups.  For each group it checks the headers,
reads the text once and writes the records, the ragged lines and the log entries as
one step (see ``sources.steps``): either all of them count or none.  So a stopped
run, started again under its name, lands only what is left.  A shard that is landed
again replaces its earlier records.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dentlake.schema import CSV_COLUMNS, RAW_CSV_SCHEMA
from dentlake.session import checkpointed
from dentlake.sources.shard_text import data_lines, field_count, parse_line
from dentlake.sources.steps import STEP_COLUMN, Steps

log = logging.getLogger("dentlake")

_LINE = [T.StructField("shard_id", T.LongType()), T.StructField("line_no", T.LongType())]
_RAGGED = [T.StructField("fields", T.IntegerType()), T.StructField("line", T.StringType())]

SCHEMAS = {
    # Fields and line are null but for ragged lines.
    "records": T.StructType([*_LINE, *_RAGGED, *RAW_CSV_SCHEMA.fields]),
    "rejects": T.StructType([*_LINE, *_RAGGED]),
    "attempts": T.StructType([
        T.StructField("run", T.StringType()), _LINE[0], T.StructField("attempt", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()), T.StructField("ended_at", T.TimestampNTZType()), T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()), T.StructField("header_ok", T.BooleanType()), T.StructField("ragged_lines", T.LongType()),
    ]),
}


class LandingArea(Steps):
    """Landed records, ragged lines and the log of attempts."""

    def all_steps(self, name: str, steps: list[str] | None = None) -> DataFrame:
        return self.read(name, SCHEMAS[name], steps)

    def _of_latest_attempts(self, name: str) -> DataFrame:
        landed = self.all_steps("attempts").where("status = 'ok'").groupBy("shard_id").agg(F.max(STEP_COLUMN).alias(STEP_COLUMN))
        return self.all_steps(name).join(landed, ["shard_id", STEP_COLUMN], "left_semi").drop(STEP_COLUMN)

    def records(self) -> DataFrame:
        """Everything landed: ``shard_id`` and the 28 CSV columns."""
        return self._of_latest_attempts("records").select("shard_id", *CSV_COLUMNS)

    def rejects(self) -> DataFrame:
        """Landed lines whose number of fields isn't 28: shard_id, line_no, fields and line."""
        return self._of_latest_attempts("rejects")

    def attempts(self) -> DataFrame:
        return self.all_steps("attempts").drop(STEP_COLUMN)


def shards_to_land(run: str, listing: DataFrame, earlier: DataFrame, attempts: DataFrame, delivered: DataFrame) -> DataFrame:
    """(shard_id, attempt): what ``run`` has yet to try, with the number of that attempt.

    These are listed shards that no attempt has landed, and all delivered ones.
    ``earlier`` and ``attempts`` are logs: of the time before, and of the landing area.
    """
    both = earlier.select("shard_id", F.col("attempt").cast("long"), "status", F.lit(None).cast("string").alias("run")).unionByName(
        attempts.select("shard_id", "attempt", "status", "run")
    )
    known = both.groupBy("shard_id").agg(
        F.max("attempt").alias("last"), F.bool_or(F.col("status") == "ok").alias("landed"), F.bool_or(F.coalesce(F.col("run") == run, F.lit(False))).alias("tried")
    )
    wanted = listing.select("shard_id", F.lit(False).alias("again")).union(delivered.select("shard_id", F.lit(True)))
    wanted = wanted.groupBy("shard_id").agg(F.bool_or("again").alias("again"))
    left = wanted.join(known, "shard_id", "left").where("NOT coalesce(tried, false) AND (again OR NOT coalesce(landed, false))")
    return left.select("shard_id", (F.coalesce("last", F.lit(0)) + 1).alias("attempt"))


def land_group(area: LandingArea, run: str, shards: DataFrame, lines: DataFrame) -> None:
    """Land ``shards`` (shard_id, attempt) from their text and commit them together."""
    step = area.next()
    started = F.lit(area.spark.sql("SELECT localtimestamp()").first()[0])
    lines = lines.join(shards, "shard_id", "left_semi")
    expected = ",".join(CSV_COLUMNS)
    headers = checkpointed(lines.groupBy("shard_id").agg(F.bool_or((F.col("line_no") == 1) & (F.col("line") == expected)).alias("header_ok")))
    for shard in headers.where("NOT header_ok").limit(20).collect():
        log.warning("shard %s has another header; its fields are read by position", shard.shard_id)

    fields = field_count(F.col("line"))
    ragged = fields != len(CSV_COLUMNS)
    parsed = data_lines(lines).select(
        "shard_id", "line_no", F.when(ragged, fields).alias("fields"), F.when(ragged, F.col("line")).alias("line"), parse_line(F.col("line")).alias("r")
    )
    area.write(step, {"records": parsed.select("shard_id", "line_no", "fields", "line", *(F.col("r")[c].alias(c) for c in CSV_COLUMNS))})
    records = area.all_steps("records", [step]).drop(STEP_COLUMN)
    counts = records.groupBy("shard_id").agg(F.count("*").alias("written"), F.count("fields").alias("ragged"))
    landed = F.col("header_ok").isNotNull()
    area.write(step, {
        "rejects": records.where("fields IS NOT NULL").select("shard_id", "line_no", "fields", "line"),
        "attempts": shards.join(headers, "shard_id", "left").join(counts, "shard_id", "left").select(
            F.lit(run).alias("run"), "shard_id", "attempt", started.alias("started_at"), F.localtimestamp().alias("ended_at"),
            F.when(landed, "ok").otherwise("failed").alias("status"),
            F.when(landed, F.coalesce("written", F.lit(0))).alias("rows_written"),
            "header_ok",
            F.when(landed, F.coalesce("ragged", F.lit(0))).alias("ragged_lines"),
        ),
    })
    area.commit(step)


def land(
    area: LandingArea, run: str, listing: DataFrame, earlier: DataFrame, arrived: DataFrame, delivered: DataFrame, shards_at_once: int = 10_000
) -> DataFrame:
    """Land what ``run`` has yet to land; returns all log entries of the run.

    ``arrived`` and ``delivered`` hold lines of text (shard_id, line_no, line).  A
    delivered shard is landed from there, whether or not it has been landed before.
    A shard without any text fails, and is tried again by the next run.
    """
    left = checkpointed(shards_to_land(run, listing, earlier, area.attempts(), delivered))
    groups = -(-left.count() // shards_at_once)
    lines = delivered.select("shard_id", "line_no", "line").unionByName(
        arrived.select("shard_id", "line_no", "line").join(delivered.select("shard_id").distinct(), "shard_id", "left_anti")
    )
    for group in range(groups):
        of_group = F.pmod(F.xxhash64("shard_id"), F.lit(groups)) == group
        land_group(area, run, left.where(of_group), lines)
    return area.attempts().where(F.col("run") == run)
