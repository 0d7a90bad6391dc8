"""Distributed row numbering in a total order.

``row_number()`` over a window without ``partitionBy`` (or partitioned by a
hot key) runs in a single task.  :func:`number_rows` instead range-partitions
the data on the sort keys, so even a key holding a third of all rows is spread
over many tasks, then adds per-partition offsets taken from a small table of
counts (at most one row per partition and group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dentlake.session import checkpointed

# Bits of monotonically_increasing_id that hold the row index within a partition.
_LOCAL_BITS = 33

# The offsets table is broadcast when it has at most this many rows.
BROADCAST_OFFSET_ROWS = 2_000_000

# Target size of one range partition, from the optimizer's size estimate.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MAX_PARTITIONS = 200_000


def range_partitions(df: DataFrame) -> int:
    """How many range partitions to sort ``df`` into.

    At least the session's shuffle partitions; more when the optimizer's
    estimate of the data size (no job is run) calls for partitions of about
    ``TARGET_PARTITION_BYTES``.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return configured
    return max(configured, min(MAX_PARTITIONS, -(-size // TARGET_PARTITION_BYTES)))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: the 1-based position of each row in ``order`` within its ``by`` group.

    ``order`` must be a total order on the rows (ties only among identical
    rows).  Null ``by`` values form one group.  The sorted, tagged rows are
    checkpointed so the counting pass and the final pass read the same
    numbering.
    """
    by = list(by)
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    n = partitions or range_partitions(df)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftrightunsigned("_rid", _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .drop("_rid")
    )
    tagged = checkpointed(tagged)

    counts = tagged.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*by).orderBy("_part") if by else Window.orderBy("_part")
    offsets = counts.withColumn("_before", F.sum("_n").over(before) - F.col("_n")).drop("_n")

    offsets = offsets.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(by)],
        "_first",
        "_before",
    )
    # Without groups the table has one row per partition.  With groups it has
    # at most partitions + groups rows; broadcast it only when counted small.
    if not by or offsets.count() <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    cond = F.col("_part") == F.col("_o_part")
    for i, c in enumerate(by):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o{i}"))
    joined = tagged.join(offsets, cond, "inner")
    position = (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("long")
    return joined.select(*df.columns, position.alias(name))
