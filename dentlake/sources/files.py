"""Parquet and CSV sources and sinks.

Sinks overwrite their target folder.  By default they write in parallel, one
file per task; ``single_file=True`` funnels the rows through one writer task
for consumers that want exactly one file, which only suits small outputs.
Spark's file commit protocol stages task output and publishes it when the job
commits, so a failed or stopped job leaves no partial files in place, and a
rerun leaves one complete copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dentlake.functions.columns import pack_text, quoted, unpack_text

# CSV options that make a write and a read round-trip text exactly: no trimming,
# RFC 4180 quoting (a quote inside a field is doubled), null as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _writer(df: DataFrame, single_file: bool):
    return (df.coalesce(1) if single_file else df).write


def write_parquet(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    replace_partitions_only: bool = False,
) -> None:
    """Overwrite ``path`` with ``df`` as a Parquet dataset.

    ``partition_by`` writes one folder per value, so filters on those columns
    read only matching folders.  Rows are first rebalanced on the partition
    columns (adaptive execution merges small partitions and splits skewed
    ones), so each folder gets a few well-sized files instead of one small
    file per task; their text columns are packed into one for that shuffle.  ``replace_partitions_only`` replaces just the partitions
    present in ``df`` and leaves the others in place.
    """
    if partition_by and not single_file:
        names, texts = df.columns, [c for c, kind in df.dtypes if kind == "string" and c not in partition_by]
        df = unpack_text(pack_text(df, texts).hint("rebalance", *partition_by), texts).select(*[quoted(c) for c in names])
    writer = _writer(df, single_file).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Stated either way, so a session-wide default cannot turn a full
    # overwrite into a partial one or the other way round.
    writer = writer.option("partitionOverwriteMode", "dynamic" if replace_partitions_only else "static")
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset (all files below ``path``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with one header line per file."""
    _writer(df, single_file).mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV written by :func:`write_csv`, mapping fields to ``schema`` by position.

    ``mode='FAILFAST'`` raises on the first malformed row instead of nulling it.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("mode", mode)
        .option("enforceSchema", "true")
        .csv(path)
    )
