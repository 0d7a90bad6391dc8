"""Writing the report to a relational database over JDBC.

Connection settings come from the Spark configuration, never from code:

- ``spark.dentlake.jdbc.url`` (required), e.g. ``jdbc:postgresql://host/db``
- ``spark.dentlake.jdbc.table`` (default ``make_model_damage``)
- ``spark.dentlake.jdbc.user`` and ``spark.dentlake.jdbc.password`` (optional)
- ``spark.dentlake.jdbc.driver`` (optional driver class)
- ``spark.dentlake.jdbc.createTableColumnTypes`` (optional column types used
  when the table is created, e.g. for a database without IEEE infinities)
- ``spark.dentlake.jdbc.numPartitions`` (optional cap on concurrent
  connections; the rows are coalesced to that many writer tasks)

Every task writes its own rows over its own connection; the table is emptied
(truncated when it exists, created otherwise) before the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dentlake.schema import MART_TABLE

_PREFIX = "spark.dentlake.jdbc."


def connection_settings(spark: SparkSession) -> tuple[str, str, dict[str, str]]:
    """URL, table name and connection properties from the session configuration."""
    url = spark.conf.get(_PREFIX + "url", None)
    if not url:
        raise RuntimeError(f"Set {_PREFIX}url to the database's JDBC URL.")
    table = spark.conf.get(_PREFIX + "table", None) or MART_TABLE
    props = {}
    for key in ("user", "password", "driver", "createTableColumnTypes", "numPartitions"):
        value = spark.conf.get(_PREFIX + key, None)
        if value:
            props[key] = value
    return url, table, props


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Overwrite a database table with ``df``, emptying the earlier content first."""
    props = dict(properties)
    writer = df.write.mode("overwrite").option("truncate", "true")
    for option in ("createTableColumnTypes", "numPartitions"):
        value = props.pop(option, None)
        if value:
            writer = writer.option(option, value)
    writer.jdbc(url=url, table=table, properties=props)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a database table back."""
    props = {k: v for k, v in properties.items() if k not in ("createTableColumnTypes", "numPartitions")}
    return spark.read.jdbc(url=url, table=table, properties=props)
