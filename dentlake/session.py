"""Where jobs keep intermediate and output folders.

Jobs write only below the shared folder that the cluster configures as
``spark.checkpoint.dir``.  A local session without that setting (tests, a
laptop) gets a fresh private folder; on a cluster the setting is required,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    root = tempfile.mkdtemp(prefix="dentlake-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one job output below the shared root."""
    return f"{shared_root(spark)}/dentlake/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must not be recomputed
    differently, e.g. after tagging rows with ids.  Survives executor loss,
    unlike a local checkpoint.

    The shuffle files of this step are deleted at once.  By default Spark keeps
    them until the driver's garbage collection finds their plan unused, and the
    steps of a long job pile up on the executors' disks.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(_DELETE_SHUFFLES, "false")
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        step = df.select("*")  # a plan of its own: that of ``df`` may have run, or run again
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
    return step.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported URI)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
