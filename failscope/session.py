"""Session helpers: Spark settings the jobs rely on and their shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress and state there. It must be on storage every executor reaches.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder on shared storage "
            "(for example with --conf spark.checkpoint.dir=hdfs:///tmp/checkpoints)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the session's checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for a job's tables and state, inside the shared checkpoint folder.

    With ``fresh`` a new unique sub-folder is returned so that separate runs
    never share state; otherwise the same path is returned on every call so a
    restarted job finds its progress.
    """
    base = f"{checkpoint_root(spark)}/failscope/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a new work folder and return it from there.

    Spark removes the shuffle files of this write when it ends. Nothing reads them again, and they
    would otherwise stay on the executors' disks for as long as the driver's memory suffices.
    """
    spark = table.sparkSession
    path, before = work_folder(spark, name), spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)
    return spark.read.schema(table.schema).parquet(path)
