"""Versioned snapshot folders: publish a table atomically, read the latest one.

A table root holds one sub-folder per version (``v=00000000000000000001``).
A version is visible once Spark's commit has written its ``_SUCCESS`` marker,
so a job stopped half-way leaves no partial version that readers could see,
and re-running the same version overwrites only that version's own folder.
Paths go through Hadoop's FileSystem API, so any store Spark can write to
works.

A version holds either the whole table (``publish``) or new contents of some
of its buckets (``merge_buckets``, ``publish_buckets``). Rows are dealt to
buckets by a hash of key columns, and a bucket that a version leaves out keeps
the files of an older one. Publishing the whole table again folds the versions
before it into one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "v="
BUCKET = "_bucket"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:020d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write has committed, in ascending order."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def publish(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as ``version`` of the table at ``root`` and return its path."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version, or None (or an empty frame of ``schema``)."""
    folders = current_folders(spark, root)
    if not folders:
        # The limit tells Spark that there are no rows, so that joins with them cost nothing.
        return spark.createDataFrame([], schema).limit(0) if schema is not None else None
    return spark.read.parquet(*folders.values())


def current_folders(spark: SparkSession, root: str, below: int | None = None) -> dict[str | None, str]:
    """The folder with the current rows of each bucket, as of the last version (before ``below``).

    A table stored whole has one folder, under None.
    """
    newest = {}
    for version in reversed(committed_versions(spark, root)):
        if below is not None and version >= below:
            continue
        path = version_path(root, version)
        names = list_names(spark, path)
        if any(name.startswith("part-") for name in names):
            return newest or {None: path}
        for name in names:
            if name.startswith(f"{BUCKET}="):
                newest.setdefault(name.split("=", 1)[1], f"{path}/{name}")
    return newest


def publish_buckets(df: DataFrame, root: str, version: int, keys: Sequence[str], count: int) -> str:
    """Write ``df`` as the new contents of the buckets its rows fall into, and return the path.

    Rows are dealt out by bucket before they are written, so that a bucket gets few files;
    adaptive execution splits a large one.
    """
    path = version_path(root, version)
    dealt = df.withColumn(BUCKET, _bucket(keys, count)).hint("rebalance", F.col(BUCKET))
    writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(BUCKET).parquet(path)
    return path


def merge_buckets(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    count: int,
    version: int | None = None,
    combined: bool = False,
) -> int:
    """Merge ``batch`` into the table at ``root``, rewriting only the buckets of its rows.

    ``combine`` takes the stored and the new rows of these buckets together and returns the rows
    to keep; rows that it compares must agree in ``keys``. ``count`` is the number of buckets of
    a new table; an existing one keeps its own, and a table stored whole is rewritten in buckets
    once. ``version`` is the number to publish, the next one by default: publishing a number
    again starts from the versions before it. ``batch`` is read twice and must not change in
    between. ``combined`` says that ``combine`` would leave the batch alone as it is, so it is only
    called where there are stored rows. Returns the version that holds the result; a batch without rows adds none.
    """
    stored = current_folders(spark, root, below=version)
    last = max((v for v in committed_versions(spark, root) if version is None or v < version), default=0)
    version = version or last + 1
    in_buckets = bool(stored) and None not in stored
    if in_buckets:
        count = int(next(iter(stored)).split("-")[0])
    touched = {row[0] for row in batch.select(_bucket(keys, count)).distinct().collect()}
    if not touched:
        if not stored:
            publish(batch, root, version)
        return last or version
    old = [path for bucket, path in stored.items() if bucket in touched or not in_buckets]
    rows = spark.read.parquet(*old).select(*batch.columns).unionByName(batch) if old else batch
    publish_buckets(combine(rows) if old or not combined else rows, root, version, keys, count)
    return version


def written_buckets(spark: SparkSession, root: str, version: int) -> tuple[DataFrame, int] | None:
    """The rows of the buckets that ``version`` wrote, and how many buckets the table has.

    None for a version that holds the whole table.
    """
    path = version_path(root, version)
    buckets = [name for name in list_names(spark, path) if name.startswith(f"{BUCKET}=")]
    if not buckets:
        return None
    return spark.read.parquet(path).drop(BUCKET), int(buckets[0].split("=", 1)[1].split("-")[0])


def _bucket(keys: Sequence[str], count: int):
    """Name of a row's bucket: the number of buckets and its own number."""
    return F.concat(F.lit(f"{count}-"), F.pmod(F.hash(*keys), F.lit(count)).cast("string"))


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the entries directly under ``root`` (empty if it does not exist)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
