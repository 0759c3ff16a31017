"""Structured Streaming jobs over execution results as they land.

Every job reads the executions table as a file stream, keeps its progress
(and any state) under a checkpoint location, and publishes results so that a
stop and restart neither loses nor double counts rows:

* ``start_signature_counts`` and ``start_suite_report`` keep their counts in
  Spark's state store (a streaming aggregation). Each micro-batch hands on only
  the counts that it changed, and a new snapshot version holds only the buckets
  of the suites concerned.
* ``start_new_signature_alerts`` pre-aggregates each micro-batch to the first
  event per (suite, signature) and appends the pairs not alerted before; the
  alerts already written are the set of seen pairs.
* ``start_dedup_deliveries`` appends each execution the first time it is
  delivered, and again only if an earlier delivery of it arrives late; what is
  already written is the set of seen executions.
* ``start_hourly_failures`` counts hourly windows with a watermark and appends
  each window once it is final; rows later than the lateness bound are
  dropped.

Batch outputs are written into folders named after the micro-batch id and
overwritten when a batch is replayed after a failure, so replays are
idempotent. The ``stream_*`` functions run a job to completion over a data
set (``availableNow``) in a fresh folder under the checkpoint root and return
the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from failscope.functions.text import is_failing
from failscope.operators.messages import signature_events
from failscope.operators.report import pivot_report, report_columns, report_counts
from failscope.session import work_folder
from failscope.sources import snapshots
from failscope.sources.tables import EXECUTION_COLUMNS, null_tokens

SUITE = "test_suite"

# Published counts and reports are kept in this many buckets of suites.
SUITE_BUCKETS = 64


def execution_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The executions table of a data set as a file stream (new files become new rows).

    ``test_executions*.parquet`` in ``data_dir`` may be files or folders of part
    files; they are read in arrival order, ``max_files_per_trigger`` at a time.
    """
    tables = f"{data_dir.rstrip('/')}/test_executions*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(tables).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:020d}"


def _committed_batches(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in snapshots.list_names(spark, root):
        if name.startswith("batch_id=") and snapshots.exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_batches(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """Union of the committed per-batch outputs under ``root`` (ids < ``below``)."""
    ids = [b for b in _committed_batches(spark, root) if below is None or b < below]
    if not ids:
        return None
    return spark.read.parquet(*[_batch_dir(root, b) for b in ids])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# --- signature counts -----------------------------------------------------


def newest_counts(rows: DataFrame) -> DataFrame:
    """One row per (suite, signature): the newest of its counts.

    Every execution that changes a count adds one to its failed or unstable tests, so the newest
    row has the most of both.
    """
    rest = F.struct(*[c for c in rows.columns if c not in (SUITE, "signature")])
    tests = F.col("failed_tests") + F.col("unstable_tests")
    return rows.groupBy(SUITE, "signature").agg(F.max_by(rest, tests).alias("_row")).select(SUITE, "signature", "_row.*")


def publish_changes(spark: SparkSession, changed: DataFrame, out: str, version: int) -> bool:
    """Merge the counts that a micro-batch changed into the table at ``out``; False if there are none."""
    kept = changed.persist()
    try:
        return snapshots.merge_buckets(spark, out, kept, [SUITE], newest_counts, SUITE_BUCKETS, version) == version
    finally:
        kept.unpersist()


def signature_count_table(stream: DataFrame) -> DataFrame:
    """Running per (suite, signature) counts of a stream of executions."""
    ev = signature_events(null_tokens(stream), keep=[SUITE, "execution_result"])
    return (
        ev.filter(F.col(SUITE).isNotNull())
        .groupBy(SUITE, "signature")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("is_failed").cast("long").alias("failed_tests"),
            F.sum("is_unstable").cast("long").alias("unstable_tests"),
        )
    )


def start_signature_counts(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-suite signature counts current at ``out``; each batch writes the suites that it changed."""
    counts = signature_count_table(execution_stream(spark, data_dir, max_files_per_trigger))

    def publish(df: DataFrame, batch_id: int) -> None:
        publish_changes(spark, df, out, batch_id + 1)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(publish), available_now, interval).start()


def stream_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature counts maintained by the streaming job after the whole table arrived."""
    root = work_folder(spark, "stream_signature_counts")
    _run(start_signature_counts(spark, data_dir, f"{root}/out", f"{root}/checkpoint", available_now=True))
    return snapshots.read_latest(spark, f"{root}/out")


# --- wide suite report ----------------------------------------------------


def start_suite_report(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    n: int = 5,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the wide top-N suite report at ``out``; each batch ranks only the suites that it changed.

    The state store holds the per (suite, signature) counts, the example keys
    and the per-suite totals (``report_counts``). Counts that a batch changed are
    merged into the table at ``out``/_counts, and the buckets of suites written
    there are pivoted into the same buckets of the report.
    """
    current = f"{out.rstrip('/')}/_counts"
    stream = null_tokens(execution_stream(spark, data_dir, max_files_per_trigger))
    counts = report_counts(stream, (SUITE,), ("ingested_at", "execution_id"))

    def publish(df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if publish_changes(spark, df, current, version):
            written = spark.read.parquet(snapshots.version_path(current, version))
            report = pivot_report(written.drop(snapshots.BUCKET), (SUITE,), n)
            snapshots.publish_buckets(report, out, version, [SUITE], SUITE_BUCKETS)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(publish), available_now, interval).start()


def stream_suite_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The suite error report as the streaming job publishes it after the whole table."""
    root = work_folder(spark, "stream_suite_report")
    _run(start_suite_report(spark, data_dir, f"{root}/out", f"{root}/checkpoint", n, available_now=True))
    cols = [SUITE, *report_columns(n)]
    types = ["string" if c == SUITE or c.endswith("_message") else "long" for c in cols]
    report = snapshots.read_latest(spark, f"{root}/out", ", ".join(f"{c} {t}" for c, t in zip(cols, types)))
    return report.select(*cols).orderBy(F.col("top1_events").desc(), F.col(SUITE).asc())


# --- first-occurrence alerts ------------------------------------------------


def first_events(batch: DataFrame) -> DataFrame:
    """Per (suite, signature) of a batch: its earliest event by (ingested_at, execution_id)."""
    ev = signature_events(null_tokens(batch), keep=[SUITE, "ingested_at", "execution_id"])
    first = F.min(F.struct("ingested_at", "execution_id", F.col("message_raw")))
    per_pair = ev.filter(F.col(SUITE).isNotNull()).groupBy(SUITE, "signature").agg(first.alias("_f"))
    return per_pair.select(
        SUITE,
        "signature",
        F.col("_f.ingested_at").alias("first_ingested_at"),
        F.col("_f.execution_id").alias("first_execution_id"),
        F.col("_f.message_raw").alias("first_message"),
    )


def start_new_signature_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one alert per (suite, signature) the first time it is seen.

    Each micro-batch is reduced to its first event per pair, then anti-joined
    with the alerts of all earlier batches, so no pair is alerted twice, also
    across restarts.
    """

    def alert(df: DataFrame, batch_id: int) -> None:
        new = first_events(df)
        seen = read_batches(spark, out, below=batch_id)
        if seen is not None:
            new = new.join(seen.select(SUITE, "signature"), [SUITE, "signature"], "left_anti")
        new.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    stream = execution_stream(spark, data_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alert)
    return _trigger(writer, available_now, interval).start()


def stream_new_signature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised by the streaming job after the whole table arrived."""
    root = work_folder(spark, "stream_new_signature_alerts")
    _run(start_new_signature_alerts(spark, data_dir, f"{root}/out", f"{root}/checkpoint", available_now=True))
    return read_batches(spark, f"{root}/out")


# --- de-duplicated deliveries ---------------------------------------------


def start_dedup_deliveries(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each execution with its first delivery; read the result with ``first_deliveries``.

    Each micro-batch is reduced to the earliest delivery per id, and left out if an earlier batch
    wrote that delivery or an older one. The ids and times already written are the job's only
    state, so a stop and restart neither loses nor repeats an execution. An older delivery that
    arrives late is appended as a correction.
    """
    rest = [c for c in EXECUTION_COLUMNS if c != "execution_id"]

    def publish(df: DataFrame, batch_id: int) -> None:
        first = df.groupBy("execution_id").agg(F.min_by(F.struct(*rest), F.col("ingested_at")).alias("_row"))
        seen = read_batches(spark, out, below=batch_id)
        if seen is not None:
            known = seen.groupBy("execution_id").agg(F.min("ingested_at").alias("known"))
            first = first.join(known, "execution_id", "left")
            first = first.filter(F.col("known").isNull() | (F.col("_row.ingested_at") < F.col("known")))
        first.select("execution_id", "_row.*").write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    stream = execution_stream(spark, data_dir, max_files_per_trigger).select(*EXECUTION_COLUMNS)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """One row per execution from the output of ``start_dedup_deliveries``: its oldest delivery."""
    rest = F.struct(*[c for c in EXECUTION_COLUMNS if c != "execution_id"])
    rows = read_batches(spark, out).groupBy("execution_id").agg(F.min_by(rest, F.col("ingested_at")).alias("_row"))
    return rows.select("execution_id", "_row.*")


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries kept by the streaming de-duplication job."""
    root = work_folder(spark, "stream_dedup_deliveries")
    _run(start_dedup_deliveries(spark, data_dir, f"{root}/out", f"{root}/checkpoint", available_now=True))
    return first_deliveries(spark, f"{root}/out")


# --- watermarked hourly failures -------------------------------------------


def start_hourly_failures(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    lateness: str = "2 hours",
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly executions and failures per suite, each window appended once final.

    The watermark trails the latest start time by ``lateness``; rows that
    arrive after their window was finalised are dropped.
    """
    stream = null_tokens(execution_stream(spark, data_dir, max_files_per_trigger))
    # Watermarks need a zoned timestamp; the wall-clock start time is read in
    # the session time zone and converted back for the output.
    counts = (
        stream.filter(F.col(SUITE).isNotNull())
        .withColumn("_event_time", F.col("started_at").cast("timestamp"))
        .withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 hour"), SUITE)
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.count_if(is_failing("execution_result")).alias("failing"),
        )
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            SUITE,
            "executions",
            "failing",
        )
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return _trigger(writer, available_now, interval).start()


def stream_hourly_failures_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly windows emitted by the watermarked streaming job."""
    root = work_folder(spark, "stream_hourly_failures_watermarked")
    _run(start_hourly_failures(spark, data_dir, f"{root}/out", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/out")

