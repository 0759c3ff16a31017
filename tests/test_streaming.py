"""Streaming jobs: results after a stop and restart equal the batch answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from failscope.plans import core, signatures
from failscope.sources.tables import EXECUTION_COLUMNS
from failscope.streaming import jobs
from helpers import rows_of


def _split(src_dir, dst_dir, parts):
    """Write the executions table as ``parts`` files in landing (ingested_at) order."""
    t = pq.read_table(f"{src_dir}/test_executions.parquet").sort_by("ingested_at")
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst_dir, f"staged_{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _land(paths, dst_dir, upto):
    for i, path in enumerate(paths[:upto]):
        target = os.path.join(dst_dir, f"test_executions_{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(path, target)


@pytest.fixture()
def landing(tmp_dir, sf0001):
    staged = os.path.join(tmp_dir, "staged")
    land = os.path.join(tmp_dir, "land")
    os.makedirs(staged)
    os.makedirs(land)
    return _split(sf0001, staged, 4), land, tmp_dir


def _two_runs(start, spark, landing, **kw):
    paths, land, root = landing
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    _land(paths, land, 2)
    jobs._run(start(spark, land, out, ckpt, available_now=True, max_files_per_trigger=1, **kw))
    _land(paths, land, 4)
    jobs._run(start(spark, land, out, ckpt, available_now=True, max_files_per_trigger=1, **kw))
    jobs._run(start(spark, land, out, ckpt, available_now=True, max_files_per_trigger=1, **kw))
    return out


def test_signature_counts_restart(spark, landing, sf0001):
    out = _two_runs(jobs.start_signature_counts, spark, landing)
    from failscope.sources import snapshots

    got = snapshots.read_latest(spark, out)
    exp = core.signature_counts(spark, sf0001).drop("example_message")
    assert rows_of(got) == rows_of(exp)


def test_suite_report_restart(spark, landing, sf0001):
    out = _two_runs(jobs.start_suite_report, spark, landing)
    from failscope.sources import snapshots

    got = snapshots.read_latest(spark, out)
    assert rows_of(got) == rows_of(core.suite_error_report(spark, sf0001))


def test_only_changed_suites_are_ranked_again(spark, sf0001, tmp_dir):
    from failscope.sources import snapshots

    table = spark.read.parquet(f"{sf0001}/test_executions.parquet")
    suite = core.suite_error_report(spark, sf0001).first()["test_suite"]
    query = {"spark": spark, "data_dir": f"{tmp_dir}/data", "out": f"{tmp_dir}/out", "checkpoint": f"{tmp_dir}/state"}
    written = []
    for n, rows in enumerate([table, table.filter(F.col("test_suite") == suite), table.filter("execution_result = 'PASSED'")]):
        rows.write.parquet(f"{tmp_dir}/data/test_executions_{n}.parquet")
        jobs._run(jobs.start_suite_report(**query, available_now=True))
        written.append(snapshots.current_folders(spark, f"{tmp_dir}/out"))
    assert sum(written[0][b] != written[1][b] for b in written[0]) == 1
    assert written[1] == written[2]
    spark.read.parquet(f"{tmp_dir}/data/*").write.parquet(f"{tmp_dir}/all/test_executions.parquet")
    got = snapshots.read_latest(spark, f"{tmp_dir}/out")
    assert rows_of(got) == rows_of(core.suite_error_report(spark, f"{tmp_dir}/all"))


def test_suite_report_of_an_empty_stream(spark, sf0001, tmp_dir):
    spark.read.parquet(f"{sf0001}/test_executions.parquet").limit(0).write.parquet(f"{tmp_dir}/test_executions.parquet")
    report = jobs.stream_suite_report(spark, tmp_dir)
    assert report.count() == 0
    assert report.columns == core.suite_error_report(spark, tmp_dir).columns
    assert jobs.stream_signature_counts(spark, tmp_dir).count() == 0


def test_alerts_restart(spark, landing, sf0001):
    out = _two_runs(jobs.start_new_signature_alerts, spark, landing)
    got = jobs.read_batches(spark, out)
    ev = signatures.events(spark, sf0001)
    from pyspark.sql import functions as F

    first = ev.groupBy("test_suite", "signature").agg(
        F.min(F.struct("ingested_at", "execution_id", "message_raw")).alias("f")
    )
    exp = first.select("test_suite", "signature", "f.ingested_at", "f.execution_id", "f.message_raw")
    assert rows_of(got) == rows_of(exp)
    assert got.count() == got.select("test_suite", "signature").distinct().count()


def test_dedup_restart(spark, landing, sf0001):
    out = _two_runs(jobs.start_dedup_deliveries, spark, landing)
    got = jobs.read_batches(spark, out).select(*EXECUTION_COLUMNS)
    assert got.count() == got.select("execution_id").distinct().count()
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{sf0001}/test_executions.parquet").select(*EXECUTION_COLUMNS)
    w = Window.partitionBy("execution_id").orderBy("ingested_at")
    exp = raw.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    assert rows_of(got) == rows_of(exp)


def test_a_late_older_delivery_replaces_a_newer_one(spark, sf0001, tmp_dir):
    row = spark.read.parquet(f"{sf0001}/test_executions.parquet").select(*EXECUTION_COLUMNS).limit(1)
    query = {"spark": spark, "data_dir": f"{tmp_dir}/data", "out": f"{tmp_dir}/out", "checkpoint": f"{tmp_dir}/state"}
    for n, time in enumerate(["2026-06-03", "2026-06-01", "2026-06-02"]):
        delivery = row.withColumn("ingested_at", F.lit(time).cast("timestamp_ntz")).withColumn("attempt", F.lit(n))
        delivery.write.parquet(f"{tmp_dir}/data/test_executions_{n}.parquet")
        jobs._run(jobs.start_dedup_deliveries(**query, available_now=True))
    assert [r["attempt"] for r in jobs.first_deliveries(spark, f"{tmp_dir}/out").collect()] == [1]


def test_hourly_windows_are_final(spark, landing, sf0001):
    out = _two_runs(jobs.start_hourly_failures, spark, landing)
    got = {(r.window_start, r.test_suite): (r.executions, r.failing) for r in spark.read.parquet(out).collect()}
    from failscope.plans import timeline

    batch = {(r.window_start, r.test_suite): (r.executions, r.failing)
             for r in timeline.hourly_failure_counts(spark, sf0001).collect()}
    assert got
    late = [k for k, v in got.items() if batch[k] != v]
    # Windows are emitted once; rows landing after their window closed are dropped, never added.
    assert all(got[k][0] <= batch[k][0] for k in late)


def test_stream_queries_over_a_data_set(spark, sf0001):
    assert rows_of(jobs.stream_suite_report(spark, sf0001)) == rows_of(core.suite_error_report(spark, sf0001))
    assert jobs.stream_dedup_deliveries(spark, sf0001).count() == (
        spark.read.parquet(f"{sf0001}/test_executions.parquet").select("execution_id").distinct().count()
    )
