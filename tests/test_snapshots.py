"""Tables kept in buckets: a merge writes only the buckets of its rows."""

from __future__ import annotations

import os

from failscope.plans import merge
from failscope.sources import snapshots
from failscope.sources.tables import EXECUTION_COLUMNS
from helpers import rows_of


def _total(rows):
    return rows.groupBy("k").sum("n").withColumnRenamed("sum(n)", "n")


def _merge(spark, root, rows, **options):
    return snapshots.merge_buckets(spark, root, spark.createDataFrame(rows, "k string, n long"), ["k"], _total, 8, **options)


def test_merge_leaves_other_buckets_alone(spark, tmp_dir):
    assert _merge(spark, tmp_dir, [(f"k{i}", 1) for i in range(100)] + [(None, 1)]) == 1
    before = snapshots.current_folders(spark, tmp_dir)
    assert len(before) == 8
    assert _merge(spark, tmp_dir, [("k7", 5), ("k7", 1), (None, 2)]) == 2
    after = snapshots.current_folders(spark, tmp_dir)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    expected = [(f"k{i}", 7 if i == 7 else 1) for i in range(100)] + [(None, 3)]
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == sorted(expected, key=lambda r: (r[0] is not None, r[0]))


def test_a_version_published_again_starts_from_those_before_it(spark, tmp_dir):
    _merge(spark, tmp_dir, [("a", 1), ("b", 1)], version=1)
    for _ in range(2):
        _merge(spark, tmp_dir, [("a", 1)], version=2)
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == [("a", 2), ("b", 1)]


def test_tables_stored_whole_and_batches_without_rows(spark, tmp_dir):
    assert _merge(spark, tmp_dir, []) == 1
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == []
    snapshots.publish(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), tmp_dir, 2)
    assert _merge(spark, tmp_dir, []) == 2
    assert _merge(spark, tmp_dir, [("a", 1)]) == 3
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == [("a", 2), ("b", 1)]
    snapshots.publish(snapshots.read_latest(spark, tmp_dir), tmp_dir, 4)
    assert list(snapshots.current_folders(spark, tmp_dir)) == [None]
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == [("a", 2), ("b", 1)]


def test_a_stopped_version_is_not_read(spark, tmp_dir):
    _merge(spark, tmp_dir, [("a", 1)])
    _merge(spark, tmp_dir, [("a", 1)])
    os.remove(f"{snapshots.version_path(tmp_dir, 2)}/_SUCCESS")
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == [("a", 1)]
    _merge(spark, tmp_dir, [("a", 4)])
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == [("a", 5)]


def test_upserts_write_the_buckets_of_their_executions(spark, sf0001, tmp_dir):
    raw = spark.read.parquet(f"{sf0001}/test_executions.parquet").select(*EXECUTION_COLUMNS)
    merge.upsert_executions(spark, tmp_dir, raw)
    before = snapshots.current_folders(spark, tmp_dir)
    merge.upsert_executions(spark, tmp_dir, raw.limit(1))
    after = snapshots.current_folders(spark, tmp_dir)
    assert sum(before[b] != after[b] for b in before) == 1
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == rows_of(merge.executions_upsert(spark, sf0001))


def test_a_missing_table_costs_a_join_nothing(spark, tmp_dir):
    missing = snapshots.read_latest(spark, f"{tmp_dir}/missing", "id long, n long")
    joined = spark.range(3).join(missing, "id", "left")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(joined) == [(0, None), (1, None), (2, None)]


def test_new_buckets_take_a_combined_batch_as_it_is(spark, tmp_dir):
    asked = []

    def total(rows):
        asked.append(rows)
        return _total(rows)

    for n in (1, 2):
        batch = spark.createDataFrame([("a", n)], "k string, n long")
        snapshots.merge_buckets(spark, tmp_dir, batch, ["k"], total, 8, combined=True)
        assert len(asked) == n - 1
    assert rows_of(snapshots.read_latest(spark, tmp_dir)) == [("a", 3)]
