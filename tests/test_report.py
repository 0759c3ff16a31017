"""The suite error report: golden case, brute-force comparisons and laws."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from pyspark.sql import functions as F

from failscope.operators.report import display_names, label_report, report_columns, suite_report
from failscope.plans import catalog, core, merge, timeline
from helpers import records

# Small golden case: row_id, suite, status, msg1, msg2 (made-up messages).
GOLDEN = [
    (0, "A", "FAILED", "Timeout after 30 s", "TIMEOUT  after 45 s"),
    (1, "A", "UNSTABLE", "Timeout after 7 s", "Host 10.0.0.1 down"),
    (2, "A", "FAILED", "Host 10.0.0.2 down", None),
    (3, "A", "FAILED", "Disk full", None),
    (4, "A", "UNSTABLE", None, " \t "),
    (5, "A", "PASSED", "Disk full", None),
    (6, "A", "failed", "Disk full", None),
    (7, "B", "FAILED", "Beta", "Alpha"),
    (8, "C", "FAILED", None, None),
    (9, None, "FAILED", "Disk full", None),
    (10, "D", "UNSTABLE", "Disk full", None),
]
GOLDEN_REPORT = [
    ("A", "Host 10.0.0.2 down", 2, 1, 1, "Timeout after 30 s", 2, 1, 1, 1, 1, 0),
    ("B", "Alpha", 1, 1, 0, "Beta", 1, 1, 0, 0, 0, 0),
    ("D", "Disk full", 1, 0, 1, "", 0, 0, 0, 0, 0, 0),
]
SCHEMA = "row_id long, suite string, status string, msg1 string, msg2 string"


def _report(spark, rows, n, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return suite_report(
        df, keys=("suite",), n=n, order=("row_id",), messages=("msg1", "msg2"), status="status", **kw
    )


def test_golden(spark):
    got = [tuple(r) for r in _report(spark, GOLDEN, 2).collect()]
    assert got == GOLDEN_REPORT


def test_golden_matches_brute(spark):
    dicts = [dict(zip(["row_id", "suite", "status", "msg1", "msg2"], r)) for r in GOLDEN]
    exp = brute.report(
        [{**d, "test_suite": d["suite"]} for d in dicts], n=2, keys=("suite",), order=("row_id",),
        messages=("msg1", "msg2"), status="status",
    )
    assert exp == GOLDEN_REPORT


def test_zero_slots(spark):
    got = [tuple(r) for r in _report(spark, GOLDEN, 0).collect()]
    assert got == [("A", 5, 3, 2), ("B", 2, 1, 0), ("D", 1, 0, 1)]


def test_negative_n_rejected(spark):
    with pytest.raises(ValueError):
        _report(spark, GOLDEN, -1)


def test_no_failures_gives_empty_report_with_all_columns(spark):
    rows = [(0, "A", "PASSED", "x", None)]
    df = _report(spark, rows, 5)
    assert df.count() == 0
    assert df.columns == ["suite", *report_columns(5)]


def test_labels(spark):
    df = label_report(_report(spark, GOLDEN, 2), "suite", 2)
    names = display_names("suite", 2)
    assert df.columns[0] == "Test Suite Name"
    assert df.columns == [names[c] for c in ["suite", *report_columns(2)]]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suite_error_report_matches_brute(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in core.suite_error_report(spark, data_dir).collect()]
    assert got == brute.report(records(data_dir, "test_executions"))


def test_top10_law(spark, sf001):
    five = {r[0]: r for r in core.suite_error_report(spark, sf001).collect()}
    ten = {r[0]: r for r in core.suite_error_report_top10(spark, sf001).collect()}
    assert five.keys() == ten.keys()
    for suite, r5 in five.items():
        r10 = ten[suite]
        assert tuple(r10[1:21]) == tuple(r5[1:21])
        tail = sum(r10[1 + 4 * i + 1] for i in range(5, 10))
        assert r10.other_events + tail == r5.other_events


def test_curated_matches_brute(spark, odd):
    rows = records(odd, "test_executions")
    latest = {}
    for r in rows:
        cur = latest.get(r["execution_id"])
        if cur is None or r["ingested_at"] > cur["ingested_at"]:
            latest[r["execution_id"]] = r
    exp = brute.report(list(latest.values()), order=("execution_id",))
    got = [tuple(r) for r in merge.suite_error_report_curated(spark, odd).collect()]
    assert got == exp


def test_curated_ignores_repeated_deliveries(spark, sf0001, tmp_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    t = pq.read_table(f"{sf0001}/test_executions.parquet")
    doubled = pa.concat_tables([t, t.slice(0, 200)])
    pq.write_table(doubled, f"{tmp_dir}/test_executions.parquet")
    a = [tuple(r) for r in merge.suite_error_report_curated(spark, sf0001).collect()]
    b = [tuple(r) for r in merge.suite_error_report_curated(spark, tmp_dir).collect()]
    assert a == b


def test_branch_report_matches_brute(spark, sf001):
    runs = {r["run_id"]: r["branch"] for r in records(sf001, "test_runs")}
    rows = [
        {**r, "branch": runs[r["run_id"]]} for r in records(sf001, "test_executions") if r["run_id"] in runs
    ]
    exp = brute.report(rows, keys=("branch", "test_suite"))
    got = [tuple(r) for r in catalog.branch_suite_error_report(spark, sf001).collect()]
    assert got == exp


def test_daily_reports_match_brute(spark, sf001):
    rows = [{**r, "report_date": r["ingested_at"].date()} for r in records(sf001, "test_executions")]
    exp = brute.report(rows, keys=("report_date", "test_suite"))
    got = [tuple(r) for r in timeline.daily_suite_reports(spark, sf001).collect()]
    assert got == exp


def test_daily_report_writer_resumes_and_redoes(spark, sf0001, tmp_dir):
    out = f"{tmp_dir}/daily"
    first = timeline.write_daily_reports(spark, sf0001, out, days_per_job=3)
    assert first
    assert timeline.write_daily_reports(spark, sf0001, out) == []
    redo = timeline.write_daily_reports(spark, sf0001, out, days=[first[0]])
    assert redo == [first[0]]
    written = spark.read.parquet(out)
    expected = timeline.daily_suite_reports(spark, sf0001)
    cols = expected.columns
    assert sorted(tuple(r) for r in written.select(*cols).collect()) == sorted(
        tuple(r) for r in expected.collect()
    )


def test_a_redone_day_without_failures_has_no_report(spark, sf0001, tmp_dir):
    out, rows = f"{tmp_dir}/daily", spark.read.parquet(f"{sf0001}/test_executions.parquet")
    day = timeline.write_daily_reports(spark, sf0001, out)[0]
    before = timeline.read_daily_reports(spark, out)
    others = before.filter(F.col("report_date") != day).count()
    assert before.count() > others
    rows.filter(F.to_date("ingested_at") != day).write.parquet(f"{tmp_dir}/data/test_executions.parquet")
    timeline.write_daily_reports(spark, f"{tmp_dir}/data", out, days=[day])
    after = timeline.read_daily_reports(spark, out)
    assert (after.filter(F.col("report_date") == day).count(), after.count()) == (0, others)


STATUS = st.sampled_from(["FAILED", "UNSTABLE", "PASSED", "failed", None])
MESSAGE = st.sampled_from(
    [None, "", " ", "NA", "Timeout after 3 s", "timeout after 4 s", "Disk full", "DISK FULL", "x 10.0.0.1", "y"]
)
ROW = st.tuples(st.sampled_from(["A", "B", "C", None]), STATUS, MESSAGE, MESSAGE)


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, min_size=0, max_size=40), st.integers(min_value=0, max_value=4))
def test_report_properties(spark, rows, n):
    data = [(i, *r) for i, r in enumerate(rows)]
    got = [tuple(r) for r in _report(spark, data, n, ordered=True).collect()] if data else []
    dicts = [dict(zip(["row_id", "suite", "status", "msg1", "msg2"], r)) for r in data]
    exp = brute.report(dicts, n=n, keys=("suite",), order=("row_id",), messages=("msg1", "msg2"), status="status")
    assert got == exp
    for r in got:
        slots = [r[1 + 4 * i: 5 + 4 * i] for i in range(n)]
        events = [s[1] for s in slots]
        assert events == sorted(events, reverse=True)
        for _, e, f, u in slots:
            assert e == f + u
        assert min(r[-3:]) >= 0


def test_partitioning_changes_nothing(spark, sf0001):
    from failscope.sources.tables import executions

    df = executions(spark, sf0001)
    base = [tuple(r) for r in suite_report(df).collect()]
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts, "test_name")
        assert [tuple(r) for r in suite_report(shuffled).collect()] == base
