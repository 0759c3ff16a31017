"""The register of issues, fed at once and in batches, compared with a plain-Python version."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from failscope.plans import issues
from failscope.sources.tables import raw_executions
from helpers import records, rows_of, sort_key

CLEANED = ("test_suite", "execution_result", "failure_message_1", "failure_message_2")
WEEK = datetime.timedelta(days=7)


def _register(rows):
    latest = {}
    for r in sorted(rows, key=lambda r: r["ingested_at"]):
        latest[r["execution_id"]] = r | {c: brute.clean(r[c]) for c in CLEANED}
    found = defaultdict(list)
    for r, sig, _, _ in brute.events(latest.values()):
        if r["test_suite"] is not None:
            found[r["test_suite"], sig].append((r["started_at"], r["test_name"]))
    now = max((r["started_at"] for r in rows), default=None)
    out = []
    for error, events in found.items():
        series = []
        for event in sorted(events, key=lambda e: e[0]):
            if not series or event[0] - series[-1][-1][0] > WEEK:
                series.append([])
            series[-1].append(event)
        for no, part in enumerate(series, start=1):
            tests = {name for _, name in part if name is not None}
            state = "open" if now - part[-1][0] <= WEEK else "closed"
            out.append((*error, no, part[0][0], part[-1][0], len(part), len(tests), state))
    return sorted(out, key=sort_key)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_register_of_all_deliveries(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = _register(records(data_dir, "test_executions"))
    assert {row[2] for row in expected} > {1}
    assert rows_of(issues.error_issue_register(spark, data_dir)) == expected


def test_batches_in_any_order(spark, odd, tmp_dir):
    raw = raw_executions(spark, odd)
    expected = _register(records(odd, "test_executions"))
    part = F.pmod(F.hash("execution_id", "ingested_at"), F.lit(3))
    for batch in (2, 0, 0, 1):
        issues.update_issues(spark, tmp_dir, raw.filter(part == batch), buckets=4)
    assert rows_of(issues.issue_register(spark, tmp_dir)) == expected


def test_late_and_corrected_results(spark, sf0001, tmp_dir):
    day = datetime.datetime(2026, 3, 1)
    template = records(sf0001, "test_executions")[0]

    def failure(number, started, delivered, message="disk is full", result="FAILED", suite="io"):
        return template | {
            "execution_id": number, "test_suite": suite, "test_name": f"t{number}", "execution_result": result,
            "failure_message_1": message, "failure_message_2": None, "started_at": day + datetime.timedelta(days=started),
            "ingested_at": day + datetime.timedelta(days=delivered),
        }

    batches = [
        [failure(1, 0, 1), failure(2, 14, 15)],
        [failure(3, 7, 20)],  # joins both issues, exactly a week from each
        [failure(3, 7, 19, message="an older delivery")],
        [failure(2, 14, 21, message=None, result="PASSED"), failure(4, 30, 31, suite=None)],
        [failure(1, 0, 22, suite="net"), failure(3, 7, 22, message="no route")],
        [],
    ]
    schema, fed = raw_executions(spark, sf0001).schema, []
    for batch in batches:
        fed += batch
        rows = [tuple(r[f.name] for f in schema) for r in batch]
        issues.update_issues(spark, tmp_dir, spark.createDataFrame(rows, schema), buckets=2)
        assert rows_of(issues.issue_register(spark, tmp_dir)) == _register(fed)


def test_register_without_deliveries(spark, sf0001, tmp_dir):
    issues.update_issues(spark, tmp_dir, raw_executions(spark, sf0001).limit(0))
    assert issues.issue_register(spark, tmp_dir).count() == 0
