"""Reports from counts kept per landing day equal reports over the executions themselves."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from failscope.operators.report import suite_report
from failscope.plans import core, history
from failscope.sources.tables import executions, raw_executions
from helpers import records, rows_of, sort_key


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_report_from_history_equals_the_full_report(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = history.suite_report_from_history(spark, data_dir)
    full = core.suite_error_report(spark, data_dir)
    assert got.columns == full.columns
    assert rows_of(got) == rows_of(full)


def test_weekly_reports(spark, odd):
    week = F.to_date(F.date_trunc("week", "ingested_at"))
    expected = suite_report(executions(spark, odd).withColumn("week", week), keys=("week", "test_suite"))
    assert rows_of(history.weekly_suite_reports(spark, odd)) == rows_of(expected)


def test_updates_read_new_days_only(spark, sf0001, tmp_dir):
    raw = raw_executions(spark, sf0001)
    day = datetime.date(2026, 6, 12)
    times = sorted(r[0] for r in raw.filter(F.to_date("ingested_at") == F.lit(day)).select("ingested_at").collect())
    begun = raw.filter(F.col("ingested_at") < F.lit(times[len(times) // 2]).cast("timestamp_ntz"))
    assert history.update_counts(spark, begun, tmp_dir) == day
    # Rows of earlier days are gone from the second input: only the stored counts can supply them.
    rest = raw.filter(F.col("ingested_at") >= F.lit(day).cast("timestamp_ntz"))
    last = history.update_counts(spark, rest, tmp_dir)
    assert last == raw.select(F.to_date(F.max("ingested_at"))).first()[0]
    assert history.update_counts(spark, rest, tmp_dir) == last
    assert rows_of(history.report_of_counts(history.stored_counts(spark, tmp_dir))) == rows_of(
        core.suite_error_report(spark, sf0001)
    )

    first, until = datetime.date(2026, 5, 25), datetime.date(2026, 6, 24)
    part = executions(spark, sf0001).filter(F.to_date("ingested_at").between(F.lit(first), F.lit(until)))
    got = history.report_of_counts(history.stored_counts(spark, tmp_dir, first, until))
    assert rows_of(got) == rows_of(suite_report(part))

    # A day counted again after its failures were withdrawn leaves the report; other days stay.
    gone = datetime.date(2026, 5, 27)
    kept = raw.filter(F.to_date("ingested_at") != F.lit(gone))
    assert history.update_counts(spark, kept, tmp_dir, days=[gone]) == last
    got = history.report_of_counts(history.stored_counts(spark, tmp_dir, first, until))
    assert rows_of(got) == rows_of(suite_report(part.filter(F.to_date("ingested_at") != F.lit(gone))))


def test_history_of_an_empty_table(spark, sf0001, tmp_dir):
    raw_executions(spark, sf0001).limit(0).write.parquet(f"{tmp_dir}/test_executions.parquet")
    assert history.suite_report_from_history(spark, tmp_dir).count() == 0
    assert history.weekly_suite_reports(spark, tmp_dir).count() == 0
    assert history.weekly_error_movement(spark, tmp_dir).count() == 0


def _movement(data_dir, until=None):
    """The expected top errors of the week up to each landing day, counted from the executions."""
    cleaned = ("test_suite", "execution_result", "failure_message_1", "failure_message_2")
    rows = [r | {c: brute.clean(r[c]) for c in cleaned} for r in records(data_dir, "test_executions")]
    rows = [r for r in rows if until is None or r["ingested_at"].date() <= until]
    by_suite = defaultdict(list)
    for r, sig, position, raw in brute.events(rows):
        if r["test_suite"] is not None:
            key = position, r["ingested_at"], r["execution_id"], raw
            by_suite[r["test_suite"]].append((r["ingested_at"].date(), sig, r["execution_result"], key))
    expected = []
    for date in {r["ingested_at"].date() for r in rows}:
        for suite, events in by_suite.items():
            weeks = defaultdict(list), defaultdict(list)
            for day, sig, status, key in events:
                if 0 <= (date - day).days < 14:
                    weeks[(date - day).days // 7][sig].append((status, key))
            now, before = (sorted(week, key=lambda s: (-len(week[s]), s)) for week in weeks)
            for rank, sig in enumerate(now[:5], start=1):
                found = weeks[0][sig]
                failed = sum(status == "FAILED" for status, _ in found)
                expected.append((date, suite, rank, sig, len(found), failed, len(found) - failed,
                                 min(key for _, key in found)[3], len(weeks[1].get(sig, ())),
                                 before.index(sig) + 1 if sig in before else None))
    return sorted(expected, key=sort_key)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_weekly_error_movement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert rows_of(history.weekly_error_movement(spark, data_dir)) == _movement(data_dir)


def test_error_movement_day_by_day(spark, sf0001, tmp_dir):
    raw, until = raw_executions(spark, sf0001), datetime.date(2026, 6, 12)
    landed = F.to_date("ingested_at")
    history.update_counts(spark, raw.filter(landed <= F.lit(until)), tmp_dir)
    counts, dates = history.stored_counts(spark, tmp_dir), history.landing_days(spark, tmp_dir)
    assert rows_of(history.error_movement(counts, dates)) == _movement(sf0001, until)
    # Only rows of the last day on are there to be read; counting a day twice changes nothing.
    history.update_counts(spark, raw.filter(landed >= F.lit(until)), tmp_dir)
    history.update_counts(spark, raw, tmp_dir, days=[until])
    counts, dates = history.stored_counts(spark, tmp_dir), history.landing_days(spark, tmp_dir)
    assert rows_of(history.error_movement(counts, dates)) == _movement(sf0001)


def test_signatures_of_the_week_before_are_not_sorted(spark, odd, tmp_dir):
    history.update_counts(spark, raw_executions(spark, odd), tmp_dir)
    movement = history.error_movement(history.stored_counts(spark, tmp_dir), history.landing_days(spark, tmp_dir))
    plan = movement._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin [report_date" in plan
