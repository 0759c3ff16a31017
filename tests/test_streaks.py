"""Failing streaks computed per segment and joined across segments."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F


def _expected(flags):
    longest = run = 0
    for f in flags:
        run = run + 1 if f else 0
        longest = max(longest, run)
    return len(flags), longest, run


SEQ = st.lists(st.tuples(st.booleans(), st.integers(min_value=0, max_value=3)), min_size=1, max_size=40)


def _sessions(points, gap):
    out = []
    for t, label in sorted(points):
        if out and (t - out[-1][1]).total_seconds() * 1_000_000 <= gap:
            out[-1][1] = t
            out[-1][2] += 1
            out[-1][3].add(label)
        else:
            out.append([t, t, 1, {label}])
    return sorted((s, e, n, len(labels)) for s, e, n, labels in out)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=400), st.sampled_from(["a", "b", "c"])),
                min_size=1, max_size=60))
def test_sessions_match_sequential_scan(spark, points):
    import datetime as dt

    from failscope.plans.timeline import sessions

    base = dt.datetime(2026, 5, 4, 10, 50)
    rows = [(base + dt.timedelta(minutes=m, seconds=m % 7), label) for m, label in points]
    df = spark.createDataFrame([("h", t, label) for t, label in rows], "host string, ts timestamp_ntz, label string")
    got = sessions(df, "host", "ts", 10 * 60_000_000, F.date_trunc("hour", "ts"), "label")
    got = sorted((r.session_start, r.session_end, r.rows, len(r.label)) for r in got.collect())
    assert got == _sessions(rows, 10 * 60_000_000)
