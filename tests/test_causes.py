"""Triage of failing builds, suspects and mask candidates, compared with plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

import brute
from failscope.plans import causes
from helpers import approx_equal, records, rows_of, sort_key

CLEANED = ("test_suite", "execution_result", "failure_message_1", "failure_message_2")


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    rows = [r | {c: brute.clean(r[c]) for c in CLEANED} for r in records(data_dir, "test_executions")]
    return data_dir, rows, {r["run_id"]: r for r in records(data_dir, "test_runs")}


def _usual_categories(data_dir):
    current = {}
    for label in sorted(records(data_dir, "triage_labels"), key=lambda r: (r["labeled_at"], r["label_id"])):
        current[label["execution_id"]] = label
    votes = defaultdict(Counter)
    for label in current.values():
        if brute.message(label["message"]) is not None:
            votes[brute.sig(label["message"])][label["category"]] += 1
    return {s: min(c, key=lambda k: (-c[k], k)) for s, c in votes.items()}


def test_build_failure_triage(spark, case):
    data_dir, rows, runs = case
    latest = {}
    for r in sorted(rows, key=lambda r: r["ingested_at"]):
        latest[r["execution_id"]] = r
    tests = defaultdict(lambda: defaultdict(list))
    for r in latest.values():
        if r["test_suite"] is not None and r["test_name"] is not None and r["run_id"] in runs:
            tests[r["test_suite"], r["test_name"]][r["run_id"]].append(r)
    teams = {r["suite_name"]: r["team"] for r in records(data_dir, "suites")}
    categories = _usual_categories(data_dir)
    expected = []
    for (suite, name), by_run in tests.items():
        main = None
        for run_id in sorted(by_run, key=lambda i: (runs[i]["started_at"], i)):
            good = any(r["execution_result"] == "PASSED" for r in by_run[run_id])
            failing = [r for r in by_run[run_id] if brute.failing(r)]
            if not good and not failing:
                continue
            if not good:
                told = [
                    (r["started_at"], r["execution_id"], m)
                    for r in failing
                    if (m := brute.message(r["failure_message_1"]) or brute.message(r["failure_message_2"]))
                ]
                sig = brute.sig(max(told)[2]) if told else None
                verdict = "untested" if main is None else "new" if main[1] else "known"
                expected.append((run_id, suite, name, runs[run_id]["branch"], teams.get(suite), verdict,
                                 main and main[0], sig, categories.get(sig)))
            if runs[run_id]["branch"] == "main":
                main = run_id, good
    assert {row[5] for row in expected} >= {"new", "untested"}
    assert rows_of(causes.build_failure_triage(spark, data_dir)) == sorted(expected, key=sort_key)


def test_signature_suspects(spark, case):
    data_dir, rows, runs = case

    def values(row):
        run = runs.get(row["run_id"], {})
        return [(a, v) for a in causes.ATTRIBUTES if (v := row[a] if a in row else run.get(a)) is not None]

    usual = Counter(pair for r in rows for pair in values(r))
    totals, found = Counter(), defaultdict(Counter)
    for row, sig, _, _ in brute.events(rows):
        totals[sig] += 1
        for attribute, value in values(row):
            found[sig, attribute][value] += 1
    expected = []
    for (sig, attribute), counts in found.items():
        if totals[sig] >= 20:
            share = {v: Fraction(totals[sig] * usual[attribute, v], len(rows)) for v in counts}
            best = min(counts, key=lambda v: (share[v] - counts[v], v))
            expected.append((sig, attribute, best, counts[best], float(share[best]), totals[sig]))
    assert expected
    assert approx_equal(rows_of(causes.signature_suspects(spark, data_dir)), sorted(expected, key=sort_key))


def _patterns(counts):
    found = defaultdict(list)
    for sig, events in counts.items():
        words = sig.split(" ")
        for i, word in enumerate(words):
            found[" ".join([*words[:i], "<*>", *words[i + 1 :]]), i + 1].append((word, events))
    rows = [
        (*key, len(v), sum(e for _, e in v), min(v)[0], max(v)[0]) for key, v in found.items() if len(v) > 1
    ]
    return sorted(rows, key=sort_key)


def test_mask_candidates(spark, case):
    data_dir, rows, _ = case
    expected = _patterns(Counter(sig for _, sig, _, _ in brute.events(rows)))
    assert expected
    assert rows_of(causes.mask_candidates(spark, data_dir)) == expected


def test_differing_words(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    counts = {"": 1, "a": 2, "b": 3, "a b": 1, "b a": 1, "a a": 4, "a b a": 1, "<*> b": 2, long: 5, long + "0": 7}
    got = causes.differing_words(spark.createDataFrame(list(counts.items()), "signature string, events long"))
    assert rows_of(got) == _patterns(counts)
