"""Signature-based queries compared with plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

import brute
from failscope.plans import catalog, core, labels, repairs, signatures, timeline
from helpers import approx_equal, records, rows_of, sort_key

CLEAN_COLS = ("test_suite", "execution_result", "failure_message_1", "failure_message_2")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    rows = []
    for r in records(data_dir, "test_executions"):
        r = dict(r)
        for c in CLEAN_COLS:
            r[c] = brute.clean(r[c])
        rows.append(r)
    ev = brute.events(rows)
    return data_dir, rows, ev


def srt(rows):
    return sorted(rows, key=sort_key)


def test_message_signatures(spark, case):
    data_dir, rows, _ = case
    texts = {brute.message(r[c]) for r in rows for c in ("failure_message_1", "failure_message_2")}
    exp = srt((t, brute.sig(t)) for t in texts if t is not None)
    assert rows_of(core.message_signatures(spark, data_dir)) == exp


def test_per_test_signatures(spark, case):
    data_dir, _, ev = case
    exp = srt(
        (r["execution_id"], r["ingested_at"], r["test_suite"], r["execution_result"], s, p, raw,
         int(r["execution_result"] == "FAILED"), int(r["execution_result"] == "UNSTABLE"))
        for r, s, p, raw in ev
    )
    assert rows_of(core.per_test_signatures(spark, data_dir)) == exp


def _counts(ev):
    out = {}
    for r, s, p, raw in ev:
        if r["test_suite"] is None:
            continue
        c = out.setdefault((r["test_suite"], s), [0, 0, 0, None])
        c[0] += 1
        c[1] += r["execution_result"] == "FAILED"
        c[2] += r["execution_result"] == "UNSTABLE"
        key = (p, r["ingested_at"], r["execution_id"])
        if c[3] is None or key < c[3][0]:
            c[3] = (key, raw)
    return out


def test_signature_counts_top_and_order(spark, case):
    data_dir, rows, ev = case
    counts = _counts(ev)
    exp = srt((k[0], k[1], e, f, u, ex[1]) for k, (e, f, u, ex) in counts.items())
    assert rows_of(core.signature_counts(spark, data_dir)) == exp
    by_suite = defaultdict(list)
    for (suite, s), (e, f, u, ex) in counts.items():
        by_suite[suite].append((s, e, f, u, ex[1]))
    top = []
    for suite, items in by_suite.items():
        items.sort(key=lambda t: (-t[1], t[0]))
        top += [(suite, i + 1, s, ex, e, f, u) for i, (s, e, f, u, ex) in enumerate(items[:5])]
    assert rows_of(core.top_signatures(spark, data_dir)) == srt(top)
    report = brute.report(rows)
    assert rows_of(core.other_bucket(spark, data_dir)) == srt(tuple([r[0], *r[-3:]]) for r in report)
    ordered = [tuple(r) for r in core.ordered_suites(spark, data_dir).orderBy("position").collect()]
    assert ordered == [(r[0], r[2], i + 1) for i, r in enumerate(report)]


def test_global_top_and_spread(spark, case):
    data_dir, _, ev = case
    per = defaultdict(lambda: [0, 0, 0, set(), None])
    for r, s, p, raw in ev:
        if r["test_suite"] is None:
            continue
        c = per[s]
        c[0] += 1
        c[1] += r["execution_result"] == "FAILED"
        c[2] += r["execution_result"] == "UNSTABLE"
        c[3].add(r["test_suite"])
        key = (p, r["ingested_at"], r["execution_id"])
        if c[4] is None or key < c[4][0]:
            c[4] = (key, raw)
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    exp = [(i + 1, s, e, f, u, len(ss), ex[1]) for i, (s, (e, f, u, ss, ex)) in enumerate(ranked)]
    assert rows_of(signatures.global_top_signatures(spark, data_dir)) == exp
    spread = srt((s, len(ss), sorted(ss), e) for s, (e, f, u, ss, ex) in per.items() if len(ss) >= 3)
    assert rows_of(signatures.signature_suite_spread(spark, data_dir)) == spread


def test_time_views(spark, case):
    data_dir, rows, ev = case
    daily = Counter()
    fl = {}
    for r, s, p, raw in ev:
        if r["test_suite"] is None:
            continue
        d = r["started_at"].date()
        daily[(d, r["test_suite"], s, r["execution_result"])] += 1
        c = fl.setdefault((r["test_suite"], s), [r["started_at"], r["started_at"], set(), 0, None])
        c[0] = min(c[0], r["started_at"])
        c[1] = max(c[1], r["started_at"])
        c[2].add(d)
        c[3] += 1
        key = (p, r["ingested_at"], r["execution_id"])
        if c[4] is None or key < c[4][0]:
            c[4] = (key, raw)
    trend = defaultdict(lambda: [0, 0, 0])
    for (d, suite, s, st), n in daily.items():
        t = trend[(d, suite, s)]
        t[0] += n
        t[1] += n if st == "FAILED" else 0
        t[2] += n if st == "UNSTABLE" else 0
    assert rows_of(signatures.daily_signature_trend(spark, data_dir)) == srt((*k, *v) for k, v in trend.items())
    assert rows_of(signatures.signature_first_last_seen(spark, data_dir)) == srt(
        (k[0], k[1], v[0], v[1], len(v[2]), v[3]) for k, v in fl.items()
    )
    horizon = max(r["started_at"] for r in rows) - dt.timedelta(days=7)
    assert rows_of(signatures.new_signatures_last_week(spark, data_dir)) == srt(
        (k[0], k[1], v[0], v[3], v[4][1]) for k, v in fl.items() if v[0] > horizon
    )
    first_day = min(r["started_at"] for r in rows).date()
    last_day = max(r["started_at"] for r in rows).date()
    present = {(k[1], k[2], k[0]): v[0] for k, v in trend.items()}
    changes = []
    for (suite, s, d), n in present.items():
        prev = d - dt.timedelta(days=1)
        if d > first_day and (suite, s, prev) not in present:
            changes.append((suite, s, d, "appeared", n))
        nxt = d + dt.timedelta(days=1)
        if nxt <= last_day and (suite, s, nxt) not in present:
            changes.append((suite, s, nxt, "vanished", n))
    assert rows_of(timeline.signature_day_changes(spark, data_dir)) == srt(changes)


def test_pairs_cardinality_and_tokens(spark, case):
    data_dir, rows, ev = case
    per_row = defaultdict(list)
    for r, s, p, raw in ev:
        per_row[id(r)].append((r, s))
    pairs = defaultdict(lambda: [0, set()])
    for items in per_row.values():
        sigs = sorted(s for _, s in items)
        r = items[0][0]
        for i in range(len(sigs)):
            for j in range(i + 1, len(sigs)):
                pr = pairs[(sigs[i], sigs[j])]
                pr[0] += 1
                if r["test_suite"] is not None:
                    pr[1].add(r["test_suite"])
    assert rows_of(signatures.signature_cooccurrence(spark, data_dir)) == srt(
        (a, b, n, len(ss)) for (a, b), (n, ss) in pairs.items()
    )
    counts = _counts(ev)
    card = defaultdict(list)
    for (suite, s), (e, f, u, ex) in counts.items():
        card[suite].append(e)
    exp = [(suite, len(es), sum(1 for e in es if e == 1), sum(es), max(es) / sum(es)) for suite, es in card.items()]
    assert approx_equal(rows_of(signatures.signature_cardinality(spark, data_dir)), srt(exp))
    import regex

    token = regex.compile(r"[\p{L}\p{Nd}_]*\p{Nd}[\p{L}\p{Nd}_]*")
    exp = []
    for (suite, s), (e, f, u, ex) in counts.items():
        toks = list(dict.fromkeys(token.findall(s)))
        if toks:
            exp.append((suite, s, e, toks))
    assert rows_of(signatures.unmasked_token_audit(spark, data_dir)) == srt(exp)


def test_catalog_and_runs(spark, case):
    data_dir, rows, ev = case
    suites = {s["suite_name"]: s for s in records(data_dir, "suites")}
    runs = {r["run_id"]: r for r in records(data_dir, "test_runs")}
    team = defaultdict(lambda: [0, set()])
    for r, s, p, raw in ev:
        cat = suites.get(r["test_suite"])
        if cat is not None:
            t = team[(cat["team"], s)]
            t[0] += 1
            t[1].add(r["test_suite"])
    by_team = defaultdict(list)
    for (tm, s), (n, ss) in team.items():
        by_team[tm].append((s, n, len(ss)))
    exp = []
    for tm, items in by_team.items():
        items.sort(key=lambda t: (-t[1], t[0]))
        exp += [(tm, i + 1, *t) for i, t in enumerate(items[:5])]
    assert rows_of(catalog.team_error_report(spark, data_dir)) == srt(exp)

    branch = defaultdict(lambda: [0, 0, 0, set()])
    for r, s, p, raw in ev:
        run = runs.get(r["run_id"])
        if run is not None:
            b = branch[(run["branch"], s)]
            b[0] += 1
            b[1] += r["execution_result"] == "FAILED"
            b[2] += r["execution_result"] == "UNSTABLE"
            b[3].add(r["run_id"])
    assert rows_of(catalog.branch_signature_counts(spark, data_dir)) == srt(
        (k[0], k[1], v[0], v[1], v[2], len(v[3])) for k, v in branch.items()
    )

    per_run = defaultdict(lambda: [0, 0, Counter()])
    for r in rows:
        if r["run_id"] is not None:
            per_run[r["run_id"]][0] += 1
            per_run[r["run_id"]][1] += brute.failing(r)
    for r, s, p, raw in ev:
        if r["run_id"] is not None:
            per_run[r["run_id"]][2][s] += 1
    exp = []
    for rid, run in runs.items():
        n, f, c = per_run.get(rid, [0, 0, Counter()])
        top = min(c.items(), key=lambda kv: (-kv[1], kv[0])) if c else (None, 0)
        exp.append((rid, run["branch"], run["job_name"], n, f, len(c), top[0], top[1]))
    assert rows_of(catalog.run_failure_summary(spark, data_dir)) == srt(exp)

    roll = defaultdict(lambda: [0, 0, 0, set()])
    for r, s, p, raw in ev:
        cat = suites.get(r["test_suite"])
        if cat is None:
            continue
        for key in (("team_component", cat["team"], cat["component"]), ("team", cat["team"], None), ("all", None, None)):
            g = roll[key]
            g[0] += 1
            g[1] += r["execution_result"] == "FAILED"
            g[2] += r["execution_result"] == "UNSTABLE"
            g[3].add(s)
    assert rows_of(catalog.signature_rollup_team_component(spark, data_dir)) == srt(
        (*k, v[0], v[1], v[2], len(v[3])) for k, v in roll.items()
    )

    first = {}
    for r, s, p, raw in ev:
        run = runs.get(r["run_id"])
        if r["test_suite"] is None or run is None or run["branch"] != "main":
            continue
        f = first.setdefault((r["test_suite"], s), [None, 0])
        key = (run["started_at"], run["run_id"])
        if f[0] is None or key < f[0]:
            f[0] = key
        f[1] += 1
    exp = []
    for (suite, s), (key, n) in first.items():
        run = runs[key[1]]
        exp.append((suite, s, run["run_id"], run["commit_sha"], run["build_number"], run["started_at"], n))
    assert rows_of(catalog.signature_first_commit(spark, data_dir)) == srt(exp)

    seq = defaultdict(list)
    for run in runs.values():
        seq[(run["job_name"], run["branch"])].append(run)
    prev = {}
    for items in seq.values():
        items.sort(key=lambda r: (r["started_at"], r["run_id"]))
        for a, b in zip(items, items[1:]):
            prev[b["run_id"]] = a["run_id"]
    sigs = defaultdict(Counter)
    for r, s, p, raw in ev:
        if r["run_id"] is not None:
            sigs[r["run_id"]][s] += 1
    exp = []
    for rid, c in sigs.items():
        if rid in prev:
            run = runs[rid]
            for s, n in c.items():
                if s not in sigs.get(prev[rid], {}):
                    exp.append((rid, s, run["job_name"], run["branch"], n))
    assert rows_of(catalog.new_signatures_per_run(spark, data_dir)) == srt(exp)


def test_labels(spark, case):
    data_dir, rows, ev = case
    labelled = {lb["execution_id"] for lb in records(data_dir, "triage_labels")}
    cov = defaultdict(lambda: [0, 0])
    for r, s, p, raw in ev:
        if r["test_suite"] is None:
            continue
        c = cov[(r["test_suite"], s)]
        c[0] += 1
        c[1] += r["execution_id"] in labelled
    assert approx_equal(
        rows_of(signatures.label_coverage(spark, data_dir)),
        srt((k[0], k[1], e, n, n / e) for k, (e, n) in cov.items()),
    )
    current = {}
    for lb in records(data_dir, "triage_labels"):
        cur = current.get(lb["execution_id"])
        if cur is None or (lb["labeled_at"], lb["label_id"]) > (cur["labeled_at"], cur["label_id"]):
            current[lb["execution_id"]] = lb
    votes = defaultdict(Counter)
    for lb in current.values():
        m = brute.message(lb["message"])
        if m is not None:
            votes[brute.sig(m)][lb["category"]] += 1
    latest = {}
    for r in rows:
        cur = latest.get(r["execution_id"])
        if cur is None or r["ingested_at"] > cur["ingested_at"]:
            latest[r["execution_id"]] = r
    exp = []
    for eid, r in latest.items():
        if not brute.failing(r) or eid in labelled:
            continue
        m = brute.message(r["failure_message_1"])
        if m is None or brute.sig(m) not in votes:
            continue
        c = votes[brute.sig(m)]
        cat, n = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
        exp.append((eid, brute.sig(m), cat, n, sum(c.values())))
    assert rows_of(labels.propagate_triage_labels(spark, data_dir)) == srt(exp)
    assert math.isfinite(len(exp))


def test_signature_regressions(spark, case):
    data_dir, rows, ev = case
    daily = Counter()
    for r, s, p, raw in ev:
        if r["test_suite"] is not None:
            daily[(r["test_suite"], s, r["started_at"].date())] += 1
    exp = []
    for (suite, s, d), n in daily.items():
        past = sum(daily.get((suite, s, d - dt.timedelta(days=k)), 0) for k in range(1, 8)) / 7.0
        ratio = n / max(past, 1.0)
        if n >= 5 and ratio >= 3.0:
            exp.append((d, suite, s, n, past, ratio))
    got = rows_of(timeline.signature_regressions(spark, data_dir))
    assert approx_equal(got, srt(exp))


def test_flaky_signatures(spark, case):
    data_dir, rows, ev = case
    passed = {
        (r["test_suite"], r["test_name"], r["run_id"])
        for r in rows
        if r["execution_result"] == "PASSED"
        and None not in (r["test_suite"], r["test_name"], r["run_id"])
    }
    per = defaultdict(lambda: [0, 0, set()])
    for r, s, p, raw in ev:
        if r["test_suite"] is None:
            continue
        c = per[s]
        c[0] += 1
        c[1] += (r["test_suite"], r["test_name"], r["run_id"]) in passed
        c[2].add(r["test_suite"])
    exp = [(s, n, f, f / n, len(ss)) for s, (n, f, ss) in per.items() if n >= 10]
    assert approx_equal(rows_of(signatures.flaky_signatures(spark, data_dir)), srt(exp))


def test_signature_fix_impact(spark, case):
    data_dir, rows, ev = case
    shown = defaultdict(set)
    for r, s, _, _ in ev:
        shown[id(r)].add(s)
    by_test = defaultdict(list)
    for r in rows:
        if brute.failing(r) and r["test_suite"] is not None and r["test_name"] is not None:
            by_test[r["test_suite"], r["test_name"]].append(shown[id(r)])
    exp = {}
    for r, s, _, _ in ev:
        if r["test_suite"] is not None:
            c = exp.setdefault((r["test_suite"], s), [0, 0, 0, 0])
            c[0] += 1
            c[1] += len(shown[id(r)]) == 1
            c[3] += max(r["duration_ms"] or 0, 0)
    for (suite, _), sets in by_test.items():
        if all(len(found) == 1 for found in sets) and len(set().union(*sets)) == 1:
            exp[suite, min(sets[0])][2] += 1
    assert any(c[2] for c in exp.values())
    assert rows_of(repairs.signature_fix_impact(spark, data_dir)) == srt((*k, *c) for k, c in exp.items())
