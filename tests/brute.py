"""Plain-Python versions of the report rules, used as the expected side in tests.

They work row by row on lists of dicts with Python's ``re`` (whose classes are
Unicode-aware), so they share no code with the Spark implementation.
"""

from __future__ import annotations

import re
from collections import defaultdict

NULL_WORDS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}

RULES = [
    (re.compile(r"\bproject\s*[:=]?\s*(?:\"[^\"]+\"|'[^']+'|[a-z0-9][\w\-.]{2,})"), "project <project>"),
    (re.compile(r"\be2e_[a-z0-9_]{4,}\b"), "<project>"),
    (re.compile(r"\bproject\s+[a-z0-9_]{4,}\b"), "project <project>"),
    (re.compile(r"\b[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\b"), "<uuid>"),
    (re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b"), "<ip>"),
    (re.compile(r"\b\d+\b"), "<num>"),
    (re.compile(r"\b[0-9a-f]{8,}\b"), "<hex>"),
    (re.compile(r"\"[^\"\n]{4,}\"|'[^'\n]{4,}'"), "<str>"),
]
SPACES = re.compile(r"\s+")


def sig(text):
    if text is None:
        return ""
    s = str(text).lower()
    for pat, rep in RULES:
        s = pat.sub(rep, s)
    s = s.replace("\\\\", "\\")
    return SPACES.sub(" ", s).strip()


def clean(v):
    return None if v is None or v in NULL_WORDS else v


def message(v):
    v = clean(v)
    if v is None or v.strip() == "":
        return None
    return v


def failing(row, status="execution_result"):
    return row.get(status) in ("FAILED", "UNSTABLE")


def events(rows, messages=("failure_message_1", "failure_message_2"), status="execution_result"):
    """(row, signature, position, raw) per failing row and distinct signature."""
    out = []
    for r in rows:
        if not failing(r, status):
            continue
        seen = set()
        for pos, m in enumerate(messages, start=1):
            raw = message(r.get(m))
            if raw is None:
                continue
            s = sig(raw)
            if s in seen:
                continue
            seen.add(s)
            out.append((r, s, pos, raw))
    return out


def report(rows, n=5, keys=("test_suite",), order=("ingested_at", "execution_id"),
           messages=("failure_message_1", "failure_message_2"), status="execution_result"):
    """The wide report as a list of tuples, in report order."""
    rows = [dict(r) for r in rows]
    for r in rows:
        for c in ("test_suite", status, *messages):
            if c in r:
                r[c] = clean(r[c])
    totals = defaultdict(lambda: [0, 0])
    for r in rows:
        k = tuple(r[c] for c in keys)
        if any(v is None for v in k) or not failing(r, status):
            continue
        totals[k][0 if r[status] == "FAILED" else 1] += 1
    counts = {}
    for r, s, pos, raw in events(rows, messages, status):
        k = tuple(r[c] for c in keys)
        if any(v is None for v in k):
            continue
        c = counts.setdefault((k, s), [0, 0, 0, None])
        c[0] += 1
        c[1] += r[status] == "FAILED"
        c[2] += r[status] == "UNSTABLE"
        okey = (pos, *[r[o] for o in order])
        if c[3] is None or okey < c[3][0]:
            c[3] = (okey, raw)
    by_group = defaultdict(list)
    for (k, s), (e, f, u, ex) in counts.items():
        by_group[k].append((s, e, f, u, ex[1]))
    out = []
    for k, sigs in by_group.items():
        sigs.sort(key=lambda t: (-t[1], t[0]))
        row = list(k)
        top = sigs[:n]
        for i in range(n):
            if i < len(top):
                s, e, f, u, ex = top[i]
                row += [ex, e, f, u]
            else:
                row += ["", 0, 0, 0]
        tf, tu = totals.get(k, [0, 0])
        row += [
            max(0, sum(t[1] for t in sigs) - sum(t[1] for t in top)),
            max(0, tf - sum(t[2] for t in top)),
            max(0, tu - sum(t[3] for t in top)),
        ]
        out.append(tuple(row))
    nk = len(keys)
    if n >= 1:
        out.sort(key=lambda r: (-r[nk + 1], r[:nk]))
    else:
        out.sort(key=lambda r: r[:nk])
    return out


EXPORT = [
    ("test_suite", "TEST_SUITE"),
    ("test_name", "TEST NAME"),
    ("execution_result", "EXECUTION RESULT"),
    ("failure_message_1", "FAILURE MESSAGE 1"),
    ("failure_message_2", "FAILURE MESSAGE 2"),
    ("duration_ms", "DURATION (ms)"),
    ("agent_host", "AGENT"),
]


def parse_body(body):
    """(header or None, records) of a CSV text, with Python's csv module."""
    import csv
    import io

    recs = [r for r in csv.reader(io.StringIO(body or "", newline="")) if r != []]
    if not recs:
        return None, []
    return recs[0], recs[1:]


def validate_file(body):
    header, recs = parse_body(body)
    checked = ["TEST_SUITE", "EXECUTION RESULT", "FAILURE MESSAGE 1", "FAILURE MESSAGE 2"]
    if header is None:
        return "empty_file", checked, 0, 0, 0
    missing = [c for c in checked if c not in header]
    if "TEST_SUITE" not in header or "EXECUTION RESULT" not in header:
        return "missing_required", missing, 0, 0, 0
    kept = [r for r in recs if len(r) <= len(header)]
    at = header.index("EXECUTION RESULT")
    fails = [r for r in kept if len(r) > at and r[at] in ("FAILED", "UNSTABLE")]
    counts = (len(kept), len(recs) - len(kept), len(fails))
    if "FAILURE MESSAGE 1" not in header and "FAILURE MESSAGE 2" not in header:
        return ("no_message_columns", missing, *counts)
    if not recs:
        return ("header_only", missing, *counts)
    if not fails:
        return ("no_failures", missing, *counts)
    return ("ok", missing, *counts)


def ingest_file(file_id, body):
    header, recs = parse_body(body)
    if header is None or "TEST_SUITE" not in header or "EXECUTION RESULT" not in header:
        return []
    out = []
    for no, r in enumerate(recs, start=1):
        if len(r) > len(header):
            continue
        row = {"file_id": file_id, "record_no": no}
        for col, name in EXPORT:
            v = r[header.index(name)] if name in header and header.index(name) < len(r) else None
            row[col] = clean(v)
        out.append(row)
    return out
