"""CSV exports held as text: parsing, validation, ingestion and reports."""

from __future__ import annotations

import os

import pytest

import brute
from failscope.plans import csv_exports
from failscope.sources import csv_text
from helpers import records, rows_of

# Made-up export bodies covering the dialect's corners.
HEADER = "TEST_SUITE,TEST NAME,EXECUTION RESULT,FAILURE MESSAGE 1,FAILURE MESSAGE 2,DURATION (ms),AGENT"
BODIES = {
    1: HEADER + '\r\ns1,t1,FAILED,"a, b","say ""hi""",10,h1\r\ns1,t2,UNSTABLE,"line1\r\nline2",,5,h2\r\n',
    2: HEADER + "\n\ns2,t1,FAILED,x,y,1,h\ns2,t2,FAILED,x,y,1,h,EXTRA\ns2,t3,PASSED\n\n",
    3: "",
    4: "\n\n",
    5: HEADER,
    6: "TEST_SUITE,AGENT\nA,h\n",
    7: "TEST_SUITE,EXECUTION RESULT\nA,FAILED\n",
    8: HEADER + "\ns3,t,PASSED,,,1,h",
    9: HEADER + '\ns4,t,FAILED,NA,"  ",,h\ns4,t,FAILED,"multi\nline, with comma",None,7,h',
    10: 'EXECUTION RESULT,"TEST_SUITE",FAILURE MESSAGE 2\n"FAILED",s5,"q"""\n',
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(k, f"upload/{k}.csv", v) for k, v in BODIES.items()]
    return spark.createDataFrame(rows, "file_id long, file_name string, body string")



def test_nothing_to_load(spark, sf0001, tmp_dir):
    files = spark.read.parquet(f"{sf0001}/result_files.parquet")
    files.limit(0).write.parquet(f"{tmp_dir}/result_files.parquet")
    empty = csv_exports.csv_incremental_load(spark, tmp_dir)
    assert empty.count() == 0 and empty.schema.names == csv_exports.csv_incremental_load(spark, sf0001).schema.names


def test_records_and_fields_match_python_csv(spark, files):
    parsed = csv_exports.parsed_uploads(files).collect()
    for r in parsed:
        header, recs = brute.parse_body(BODIES[r.file_id])
        assert r.header == header
        assert r.rows == recs


def test_validation_matches_python_csv(spark, files):
    got = {r.file_id: tuple(r)[2:] for r in csv_exports.validate(csv_exports.parsed_uploads(files)).collect()}
    for k, body in BODIES.items():
        assert got[k] == brute.validate_file(body), k


def test_ingest_matches_python_csv(spark, files):
    got = rows_of(csv_exports.ingest(csv_exports.parsed_uploads(files)))
    exp = []
    for k, body in BODIES.items():
        exp += [tuple(d.values()) for d in brute.ingest_file(k, body)]
    assert got == sorted(exp, key=lambda t: tuple((v is not None, v) for v in t))


def test_long_records(spark, files):
    got = rows_of(csv_exports.long_records(csv_exports.parsed_uploads(files)))
    assert got == [(2, 2, 8, 7)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_uploads_match_python_csv(spark, request, which):
    data_dir = request.getfixturevalue(which)
    uploads = records(data_dir, "result_files")
    got_checks = {r.file_id: tuple(r)[2:] for r in csv_exports.csv_file_validation(spark, data_dir).collect()}
    exp_rows, exp_bad = [], []
    for u in uploads:
        assert got_checks[u["file_id"]] == brute.validate_file(u["body"])
        exp_rows += brute.ingest_file(u["file_id"], u["body"])
        header, recs = brute.parse_body(u["body"])
        if header is not None:
            exp_bad += [
                (u["file_id"], i, len(r), len(header)) for i, r in enumerate(recs, 1) if len(r) > len(header)
            ]
    got = rows_of(csv_exports.csv_ingest_executions(spark, data_dir))
    assert got == sorted([tuple(d.values()) for d in exp_rows], key=lambda t: tuple((v is not None, v) for v in t))
    assert rows_of(csv_exports.csv_bad_records(spark, data_dir)) == sorted(exp_bad)


def test_combined_and_file_reports_match_brute(spark, sf001):
    uploads = records(sf001, "result_files")
    usable, per_file = [], []
    for u in uploads:
        outcome = brute.validate_file(u["body"])[0]
        rows = brute.ingest_file(u["file_id"], u["body"])
        if outcome in ("ok", "header_only", "no_failures"):
            usable += rows
        if outcome == "ok":
            per_file += brute.report(rows, keys=("file_id", "test_suite"), order=("record_no",))
    got = [tuple(r) for r in csv_exports.csv_combined_report(spark, sf001).collect()]
    assert got == brute.report(usable, order=("file_id", "record_no"))
    assert rows_of(csv_exports.csv_file_reports(spark, sf001)) == sorted(per_file)


def test_incremental_load_each_file_once(spark, sf001, tmp_dir):
    files = csv_exports.uploads(spark, sf001)
    root = f"{tmp_dir}/store"
    ids = sorted(r.file_id for r in files.select("file_id").collect())
    half = ids[len(ids) // 2]
    assert csv_exports.load_new_exports(spark, files.filter(files.file_id >= half), root) == 1
    assert csv_exports.load_new_exports(spark, files, root) == 2
    assert csv_exports.load_new_exports(spark, files, root) is None
    loaded = csv_exports.read_loaded(spark, root)
    expected = csv_exports.csv_ingest_executions(spark, sf001)
    names = files.select("file_id", "file_name")
    assert rows_of(loaded) == rows_of(expected.join(names, "file_id").select(*loaded.columns))
    assert loaded.count() == loaded.select("file_id", "record_no").distinct().count()
    quarantined = spark.read.parquet(f"{root}/quarantine/files/batch=*")
    assert set(r.outcome for r in quarantined.collect()) <= {"empty_file", "missing_required"}


def test_incremental_load_stop_before_commit_is_invisible(spark, sf0001, tmp_dir):
    files = csv_exports.uploads(spark, sf0001)
    root = f"{tmp_dir}/store"
    # A stopped run: rows written for batch 1, but its load log never committed.
    orphan = csv_exports.ingest(csv_exports.parsed_uploads(files), ["file_id", "file_name"])
    orphan.limit(3).write.parquet(f"{root}/rows/batch=1")
    assert csv_exports.read_loaded(spark, root) is None
    assert csv_exports.load_new_exports(spark, files, root) == 1
    assert rows_of(csv_exports.read_loaded(spark, root).select("file_id", "record_no")) == rows_of(
        csv_exports.csv_ingest_executions(spark, sf0001).select("file_id", "record_no")
    )


def test_file_report_writer(spark, sf001, tmp_dir):
    out = f"{tmp_dir}/reports"
    csv_exports.write_file_reports(spark, sf001, out)
    texts = []
    for root, _, names in os.walk(out):
        if "report=" in root:
            texts += [open(os.path.join(root, n), encoding="utf-8").read() for n in names if n.endswith(".txt")]
    checks = {r.file_name: r.outcome for r in csv_exports.csv_file_validation(spark, sf001).collect()}
    readable = [n for n, o in checks.items() if o in csv_exports.READABLE]
    assert len(texts) == len(readable)
    for t in texts:
        assert t.startswith('"Test Suite Name","Top 1 Error Message"')
    rejected = spark.read.parquet(f"{out}/_rejected").collect()
    assert len(rejected) == len(checks) - len(readable)


def test_record_pattern_is_linear_on_long_text(spark):
    body = HEADER + "\n" + "s,t,FAILED," + '"' + ("x," * 50000) + '",,1,h\n'
    df = spark.createDataFrame([(1, "f", body)], "file_id long, file_name string, body string")
    r = csv_text.parse_files(df).first()
    assert len(r.rows) == 1 and len(r.rows[0]) == 7


def test_file_report_round_trip(spark, sf001, tmp_dir):
    import csv as pycsv
    from urllib.parse import unquote

    out = f"{tmp_dir}/reports"
    csv_exports.write_file_reports(spark, sf001, out)
    names = {r.file_id: r.file_name for r in csv_exports.uploads(spark, sf001).select("file_id", "file_name").collect()}
    expected = {}
    for r in csv_exports.csv_file_reports(spark, sf001).collect():
        expected.setdefault(names[r.file_id], []).append([str(v) for v in tuple(r)[1:]])
    seen = {}
    for root, _, files in os.walk(out):
        if "report=" not in root:
            continue
        name = unquote(os.path.basename(root).split("=", 1)[1])
        for f in files:
            if f.endswith(".txt"):
                with open(os.path.join(root, f), encoding="utf-8", newline="") as fh:
                    seen[name] = list(pycsv.reader(fh))[1:]
    for name, rows in expected.items():
        order = sorted(rows, key=lambda r: (-int(r[2]), r[0]))
        assert seen[name] == order
    for name, rows in seen.items():
        if name not in expected:
            assert rows == []
