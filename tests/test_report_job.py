"""The report job over CSV files: input checks, counters and the written CSV."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from failscope.cli import main
from failscope.plans.report_job import InputError, Roles, run_report, summarize

HEADER = ["TEST_SUITE", "TEST NAME", "EXECUTION RESULT", "FAILURE MESSAGE 1", "FAILURE MESSAGE 2"]


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _read_report(folder):
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as f:
        raw = f.read()
    return raw, list(csv.reader(raw.splitlines(keepends=True)))


# Made-up test results with quoting corners, a long row, a short row and NA cells.
BODY = (
    ",".join(HEADER) + "\n"
    + 'A,t1,FAILED,"Timeout, after 30 s","say ""hi"""\n'
    + 'A,t2,UNSTABLE,"Timeout, after 7 s",\n'
    + "A,t3,FAILED,Disk full,,EXTRA\n"
    + "A,t4,FAILED\n"
    + "NA,t5,FAILED,Disk full,\n"
    + 'B,t6,FAILED,"multi\nline",N/A\n'
    + "B,t7,PASSED,Disk full,\n"
)


def test_report_file(spark, tmp_dir):
    src = _write(os.path.join(tmp_dir, "results.csv"), BODY)
    out = run_report(spark, src, os.path.join(tmp_dir, "out"), n=2)
    raw, rows = _read_report(out)
    assert rows[0][:3] == ["Test Suite Name", "Top 1 Error Message", "Top 1 Occurrences"]
    assert len(rows[0]) == 4 * 2 + 4
    assert raw.startswith('"Test Suite Name"')
    body = {r[0]: r for r in rows[1:]}
    assert body["A"][1:5] == ["Timeout, after 30 s", "2", "1", "1"]
    assert body["A"][5:9] == ['say "hi"', "1", "1", "0"]
    assert body["B"][1:5] == ["multi\nline", "1", "1", "0"]
    assert set(body) == {"A", "B"}


def test_counters_are_logged(spark, tmp_dir, caplog):
    src = _write(os.path.join(tmp_dir, "results.csv"), BODY)
    with caplog.at_level("INFO", logger="failscope.report"):
        run_report(spark, src, os.path.join(tmp_dir, "out"))
    text = caplog.text
    assert "rows read: 6, failing: 5, messages in them: 5" in text


def test_input_errors(spark, tmp_dir):
    with pytest.raises(InputError, match="nothing exists at"):
        run_report(spark, os.path.join(tmp_dir, "nope.csv"), tmp_dir)
    empty = _write(os.path.join(tmp_dir, "empty.csv"), "")
    with pytest.raises(InputError, match="no header line"):
        run_report(spark, empty, tmp_dir)
    no_status = _write(os.path.join(tmp_dir, "ns.csv"), "TEST_SUITE,FAILURE MESSAGE 1\nA,x\n")
    with pytest.raises(InputError, match="EXECUTION RESULT"):
        run_report(spark, no_status, tmp_dir)
    no_msgs = _write(os.path.join(tmp_dir, "nm.csv"), "TEST_SUITE,EXECUTION RESULT\nA,FAILED\n")
    with pytest.raises(InputError, match="none of the given message columns"):
        run_report(spark, no_msgs, tmp_dir)


def test_missing_message_column_warns(spark, tmp_dir):
    src = _write(os.path.join(tmp_dir, "one.csv"), "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1\nA,FAILED,x\n")
    with pytest.warns(UserWarning, match="FAILURE MESSAGE 2"):
        out = run_report(spark, src, os.path.join(tmp_dir, "out"))
    _, rows = _read_report(out)
    assert rows[1][:3] == ["A", "x", "1"]


@pytest.mark.parametrize("body", ["A,B\n".replace("A,B", ",".join(HEADER)), ",".join(HEADER) + "\nA,t,PASSED,x,y\n"])
def test_header_only_report(spark, tmp_dir, body):
    src = _write(os.path.join(tmp_dir, "h.csv"), body)
    out = run_report(spark, src, os.path.join(tmp_dir, "out"))
    _, rows = _read_report(out)
    assert len(rows) == 1 and len(rows[0]) == 24


def test_zero_slots_and_odd_names(spark):
    df = spark.createDataFrame(
        [("A", "FAILED", "x", 1), ("B", "UNSTABLE", "y", 2), ("B", "FAILED", "y", 3)],
        "`suite.name` string, `run status` string, `msg one` string, pos long",
    )
    rep = summarize(df, Roles("suite.name", "run status", ("msg one",)), n=0, order=("pos",))
    assert [tuple(r) for r in rep.collect()] == [("A", 1, 1, 0), ("B", 2, 1, 1)]
    assert rep.columns == ["Test Suite Name", "Other Error Occurrences", "Other Failed Tests", "Other Unstable Tests"]


def test_role_names_are_case_sensitive(spark):
    df = spark.createDataFrame([("A", "FAILED", "x")], "test_suite string, `EXECUTION RESULT` string, m string")
    with pytest.raises(InputError, match="TEST_SUITE"):
        summarize(df, Roles("TEST_SUITE", "EXECUTION RESULT", ("m",)))


def test_cli(spark, tmp_dir):
    src = _write(os.path.join(tmp_dir, "results.csv"), BODY)
    out = os.path.join(tmp_dir, "cli")
    code = main(["--input-file", src, "--output-directory", out,
                 "--error-message-columns", "FAILURE MESSAGE 1,FAILURE MESSAGE 2", "--top-errors-count", "3"])
    assert code == 0
    _, rows = _read_report(os.path.join(out, "suite_error_summary"))
    assert len(rows[0]) == 16


def test_each_file_is_checked_and_bound_by_itself(spark, tmp_dir, caplog):
    one = _write(os.path.join(tmp_dir, "1.csv"), "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1\nA,FAILED,disk 1 full\n")
    two = _write(os.path.join(tmp_dir, "2.csv"), "FAILURE MESSAGE 2,EXECUTION RESULT,TEST_SUITE\ndisk 2 full,UNSTABLE,A\n")
    with caplog.at_level("INFO", logger="failscope.report"):
        out = run_report(spark, [two, one], os.path.join(tmp_dir, "out"))
    assert _read_report(out)[1][1][:5] == ["A", "disk 1 full", "2", "1", "1"]
    assert "rows read: 2, failing: 2, messages in them: 2" in caplog.text
    lacking = _write(os.path.join(tmp_dir, "3.csv"), "TEST SUITE,EXECUTION RESULT,FAILURE MESSAGE 1\nA,FAILED,x\n")
    with pytest.raises(InputError, match=r"3\.csv has no column named 'TEST_SUITE'"):
        run_report(spark, [one, lacking], tmp_dir)
    with pytest.raises(InputError, match=r"no header line in .*4\.csv"):
        run_report(spark, [one, _write(os.path.join(tmp_dir, "4.csv"), "")], tmp_dir)


def test_one_large_file_is_read_by_many_tasks(spark, tmp_dir, caplog):
    """The first record of a signature is its example, however the file is dealt out."""
    rows = "".join(f'S{n % 3},t,FAILED,"step {n}\nfailed",\n' for n in range(3000))
    src = _write(os.path.join(tmp_dir, "large.csv"), ",".join(HEADER) + "\n" + rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        out = run_report(spark, src, os.path.join(tmp_dir, "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row[:3] for row in _read_report(out)[1][1:]] == [[f"S{n}", f"step {n}\nfailed", "1000"] for n in range(3)]


def test_examples_follow_the_stored_order_by_default(spark, tmp_dir):
    rows = [("A", "FAILED", f"step {n}", "x") for n in range(500)]
    df = spark.createDataFrame(rows, "TEST_SUITE string, `EXECUTION RESULT` string, m string, row_no string")
    df.coalesce(1).write.parquet(f"{tmp_dir}/table")
    for table in (df, spark.read.parquet(f"{tmp_dir}/table")):
        assert summarize(table, Roles(messages=("m",)), n=1).first()["Top 1 Error Message"] == "step 0"


def test_counters_are_zero_without_records(spark, tmp_dir, caplog):
    src = _write(os.path.join(tmp_dir, "h.csv"), ",".join(HEADER) + "\n")
    with caplog.at_level("INFO", logger="failscope.report"):
        run_report(spark, src, os.path.join(tmp_dir, "out"))
    assert "rows read: 0, failing: 0, messages in them: 0" in caplog.text
