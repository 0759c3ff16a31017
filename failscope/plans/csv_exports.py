"""Jobs over uploaded CSV exports of test results (the ``result_files`` table).

Each upload is one whole CSV file in a text column; ``sources.csv_text`` parses
them in parallel, one file per row. From the parsed files these jobs validate
each upload the way the report job validates its input, quarantine what it
would reject, ingest the records as typed executions, and run the suite error
report per file or over all files at once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.operators.report import display_names, report_columns, suite_report
from failscope.session import work_folder
from failscope.sources import csv_text, snapshots
from failscope.sources.tables import read_table

SUITE = "test_suite"
FILE_KEYS = ["file_id", "file_name"]


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_files")


def parsed_uploads(files: DataFrame) -> DataFrame:
    """Parse upload rows (file_id, file_name, body, ...) into header and records."""
    return csv_text.parse_files(files.select(*FILE_KEYS, "body"))


def validate(parsed: DataFrame) -> DataFrame:
    """Outcome and counts per file; see ``csv_text.file_checks``."""
    return csv_text.file_checks(parsed).select(
        "file_id",
        "file_name",
        "outcome",
        "missing_columns",
        "kept_records",
        "skipped_records",
        "failing_records",
    )


def ingest(parsed: DataFrame, keep: list[str] | None = None, when: F.Column | None = None) -> DataFrame:
    """Typed execution rows of every kept record of files that name both roles
    (and, if given, satisfy ``when``)."""
    keep = keep or ["file_id"]
    cond = csv_text.has_roles() if when is None else csv_text.has_roles() & when
    recs = csv_text.record_rows(parsed, keep, cond)
    return csv_text.bind_export_columns(recs, keep)


def long_records(parsed: DataFrame) -> DataFrame:
    """Records with more fields than their file's header."""
    recs = csv_text.record_rows(parsed, ["file_id"])
    return recs.filter(F.col("field_count") > F.col("header_fields")).select(
        "file_id", "record_no", F.col("field_count").alias("fields"), "header_fields"
    )


def csv_ingest_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload parsed into execution rows bound to the report's columns."""
    return ingest(parsed_uploads(uploads(spark, data_dir)))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload checked as the report job checks its input, with counts."""
    return validate(parsed_uploads(uploads(spark, data_dir)))


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the reader skips because they have more fields than the header."""
    return long_records(parsed_uploads(uploads(spark, data_dir)))


def checked_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed uploads with their check outcome, header and records side by side."""
    return csv_text.file_checks(parsed_uploads(uploads(spark, data_dir)), keep_arrays=True)


def file_reports(checked: DataFrame, n: int = 5) -> DataFrame:
    """The suite error report of each 'ok' file on its own, keyed by (file_id, suite)."""
    rows = ingest(checked, when=F.col("outcome") == "ok")
    return suite_report(rows, keys=("file_id", SUITE), n=n, order=("record_no",), ordered=False)


def csv_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suite error report run separately on every valid upload."""
    return file_reports(checked_uploads(spark, data_dir))


READABLE = ("ok", "header_only", "no_failures")


def csv_combined_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """One suite error report over the records of all readable uploads together."""
    rows = ingest(checked_uploads(spark, data_dir), when=F.col("outcome").isin(*READABLE))
    return suite_report(rows, keys=(SUITE,), n=n, order=("file_id", "record_no"))


def _quoted(c: F.Column) -> F.Column:
    return F.concat(F.lit('"'), F.replace(c.cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))


def report_csv_text(report: DataFrame, keys: list[str], n: int, suite: str = SUITE) -> DataFrame:
    """Render each group of a keyed report as one CSV text, every field quoted.

    ``report`` has the group ``keys`` plus the report columns; the result has
    the keys and ``text``: the display-name header and the rows in report
    order. A report holds one row per suite, so a file's text stays small.
    """
    names = display_names(suite, n)
    cols = [suite, *report_columns(n)]
    header = ",".join('"' + names[c].replace('"', '""') + '"' for c in cols)
    line = F.concat_ws(",", *[_quoted(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in cols])
    order = F.struct(
        (-F.col("top1_events")).alias("k") if n >= 1 else F.lit(0).alias("k"), F.col(suite).alias("s")
    )
    grouped = report.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(order.alias("o"), line.alias("line")))).alias("_lines")
    )
    body = F.concat_ws("\n", F.transform("_lines", lambda x: x["line"]))
    # The text writer ends every value with a line break of its own.
    return grouped.select(*keys, F.concat(F.lit(header + "\n"), body).alias("text"))


def write_file_reports(spark: SparkSession, data_dir: str, out: str, n: int = 5) -> None:
    """Write one CSV report per upload under ``out/file_id=<id>/report=<file name>/``.

    'ok' files get their report; 'header_only' and 'no_failures' files a
    header-only report; rejected files get none and are listed, with their
    outcome, in ``out/_rejected``.
    """
    checked = checked_uploads(spark, data_dir)
    checks = checked.drop("header", "rows")
    texts = report_csv_text(file_reports(checked, n), ["file_id"], n)
    names = display_names(SUITE, n)
    header = ",".join('"' + names[c] + '"' for c in [SUITE, *report_columns(n)])
    files = checks.filter(F.col("outcome").isin(*READABLE)).select(
        "file_id", "file_name"
    )
    reports = files.join(texts, "file_id", "left").select(
        "file_id", F.col("file_name").alias("report"), F.coalesce("text", F.lit(header)).alias("text")
    )
    reports.write.mode("overwrite").partitionBy("file_id", "report").text(out)
    rejected = checks.filter(~F.col("outcome").isin(*READABLE))
    rejected.write.mode("overwrite").parquet(f"{out.rstrip('/')}/_rejected")


def load_new_exports(spark: SparkSession, files: DataFrame, root: str) -> int | None:
    """Load uploads not loaded before into the executions store at ``root``.

    Layout: ``rows/batch=B`` the parsed rows, ``quarantine/files/batch=B``
    rejected files with their outcome, ``quarantine/records/batch=B`` long
    records, and ``loaded/batch=B`` the files of batch B with their outcome.
    A batch becomes visible when its ``loaded`` part commits, which is the
    last write; a stop before that leaves the batch invisible, and the rerun
    reuses batch number B, overwriting the leftovers. Returns B, or None when
    there is nothing new.
    """
    root = root.rstrip("/")
    loaded_path = f"{root}/loaded"
    done = _committed_batches(spark, loaded_path)
    batch = (max(done) + 1) if done else 1
    todo = files.select(*FILE_KEYS, "body")
    if done:
        seen = spark.read.parquet(loaded_path).select("file_id")
        todo = todo.join(seen, "file_id", "left_anti")
    if todo.select("file_id").limit(1).count() == 0:
        return None
    parsed = parsed_uploads(todo).persist(StorageLevel.MEMORY_AND_DISK)
    checks = validate(parsed)
    rows = ingest(parsed, ["file_id", "file_name"]).select(
        "file_id",
        "record_no",
        *[c for c, _ in csv_text.EXPORT_COLUMNS],
        "file_name",
    )
    rows.write.mode("overwrite").parquet(f"{root}/rows/batch={batch}")
    rejected = checks.filter(F.col("outcome").isin("empty_file", "missing_required"))
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine/files/batch={batch}")
    long_records(parsed).write.mode("overwrite").parquet(f"{root}/quarantine/records/batch={batch}")
    checks.select("file_id", "file_name", "outcome").write.mode("overwrite").parquet(
        f"{loaded_path}/batch={batch}"
    )
    parsed.unpersist()
    return batch


def _committed_batches(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in snapshots.list_names(spark, path):
        if name.startswith("batch=") and snapshots.exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return out


STORE_COLUMNS = "file_id long, record_no long, " + "".join(f"{c} string, " for c, _ in csv_text.EXPORT_COLUMNS) + "file_name string"


def read_loaded(spark: SparkSession, root: str) -> DataFrame | None:
    """The executions store: rows of committed batches only; None before the first batch."""
    root = root.rstrip("/")
    batches = _committed_batches(spark, f"{root}/loaded")
    paths = [f"{root}/rows/batch={b}" for b in sorted(batches)]
    return spark.read.parquet(*paths) if paths else None


def csv_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every upload into a fresh executions store in two incremental runs.

    The first run takes the uploads of the earlier half of the upload period,
    the second all uploads, of which it loads only those not loaded yet. The
    result is the store's content: each (file_id, record_no) once.
    """
    root = work_folder(spark, "csv_incremental_load")
    files = uploads(spark, data_dir)
    span = files.agg(F.min("uploaded_at").alias("lo"), F.max("uploaded_at").alias("hi"))
    mid = span.select(F.col("lo") + (F.col("hi") - F.col("lo")) / 2).scalar()
    load_new_exports(spark, files.filter(F.col("uploaded_at") <= mid), root)
    load_new_exports(spark, files, root)
    loaded = read_loaded(spark, root)
    return spark.createDataFrame([], STORE_COLUMNS) if loaded is None else loaded
