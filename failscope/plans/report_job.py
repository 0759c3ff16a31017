"""The suite error report as a job: validate the input, log counters, write CSV.

``run_report`` is what a user of the command line runs (see ``failscope.cli``):
it reads CSV files or takes any DataFrame, binds the role columns by their
exact names, logs how many rows were read, kept and how many messages were
processed, and writes the report with display-name headers and every field
quoted. An input without failing rows gives a header-only report.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from failscope.functions.text import is_failing, message_value
from failscope.operators.report import label_report, suite_report
from failscope.sources import csv_ranges, snapshots
from failscope.sources.tables import null_tokens

log = logging.getLogger("failscope.report")

DEFAULT_SUITE = "TEST_SUITE"
DEFAULT_STATUS = "EXECUTION RESULT"
DEFAULT_MESSAGES = ("FAILURE MESSAGE 1", "FAILURE MESSAGE 2")
REPORT_NAME = "suite_error_summary"


class InputError(ValueError):
    """The input cannot be summarised as asked."""


@dataclass(frozen=True)
class Roles:
    """Role columns of an input, by their exact names."""

    suite: str = DEFAULT_SUITE
    status: str = DEFAULT_STATUS
    messages: tuple[str, ...] = DEFAULT_MESSAGES


def check_roles(columns: Sequence[str], roles: Roles) -> tuple[str, ...]:
    """Validate role names against the input's columns (case-sensitive).

    A missing suite or status column is an error naming them; missing
    message columns are dropped with a warning; none left is an error.
    Returns the message columns that remain, in the given order.
    """
    present = set(columns)
    missing = [c for c in (roles.suite, roles.status) if c not in present]
    if missing:
        raise InputError(f"the input has no column named {' or '.join(map(repr, missing))}")
    absent = [c for c in roles.messages if c not in present]
    if absent:
        warnings.warn(f"no messages are taken from {', '.join(map(repr, absent))}: not in the input", stacklevel=2)
    kept = tuple(c for c in roles.messages if c in present)
    if not kept:
        raise InputError("none of the given message columns is in the input")
    return kept


ROW_ORDER = ("row_file", "row_range", "row_no")


def with_row_order(df: DataFrame) -> DataFrame:
    """Add columns that order rows as they are stored: by file, place in the file, and row.

    They replace columns of these names. Rows of a table that isn't read from files are ordered as Spark holds them.
    """
    try:
        place = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start")]
        df.select(*place)
    except AnalysisException:
        place = [F.lit(""), F.lit(0).cast("long")]
    # Within a range of a file, one task numbers all rows in order.
    return df.withColumns(dict(zip(ROW_ORDER, [*place, F.monotonically_increasing_id()])))


def bind(df: DataFrame, roles: Roles, order: Sequence[str]) -> tuple[DataFrame, tuple[str, ...]]:
    """Select the role columns under fixed names: ``suite``, ``status``, ``m1``.. and ``order``."""
    kept = check_roles(df.columns, roles)
    names = tuple(f"m{i}" for i in range(1, len(kept) + 1))
    places = [F.col(f"`{c}`").alias(f"order{i}") for i, c in enumerate(order)]
    cells = [F.col(f"`{c}`").cast("string").alias(n) for c, n in zip((roles.suite, roles.status, *kept), ("suite", "status", *names))]
    return null_tokens(df.select(*cells, *places), ("suite", "status", *names)), names


def counters(messages: Sequence[str]) -> list[Column]:
    """Rows read, failing rows kept and messages processed, as aggregates over a bound input."""
    fail = is_failing("status")
    n_msg = sum(F.when(fail & message_value(m).isNotNull(), 1).otherwise(0) for m in messages)
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(fail).alias("failing_rows"),
        F.coalesce(F.sum(n_msg), F.lit(0)).cast("long").alias("messages"),
    ]


def summarize(
    df: DataFrame, roles: Roles = Roles(), n: int = 5, order: Sequence[str] = (), counts: Observation | None = None
) -> DataFrame:
    """The labelled report of any DataFrame holding the role columns.

    The example message of a signature is the first one by message column, then by row. ``order``
    names columns that give the order of rows; without them it is the order in which they are
    stored. ``counts`` receives the job's counters from the same pass once the report is computed.
    """
    if n < 0:
        raise InputError("the number of top errors must be at least 0")
    if not order:
        df, order = with_row_order(df), ROW_ORDER
    bound, names = bind(df, roles, order)
    if counts:
        bound = bound.observe(counts, *counters(names))
    places = tuple(f"order{i}" for i in range(len(order)))
    report = suite_report(bound, keys=("suite",), n=n, order=places, messages=names, status="status")
    return label_report(report, "suite", n)


def write_report(report: DataFrame, output_dir: str) -> str:
    """Write the report as one CSV file with a header and every field quoted.

    Spark's writer replaces its whole target folder, so the report gets its
    own sub-folder of ``output_dir``. An empty report still has its header.
    """
    path = f"{output_dir.rstrip('/')}/{REPORT_NAME}"
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv_input(spark: SparkSession, paths: Sequence[str], roles: Roles) -> tuple[DataFrame, DataFrame]:
    """Kept and rejected records of CSV files of any size, checked file by file.

    A path without a file, a file that can't be read, one without a header line and one whose
    header lacks the suite or status column are errors that name it. Message columns that no
    file has are left out with a warning. See ``csv_ranges.load_records`` for the columns.
    """
    for path in paths:
        if not snapshots.exists(spark, path):
            raise InputError(f"nothing exists at {path}")
    try:
        files = csv_ranges.scan_files(spark, paths)
    except PySparkException as e:
        raise InputError(f"can't read {', '.join(paths)}: {e}") from e
    for file, header in sorted(files.headers.items()):
        if header is None:
            raise InputError(f"no header line in {file}")
        if missing := [c for c in (roles.suite, roles.status) if c not in header]:
            raise InputError(f"{file} has no column named {' or '.join(map(repr, missing))}")
    if not files.headers:
        raise InputError(f"no files in {', '.join(paths)}")
    present = set().union(*files.headers.values())
    kept = check_roles(present, roles)
    return csv_ranges.load_records(spark, files, list(dict.fromkeys((roles.suite, roles.status, *kept))))


def run_report(
    spark: SparkSession,
    inputs,
    output_dir: str,
    roles: Roles = Roles(),
    n: int = 5,
) -> str:
    """Run the whole job over CSV file paths and write the report; returns its folder.

    All files make one report. Examples come from the first record by file name and position. The
    files are parsed once, whatever their size; rejected records are counted in the log.
    """
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    records, rejected = read_csv_input(spark, paths, roles)
    present = Roles(roles.suite, roles.status, tuple(c for c in roles.messages if c in records.columns))
    counts = Observation()
    report = summarize(records, present, n, order=("file_name", "record_no"), counts=counts)
    path = write_report(report, output_dir)
    log.info("rows read: %(input_rows)d, failing: %(failing_rows)d, messages in them: %(messages)d", counts.get)
    log.info("records with more fields than their header: %d", rejected.count())
    return path
