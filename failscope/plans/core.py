"""The report job and each of its steps as a query over a data-set folder.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the folder's ``test_executions`` table. The steps share one rule set: role
cells equal to a missing-value word are null, failing means status exactly
``FAILED`` or ``UNSTABLE``, a message is a cell with visible text, and a row
counts once per distinct signature among its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.functions.signature import signature
from failscope.functions.text import FAILING_STATUSES, SQL_VISIBLE_CHAR, is_failing, message_value, sql_null_words
from failscope.operators import report as rpt
from failscope.operators.messages import DEFAULT_MESSAGES, failing, message_rows, signature_events
from failscope.sources.tables import EXECUTION_COLUMNS, executions, raw_executions

SUITE = "test_suite"
EXAMPLE_ORDER = ("ingested_at", "execution_id")

_NULLS = sql_null_words()


def _clean_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NULLS}) THEN NULL ELSE {c} END"


def _message_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({_clean_sql(c)}, '{SQL_VISIBLE_CHAR}') THEN {c} END"


# Reference SQL: the report job's counters.
RUN_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE execution_result IN ('FAILED', 'UNSTABLE'))::BIGINT AS failing_rows,
       (count({_message_sql("failure_message_1")}) FILTER (WHERE execution_result IN ('FAILED', 'UNSTABLE'))
        + count({_message_sql("failure_message_2")}) FILTER (WHERE execution_result IN ('FAILED', 'UNSTABLE'))
       )::BIGINT AS messages
FROM test_executions
"""

# Reference SQL: executions with missing-value words nulled in the role columns.
CLEANED_EXECUTIONS_SQL = f"""
SELECT execution_id, run_id, {_clean_sql("test_suite")} AS test_suite, test_name,
       {_clean_sql("execution_result")} AS execution_result,
       {_clean_sql("failure_message_1")} AS failure_message_1,
       {_clean_sql("failure_message_2")} AS failure_message_2,
       attempt, agent_host, started_at, duration_ms, ingested_at
FROM test_executions
"""

# Reference SQL: executions that failed or were unstable, unchanged.
FAILING_EXECUTIONS_SQL = """
SELECT execution_id, run_id, test_suite, test_name, execution_result, failure_message_1,
       failure_message_2, attempt, agent_host, started_at, duration_ms, ingested_at
FROM test_executions WHERE execution_result IN ('FAILED', 'UNSTABLE')
"""

# Reference SQL: one row per visible message of a failing execution.
MESSAGE_ROWS_SQL = f"""
SELECT execution_id, ingested_at, {_clean_sql("test_suite")} AS test_suite, execution_result,
       pos::INTEGER AS message_position, raw AS message_raw
FROM (
  SELECT *, 1 AS pos, {_message_sql("failure_message_1")} AS raw FROM test_executions
  UNION ALL
  SELECT *, 2 AS pos, {_message_sql("failure_message_2")} AS raw FROM test_executions
) t
WHERE execution_result IN ('FAILED', 'UNSTABLE') AND raw IS NOT NULL
"""

# Reference SQL: failing rows per suite and status.
STATUS_TOTALS_SQL = f"""
SELECT test_suite,
       count(*) FILTER (WHERE execution_result = 'FAILED')::BIGINT AS failed_tests_total,
       count(*) FILTER (WHERE execution_result = 'UNSTABLE')::BIGINT AS unstable_tests_total
FROM (SELECT {_clean_sql("test_suite")} AS test_suite, execution_result FROM test_executions) t
WHERE execution_result IN ('FAILED', 'UNSTABLE') AND test_suite IS NOT NULL
GROUP BY test_suite
"""


def suite_error_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per suite, the N most frequent failure signatures with FAILED/UNSTABLE split
    and the remainder, one wide row per suite, in report order."""
    df = executions(spark, data_dir, failing_only=True)
    return rpt.suite_report(df, keys=(SUITE,), n=n, order=EXAMPLE_ORDER)


def suite_error_report_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suite error report with ten slots per suite."""
    return suite_error_report(spark, data_dir, n=10)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counters the report job logs: rows read, failing rows, messages."""
    df = executions(spark, data_dir)
    fail = is_failing("execution_result")
    n_messages = sum(
        F.when(fail & message_value(m).isNotNull(), 1).otherwise(0) for m in DEFAULT_MESSAGES
    )
    return df.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(fail).alias("failing_rows"),
        F.coalesce(F.sum(n_messages), F.lit(0)).cast("long").alias("messages"),
    )


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """test_executions with missing-value words turned to null in the role columns."""
    return executions(spark, data_dir).select(*EXECUTION_COLUMNS)


def failing_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions with status exactly FAILED or UNSTABLE, all columns as delivered."""
    status = F.col("execution_result")  # filtered as stored, so that the Parquet reader can skip rows
    return raw_executions(spark, data_dir).filter(status.isin(*FAILING_STATUSES)).select(*EXECUTION_COLUMNS)


def message_row_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-blank message of a failing execution, with its column position."""
    df = failing(executions(spark, data_dir, failing_only=True))
    return message_rows(df, keep=["execution_id", "ingested_at", SUITE, "execution_result"]).select(
        "execution_id",
        "ingested_at",
        SUITE,
        "execution_result",
        F.col("message_position").cast("int").alias("message_position"),
        "message_raw",
    )


def message_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message text of any row with its signature.

    Texts are de-duplicated first (a partial aggregation), so each distinct
    text is masked once.
    """
    df = executions(spark, data_dir)
    texts = df.select(F.explode(F.array(*[message_value(m) for m in DEFAULT_MESSAGES])).alias("message_raw"))
    distinct = texts.filter(F.col("message_raw").isNotNull()).distinct()
    return distinct.select("message_raw", signature("message_raw").alias("signature"))


def per_test_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failing execution row and distinct signature of its messages."""
    ev = signature_events(
        executions(spark, data_dir, failing_only=True),
        keep=["execution_id", "ingested_at", SUITE, "execution_result"],
    )
    return ev.select(
        "execution_id",
        "ingested_at",
        SUITE,
        "execution_result",
        "signature",
        F.col("message_position").cast("int").alias("message_position"),
        "message_raw",
        F.col("is_failed").cast("int").alias("is_failed"),
        F.col("is_unstable").cast("int").alias("is_unstable"),
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = executions(spark, data_dir, failing_only=True)
    ev = signature_events(df, keep=[SUITE, "execution_result", *EXAMPLE_ORDER])
    return rpt.signature_counts(ev, (SUITE,), EXAMPLE_ORDER)


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per suite by status, whether or not they carry a message."""
    return rpt.status_totals(executions(spark, data_dir, failing_only=True), (SUITE,))


def signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per suite and signature: events split by status and an example message."""
    return _counts(spark, data_dir).select(
        SUITE, "signature", "events", "failed_tests", "unstable_tests", "example_message"
    )


def top_signatures(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The N most frequent signatures of each suite, in long form."""
    top = rpt.top_signatures(_counts(spark, data_dir), (SUITE,), n)
    return top.select(
        SUITE,
        F.col("rank").cast("int").alias("rank"),
        "signature",
        "example_message",
        "events",
        "failed_tests",
        "unstable_tests",
    )


def other_bucket(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The report's remainder columns per suite, with its mixed-unit subtraction."""
    counts = rpt.report_counts(executions(spark, data_dir, failing_only=True), (SUITE,), EXAMPLE_ORDER)
    return rpt.pivot_report(counts, (SUITE,), n).select(SUITE, *rpt.OTHER_COLUMNS)


def ordered_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's row order: suites by their top signature's events.

    The report has one row per suite, so the final global ordering handles a
    catalog-sized input.
    """
    rep = suite_error_report(spark, data_dir).select(SUITE, "top1_events")
    w = Window.orderBy(F.col("top1_events").desc(), F.col(SUITE).asc())
    return rep.withColumn("position", F.row_number().over(w).cast("int"))
