"""Readers for the Parquet tables of a test-results data set.

A data set is a folder holding one Parquet file (or folder) per table:
``test_executions``, ``test_runs``, ``suites``, ``result_files`` and
``triage_labels``. Readers return lazy DataFrames so that Catalyst can push
filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from failscope.functions.text import FAILING_STATUSES, null_if_token

# Role columns of test_executions whose missing-value words count as null.
EXECUTION_ROLE_COLUMNS = ("test_suite", "execution_result", "failure_message_1", "failure_message_2")

EXECUTION_COLUMNS = (
    "execution_id",
    "run_id",
    "test_suite",
    "test_name",
    "execution_result",
    "failure_message_1",
    "failure_message_2",
    "attempt",
    "agent_host",
    "started_at",
    "duration_ms",
    "ingested_at",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a table inside a data-set folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data set."""
    return spark.read.parquet(table_path(data_dir, name))


def null_tokens(df: DataFrame, columns=EXECUTION_ROLE_COLUMNS) -> DataFrame:
    """Turn missing-value words into nulls in the given columns; all else stays."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_token(c) for c in present})


def raw_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """test_executions exactly as delivered."""
    return read_table(spark, data_dir, "test_executions")


def executions(spark: SparkSession, data_dir: str, failing_only: bool = False) -> DataFrame:
    """test_executions with missing-value words turned to null in the role columns.

    With ``failing_only`` only rows whose status is exactly FAILED or
    UNSTABLE are read. Those words are not missing-value words, so the filter
    is applied to the raw column, where the Parquet reader can push it down.
    """
    raw = raw_executions(spark, data_dir)
    if failing_only:
        raw = raw.filter(F.col("execution_result").isin(*FAILING_STATUSES))
    return null_tokens(raw)
