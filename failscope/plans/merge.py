"""Re-delivered execution results: keep the latest delivery of each execution.

A result can be delivered again later with a new ``ingested_at`` (sometimes
with a changed status or message). The current row of an execution is its
delivery with the greatest ``ingested_at``; rows equal in
(execution_id, ingested_at) are identical copies, so there is no tie to break.
Taking the maximum is associative, commutative and idempotent, which is what
makes batch merges order-independent and re-runnable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.operators.report import suite_report
from failscope.sources import snapshots
from failscope.sources.tables import EXECUTION_COLUMNS, null_tokens, raw_executions

SUITE = "test_suite"

# Reference SQL: the latest delivery of each execution.
LATEST_DELIVERIES_SQL = """
SELECT execution_id, run_id, test_suite, test_name, execution_result, failure_message_1,
       failure_message_2, attempt, agent_host, started_at, duration_ms, ingested_at
FROM test_executions
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY ingested_at DESC) = 1
"""

# Reference SQL: executions delivered more than once and whether they disagree.
DUPLICATE_DELIVERIES_SQL = """
SELECT execution_id, count(*)::BIGINT AS deliveries,
       count(DISTINCT (run_id, test_suite, test_name, execution_result, failure_message_1,
                       failure_message_2, attempt, agent_host, started_at, duration_ms))::BIGINT AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       (count(DISTINCT execution_result) + max(CASE WHEN execution_result IS NULL THEN 1 ELSE 0 END)) > 1
         AS status_changed
FROM test_executions GROUP BY execution_id HAVING count(*) >= 2
"""


def latest_deliveries(df: DataFrame, key: str = "execution_id", version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, columns unchanged.

    Partial aggregation keeps one candidate per key and task before the
    shuffle, so repeats and re-deliveries shrink early.
    """
    cols = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*cols), F.col(version))
    return df.groupBy(key).agg(latest.alias("_row")).select(key, "_row.*").select(*df.columns)


def executions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every execution, all columns as delivered."""
    return latest_deliveries(raw_executions(spark, data_dir).select(*EXECUTION_COLUMNS))


def upsert_executions(spark: SparkSession, target: str, batch: DataFrame, buckets: int = 64) -> int:
    """Merge a batch of deliveries into the execution table at ``target``.

    The table is kept in ``buckets`` parts by a hash of the execution id, and only the parts that
    hold executions of the batch are written again; size them at about a gigabyte each.
    ``snapshots.read_latest`` reads the table. An older delivery never replaces a newer one, and
    re-running a batch publishes the same rows again. Returns the version that holds the result.
    """
    new = latest_deliveries(batch.select(*EXECUTION_COLUMNS))
    return snapshots.merge_buckets(spark, target, new, ["execution_id"], latest_deliveries, buckets, combined=True)


def suite_error_report_curated(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The suite error report over the latest delivery of each execution.

    Only the columns the report reads travel through the merge's shuffle.
    """
    cols = ["execution_id", "ingested_at", SUITE, "execution_result", "failure_message_1", "failure_message_2"]
    current = null_tokens(latest_deliveries(raw_executions(spark, data_dir).select(*cols)))
    return suite_report(current, keys=(SUITE,), n=n, order=("execution_id",), spread_input=False)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions delivered more than once, and whether their contents disagree.

    Contents are compared over all columns but ``ingested_at``; grouping
    treats nulls as equal, so a version is a distinct content tuple.
    """
    df = raw_executions(spark, data_dir)
    content = [c for c in EXECUTION_COLUMNS if c not in ("execution_id", "ingested_at")]
    per_version = df.groupBy("execution_id", *content).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    status = F.col("execution_result")
    per_exec = per_version.groupBy("execution_id").agg(
        F.sum("rows").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.min(status).alias("_lo"),
        F.max(status).alias("_hi"),
        F.count_if(status.isNull()).alias("_nulls"),
        F.count(status).alias("_values"),
    )
    changed = (F.col("_lo") != F.col("_hi")) | ((F.col("_nulls") > 0) & (F.col("_values") > 0))
    return per_exec.filter(F.col("deliveries") >= 2).select(
        "execution_id",
        "deliveries",
        "versions",
        "first_ingested_at",
        "last_ingested_at",
        F.coalesce(changed, F.lit(False)).alias("status_changed"),
    )
