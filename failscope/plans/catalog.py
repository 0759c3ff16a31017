"""Failures seen through the suite catalog and the CI runs.

Executions join ``suites`` on the exact suite name and ``test_runs`` on
``run_id``. These dimension tables are small compared with the executions, but
their size is not fixed, so the joins are plain equi-joins: adaptive execution
broadcasts a side only when its measured size is under the broadcast
threshold and otherwise keeps a shuffle join, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.functions.text import is_failing, sql_null_words
from failscope.operators.partitioning import spread
from failscope.operators.report import suite_report
from failscope.plans.signatures import events
from failscope.sources.tables import executions, raw_executions, read_table

SUITE = "test_suite"


_NULLS = sql_null_words()


def _clean_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NULLS}) THEN NULL ELSE {c} END"


# Reference SQL: failing share per agent pool and suite.
AGENT_POOL_FAILURE_RATES_SQL = f"""
SELECT r.agent_pool, e.test_suite, count(*)::BIGINT AS executions,
       count(*) FILTER (WHERE e.execution_result IN ('FAILED', 'UNSTABLE'))::BIGINT AS failing,
       (count(*) FILTER (WHERE e.execution_result IN ('FAILED', 'UNSTABLE')))::DOUBLE / count(*) AS failing_share
FROM (SELECT run_id, {_clean_sql("test_suite")} AS test_suite, execution_result FROM test_executions) e
JOIN test_runs r USING (run_id)
WHERE e.test_suite IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL: traffic of each catalog suite.
SUITE_CATALOG_COVERAGE_SQL = """
SELECT s.suite_name, count(e.test_suite)::BIGINT AS row_count,
       count(e.test_suite) FILTER (WHERE e.execution_result IN ('FAILED', 'UNSTABLE'))::BIGINT AS failing_rows,
       max(e.started_at) AS last_started_at, s.active,
       (NOT s.active AND count(e.test_suite) > 0) AS inactive_but_running
FROM suites s LEFT JOIN test_executions e ON e.test_suite = s.suite_name
GROUP BY s.suite_name, s.active
"""

# Reference SQL: suite names the catalog does not know.
ORPHAN_SUITES_SQL = f"""
SELECT test_suite, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE execution_result IN ('FAILED', 'UNSTABLE'))::BIGINT AS failing_rows,
       min(started_at) AS first_seen
FROM (SELECT {_clean_sql("test_suite")} AS test_suite, execution_result, started_at FROM test_executions) e
WHERE test_suite IS NOT NULL AND test_suite NOT IN (SELECT suite_name FROM suites)
GROUP BY 1
"""

# Reference SQL: references that lead nowhere.
DANGLING_REFERENCES_SQL = """
SELECT 'execution_run_null' AS check_name, count(*)::BIGINT AS row_count
FROM test_executions WHERE run_id IS NULL
UNION ALL
SELECT 'execution_run_missing', count(*)::BIGINT FROM test_executions
WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM test_runs)
UNION ALL
SELECT 'label_execution_missing', count(*)::BIGINT FROM triage_labels
WHERE execution_id NOT IN (SELECT execution_id FROM test_executions WHERE execution_id IS NOT NULL)
"""


def _suites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "suites")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_runs")


def team_error_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The N most frequent signatures per owning team (a null team is one group)."""
    cat = _suites(spark, data_dir).select(F.col("suite_name").alias(SUITE), "team")
    ev = events(spark, data_dir).select(SUITE, "signature").join(cat, SUITE)
    per_suite = ev.groupBy("team", "signature", SUITE).agg(F.count(F.lit(1)).alias("events"))
    per_team = per_suite.groupBy("team", "signature").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("suites")
    )
    w = Window.partitionBy("team").orderBy(F.col("events").desc(), F.col("signature").asc())
    ranked = per_team.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("team", F.col("rank").cast("int").alias("rank"), "signature", "events", "suites")


def branch_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature counts per branch; events with no matching run are dropped."""
    runs = _runs(spark, data_dir).select("run_id", "branch")
    ev = events(spark, data_dir, drop_null_suites=False).select(
        "run_id", "signature", "is_failed", "is_unstable"
    )
    per_run = ev.groupBy("run_id", "signature").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("is_failed").alias("failed_tests"),
        F.sum("is_unstable").alias("unstable_tests"),
    )
    joined = per_run.join(runs, "run_id")
    return joined.groupBy("branch", "signature").agg(
        F.sum("events").alias("events"),
        F.sum("failed_tests").cast("long").alias("failed_tests"),
        F.sum("unstable_tests").cast("long").alias("unstable_tests"),
        F.count(F.lit(1)).alias("runs"),
    )


def run_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CI run: executions, failing rows, distinct signatures and the dominant one."""
    runs = _runs(spark, data_dir).select("run_id", "branch", "job_name")
    ex = (
        raw_executions(spark, data_dir)
        .filter(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.count_if(is_failing("execution_result")).alias("failing"),
        )
    )
    per_sig = (
        events(spark, data_dir, drop_null_suites=False)
        .filter(F.col("run_id").isNotNull())
        .groupBy("run_id", "signature")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    sig = per_sig.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("distinct_signatures"),
        F.min_by("signature", F.struct(-F.col("events"), F.col("signature"))).alias("top_signature"),
        F.max("events").alias("top_signature_events"),
    )
    zero = F.lit(0).cast("long")
    out = runs.join(ex, "run_id", "left").join(sig, "run_id", "left")
    return out.select(
        "run_id",
        "branch",
        "job_name",
        F.coalesce("executions", zero).alias("executions"),
        F.coalesce("failing", zero).alias("failing"),
        F.coalesce("distinct_signatures", zero).alias("distinct_signatures"),
        "top_signature",
        F.coalesce("top_signature_events", zero).alias("top_signature_events"),
    )


def signature_rollup_team_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure events by (team, component), per team, and in total (a rollup)."""
    cat = _suites(spark, data_dir).select(F.col("suite_name").alias(SUITE), "team", "component")
    ev = events(spark, data_dir).select(SUITE, "signature", "is_failed", "is_unstable").join(cat, SUITE)
    per_sig = ev.groupBy("team", "component", "signature").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("is_failed").alias("failed_tests"),
        F.sum("is_unstable").alias("unstable_tests"),
    )
    rolled = per_sig.rollup("team", "component").agg(
        F.grouping_id().alias("_gid"),
        F.sum("events").alias("events"),
        F.sum("failed_tests").cast("long").alias("failed_tests"),
        F.sum("unstable_tests").cast("long").alias("unstable_tests"),
        F.count_distinct("signature").alias("distinct_signatures"),
    )
    level = (
        F.when(F.col("_gid") == 0, "team_component").when(F.col("_gid") == 1, "team").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "team",
        "component",
        "events",
        "failed_tests",
        "unstable_tests",
        "distinct_signatures",
    )


def signature_first_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each suite signature, the earliest main-branch run showing it."""
    runs = (
        _runs(spark, data_dir)
        .filter(F.col("branch") == "main")
        .select("run_id", "commit_sha", "build_number", F.col("started_at").alias("run_started_at"))
    )
    per_run = (
        events(spark, data_dir)
        .groupBy(SUITE, "signature", "run_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .join(runs, "run_id")
    )
    first = F.min_by(
        F.struct("run_id", "commit_sha", "build_number", "run_started_at"),
        F.struct("run_started_at", "run_id"),
    )
    out = per_run.groupBy(SUITE, "signature").agg(
        first.alias("_first"), F.sum("events").alias("main_events")
    )
    return out.select(SUITE, "signature", "_first.*", "main_events")


def new_signatures_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures a run shows that the previous run of its job and branch did not.

    Runs are numbered within (job, branch) by start time and id. For each
    (job, branch, signature) the runs showing it are ordered by that number;
    a run is new for the signature when the run right before it in the
    sequence of its job and branch is not the previous one showing it. The
    first run of a sequence has no predecessor and yields nothing.
    """
    w = Window.partitionBy("job_name", "branch").orderBy("started_at", "run_id")
    runs = _runs(spark, data_dir).select("run_id", "job_name", "branch", F.row_number().over(w).alias("ord"))
    per_run = (
        events(spark, data_dir, drop_null_suites=False)
        .filter(F.col("run_id").isNotNull())
        .groupBy("run_id", "signature")
        .agg(F.count(F.lit(1)).alias("events"))
        .join(runs, "run_id")
    )
    seq = Window.partitionBy("job_name", "branch", "signature").orderBy("ord")
    marked = per_run.withColumn("_prev", F.lag("ord").over(seq))
    new = marked.filter((F.col("ord") > 1) & F.coalesce(F.col("_prev") != F.col("ord") - 1, F.lit(True)))
    return new.select("run_id", "signature", "job_name", "branch", "events")


def agent_pool_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing share of executions per agent pool and suite."""
    runs = _runs(spark, data_dir).select("run_id", "agent_pool")
    per_run = (
        executions(spark, data_dir)
        .filter(F.col(SUITE).isNotNull() & F.col("run_id").isNotNull())
        .groupBy("run_id", SUITE)
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.count_if(is_failing("execution_result")).alias("failing"),
        )
    )
    out = per_run.join(runs, "run_id").groupBy("agent_pool", SUITE).agg(
        F.sum("executions").alias("executions"), F.sum("failing").alias("failing")
    )
    return out.withColumn("failing_share", F.col("failing") / F.col("executions"))


def suite_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog suite: traffic, last run, and whether an inactive suite still runs."""
    traffic = (
        raw_executions(spark, data_dir)
        .groupBy(F.col(SUITE).alias("suite_name"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(is_failing("execution_result")).alias("failing_rows"),
            F.max("started_at").alias("last_started_at"),
        )
    )
    cat = _suites(spark, data_dir).select("suite_name", "active")
    zero = F.lit(0).cast("long")
    out = cat.join(traffic, "suite_name", "left")
    return out.select(
        "suite_name",
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("failing_rows", zero).alias("failing_rows"),
        "last_started_at",
        "active",
        (~F.col("active") & (F.coalesce("row_count", zero) > 0)).alias("inactive_but_running"),
    )


def orphan_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suite names in the executions that the catalog does not know (exact match)."""
    per_suite = (
        executions(spark, data_dir)
        .filter(F.col(SUITE).isNotNull())
        .groupBy(SUITE)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(is_failing("execution_result")).alias("failing_rows"),
            F.min("started_at").alias("first_seen"),
        )
    )
    cat = _suites(spark, data_dir).select(F.col("suite_name").alias(SUITE))
    return per_suite.join(cat, SUITE, "left_anti")


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of references that lead nowhere: null and unknown runs, unknown executions."""
    ex = raw_executions(spark, data_dir)
    run_ids = _runs(spark, data_dir).select("run_id")
    null_runs = ex.filter(F.col("run_id").isNull()).agg(F.count(F.lit(1)).alias("row_count"))
    missing_runs = (
        ex.filter(F.col("run_id").isNotNull())
        .select("run_id")
        .join(run_ids, "run_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    labels = read_table(spark, data_dir, "triage_labels").select("execution_id")
    missing_exec = labels.join(
        ex.select("execution_id").distinct(), "execution_id", "left_anti"
    ).agg(F.count(F.lit(1)).alias("row_count"))
    return (
        null_runs.select(F.lit("execution_run_null").alias("check_name"), "row_count")
        .unionByName(missing_runs.select(F.lit("execution_run_missing").alias("check_name"), "row_count"))
        .unionByName(missing_exec.select(F.lit("label_execution_missing").alias("check_name"), "row_count"))
    )


def branch_suite_error_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The suite error report ranked separately for each (branch, suite)."""
    runs = _runs(spark, data_dir).select("run_id", "branch")
    ex = spread(executions(spark, data_dir, failing_only=True), "execution_id").join(runs, "run_id")
    return suite_report(
        ex, keys=("branch", SUITE), n=n, order=("ingested_at", "execution_id"), spread_input=False
    )
