"""What to repair first, what broke it, and how far the daily figures can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.functions.text import is_failing, sql_null_words
from failscope.operators.messages import distinct_messages, row_signatures
from failscope.plans.merge import latest_deliveries
from failscope.sources.tables import executions, null_tokens, raw_executions, read_table

SUITE = "test_suite"
STATUS = "execution_result"

_CLEAN_SUITE = f"CASE WHEN test_suite IN ({sql_null_words()}) THEN NULL ELSE test_suite END"

# Reference SQL: every breakage of a test on the main branch.
MAIN_BRANCH_BREAKAGES_SQL = f"""
WITH latest AS (
  SELECT *, {_CLEAN_SUITE} AS suite FROM test_executions
  QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY ingested_at DESC) = 1
), runs AS (
  SELECT suite, test_name, run_id, r.commit_sha AS sha, r.started_at AS ran_at,
         bool_or(coalesce(execution_result = 'PASSED', false)) AS good,
         bool_or(coalesce(execution_result IN ('FAILED', 'UNSTABLE'), false)) AS failing
  FROM latest JOIN test_runs r USING (run_id)
  WHERE r.branch = 'main' AND suite IS NOT NULL AND test_name IS NOT NULL GROUP BY ALL
), bad AS (
  SELECT b.*, (SELECT max((g.ran_at, g.run_id, g.sha)) FROM runs g WHERE g.good AND g.suite = b.suite
                 AND g.test_name = b.test_name AND (g.ran_at, g.run_id) < (b.ran_at, b.run_id)) AS before,
         (SELECT min((g.ran_at, g.run_id, g.sha)) FROM runs g WHERE g.good AND g.suite = b.suite
            AND g.test_name = b.test_name AND (g.ran_at, g.run_id) > (b.ran_at, b.run_id)) AS after
  FROM runs b WHERE b.failing AND NOT b.good
)
SELECT suite, test_name, arg_min(run_id, (ran_at, run_id)), arg_min(sha, (ran_at, run_id)), min(ran_at),
       before[3], count(*)::BIGINT, after[3], after[1]
FROM bad GROUP BY suite, test_name, before, after
"""

# Reference SQL: each day's figures at its end and now.
DAILY_RESULTS_RESTATED_SQL = f"""
WITH e AS (
  SELECT execution_id, {_CLEAN_SUITE} AS suite, started_at::DATE AS day, ingested_at,
         coalesce(execution_result IN ('FAILED', 'UNSTABLE'), false) AS failing FROM test_executions
), views AS (
  SELECT 'first' AS name, d.day AS seen_day, e.* FROM (SELECT DISTINCT day FROM e) d
  JOIN e ON e.ingested_at < d.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.day, execution_id ORDER BY ingested_at DESC) = 1
  UNION ALL
  (SELECT 'final', day, e.* FROM e QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY ingested_at DESC) = 1)
)
SELECT day, suite, count(*) FILTER (name = 'first')::BIGINT, count(*) FILTER (name = 'first' AND failing)::BIGINT,
       count(*) FILTER (name = 'final')::BIGINT, count(*) FILTER (name = 'final' AND failing)::BIGINT
FROM views WHERE day = seen_day AND suite IS NOT NULL GROUP BY day, suite
"""


def main_branch_breakages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breakage of a test on the main branch, with the commits around it.

    A breakage is a series of bad runs without a good one between them; a run is good for a test
    that passed in it at least once. Series are numbered by the good runs before them, so the good
    run that opens a series also ends the breakage of the series before.
    """
    needed = ("execution_id", "ingested_at", "run_id", SUITE, "test_name", STATUS)
    current = null_tokens(latest_deliveries(raw_executions(spark, data_dir).select(*needed)))
    main = read_table(spark, data_dir, "test_runs").filter("branch = 'main'")
    main = main.select("run_id", F.struct("started_at", "run_id", "commit_sha").alias("run"))
    test = (SUITE, "test_name")
    runs = (
        current.dropna(subset=test)
        .join(main, "run_id")
        .groupBy(*test, "run")
        .agg((F.count_if(F.col(STATUS) == "PASSED") > 0).alias("good"), F.count_if(is_failing(STATUS)).alias("failing"))
        .filter("good or failing > 0")
    )
    order = Window.partitionBy(*test).orderBy("run")
    series = (
        runs.withColumn("series", F.count_if("good").over(order))
        .groupBy(*test, "series")
        .agg(
            F.min(F.when(F.col("good"), F.col("run"))).alias("opened"),
            F.min(F.when(~F.col("good"), F.col("run"))).alias("broken"),
            F.count_if(~F.col("good")).alias("bad_runs"),
        )
        .withColumn("fixed", F.lead("opened").over(Window.partitionBy(*test).orderBy("series")))
    )
    return series.filter("bad_runs > 0").select(
        *test,
        F.col("broken.run_id").alias("first_bad_run_id"),
        F.col("broken.commit_sha").alias("first_bad_commit"),
        F.col("broken.started_at").alias("broken_at"),
        F.col("opened.commit_sha").alias("last_good_commit"),
        "bad_runs",
        F.col("fixed.commit_sha").alias("fixed_commit"),
        F.col("fixed.started_at").alias("fixed_at"),
    )


def signature_fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repairing each failure signature would win: executions, tests and machine time.

    A test is cleared by a signature if none of its failing rows shows another one or none at all.
    After counting by test and signature, such a test is one that has a single row.
    """
    failing = executions(spark, data_dir, failing_only=True).filter(F.col(SUITE).isNotNull())
    spent = F.greatest(F.coalesce("duration_ms", F.lit(0)), F.lit(0)).alias("spent_ms")
    shown = row_signatures(failing.select("execution_id", SUITE, "test_name", STATUS, "failure_message_1",
                                          "failure_message_2", spent), [SUITE, "test_name", "spent_ms"])
    events = shown.select(
        SUITE,
        "test_name",
        "spent_ms",
        (F.size(distinct_messages()) == 1).alias("sole"),
        F.explode_outer(F.transform(distinct_messages(), lambda m: m["signature"])).alias("signature"),
    )
    by_test = events.groupBy(SUITE, "test_name", "signature").agg(
        F.count("*").alias("events"), F.count_if("sole").alias("sole_events"), F.sum("spent_ms").alias("spent_ms")
    )
    kinds = F.count("*").over(Window.partitionBy(SUITE, "test_name"))
    cleared = F.col("test_name").isNotNull() & (F.col("kinds") == 1)
    return (
        by_test.withColumn("kinds", kinds)
        .filter(F.col("signature").isNotNull())
        .groupBy(SUITE, "signature")
        .agg(
            F.sum("events").alias("events"),
            F.sum("sole_events").alias("sole_events"),
            F.count_if(cleared).alias("cleared_tests"),
            F.sum("spent_ms").alias("spent_ms"),
        )
    )


def daily_results_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions and failures of each day and suite, as known at the day's end and as known now.

    A delivery counts in the first view if it had arrived by the end of its own day and the next
    delivery of that execution had not; it counts in the final view if no other follows.
    """
    rows = executions(spark, data_dir).select(
        "execution_id", "ingested_at", SUITE, F.to_date("started_at").alias("day"), is_failing(STATUS).alias("failing")
    )
    following = F.lead("ingested_at").over(Window.partitionBy("execution_id").orderBy("ingested_at"))
    followed = rows.withColumn("next_at", following)
    final = F.col("next_at").isNull()
    first = (F.to_date("ingested_at") <= F.col("day")) & (final | (F.to_date("next_at") > F.col("day")))
    counts = followed.filter(F.col(SUITE).isNotNull() & (first | final)).groupBy("day", SUITE)
    return counts.agg(
        F.count_if(first).alias("first_executions"),
        F.count_if(first & F.col("failing")).alias("first_failing"),
        F.count_if(final).alias("final_executions"),
        F.count_if(final & F.col("failing")).alias("final_failing"),
    )
