"""Failures over time: fixed and sliding windows, bursts, day-to-day changes,
and the report computed per landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.functions.text import is_failing, sql_null_words
from failscope.operators.report import suite_report
from failscope.plans.signatures import events
from failscope.sources import snapshots
from failscope.sources.tables import executions, raw_executions

SUITE = "test_suite"


_NULLS = sql_null_words()


def _clean_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NULLS}) THEN NULL ELSE {c} END"


_SUITE_ROWS = f"""(SELECT {_clean_sql("test_suite")} AS test_suite, execution_result, started_at, agent_host
  FROM test_executions)"""

# Reference SQL: hourly executions and failures per suite.
HOURLY_FAILURE_COUNTS_SQL = f"""
SELECT date_trunc('hour', started_at) AS window_start, test_suite, count(*)::BIGINT AS executions,
       count(*) FILTER (WHERE execution_result IN ('FAILED', 'UNSTABLE'))::BIGINT AS failing
FROM {_SUITE_ROWS} t WHERE test_suite IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL: one-hour windows sliding every fifteen minutes.
SLIDING_FAILURE_RATE_SQL = f"""
SELECT window_start, test_suite, count(*)::BIGINT AS executions,
       count(*) FILTER (WHERE execution_result IN ('FAILED', 'UNSTABLE'))::BIGINT AS failing,
       (count(*) FILTER (WHERE execution_result IN ('FAILED', 'UNSTABLE')))::DOUBLE / count(*) AS failing_share
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, started_at) - k * INTERVAL 15 MINUTE AS window_start, *
      FROM {_SUITE_ROWS} t, range(4) r(k) WHERE test_suite IS NOT NULL) w
GROUP BY 1, 2
"""

# Reference SQL: bursts of failures per build agent.
FAILURE_BURSTS_SQL = f"""
WITH f AS (
  SELECT agent_host, started_at, test_suite,
         CASE WHEN lag(started_at) OVER (PARTITION BY agent_host ORDER BY started_at) IS NULL
                OR started_at - lag(started_at) OVER (PARTITION BY agent_host ORDER BY started_at)
                   > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new
  FROM {_SUITE_ROWS} t WHERE execution_result IN ('FAILED', 'UNSTABLE')
), b AS (
  SELECT *, sum(new) OVER (PARTITION BY agent_host ORDER BY started_at
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM f
)
SELECT agent_host, min(started_at) AS session_start, max(started_at) AS session_end,
       count(*)::BIGINT AS failing_rows, count(DISTINCT test_suite)::BIGINT AS suites
FROM b GROUP BY agent_host, burst HAVING count(*) >= 5
"""


def _suite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return executions(spark, data_dir).filter(F.col(SUITE).isNotNull())


def hourly_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions and failing executions per suite in one-hour windows of start time."""
    df = _suite_rows(spark, data_dir)
    return df.groupBy(F.window("started_at", "1 hour").start.alias("window_start"), SUITE).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(is_failing("execution_result")).alias("failing"),
    )


def sliding_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing share per suite in one-hour windows sliding every fifteen minutes."""
    df = _suite_rows(spark, data_dir)
    out = df.groupBy(F.window("started_at", "1 hour", "15 minutes").start.alias("window_start"), SUITE).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(is_failing("execution_result")).alias("failing"),
    )
    return out.withColumn("failing_share", F.col("failing") / F.col("executions"))


def sessions(
    df: DataFrame, key: str, ts: str, gap_us: int, segment: F.Column, label: str
) -> DataFrame:
    """Sessions of rows per ``key``: maximal runs in ``ts`` order where each row
    starts at most ``gap_us`` microseconds after the previous one.

    Level one finds sessions inside each (key, segment) with a window, where a
    segment is a time bucket that follows the order (for example the hour).
    Sessions strictly inside a segment are final. Only the first and last
    session of a segment can continue across its edges, so level two orders
    just those (at most two per key and segment) and merges them where the
    gap allows. A key with a third of all rows is thus spread over tasks.
    Columns: key, session_start, session_end, rows, and ``label``: the
    distinct non-null values of the column ``label``.
    """
    w = Window.partitionBy(key, "_seg").orderBy(ts)
    gap = F.timestamp_diff("MICROSECOND", F.lag(ts).over(w), F.col(ts))
    new = F.when(F.coalesce(gap > gap_us, F.lit(True)), 1).otherwise(0)
    marked = df.select(key, ts, label, segment.alias("_seg")).withColumn("_new", new)
    marked = marked.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = marked.groupBy(key, "_seg", "_sid").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(label).alias("_labels"),
    )
    local = local.withColumn("_last", F.max("_sid").over(Window.partitionBy(key, "_seg")))
    edge = (F.col("_sid") == 1) | (F.col("_sid") == F.col("_last"))
    cols = [key, "session_start", "session_end", "rows", "_labels"]
    inner = local.filter(~edge).select(*cols)
    w2 = Window.partitionBy(key).orderBy("session_start", "_seg", "_sid")
    gap2 = F.timestamp_diff("MICROSECOND", F.lag("session_end").over(w2), F.col("session_start"))
    edges = local.filter(edge).withColumn("_new", F.when(F.coalesce(gap2 > gap_us, F.lit(True)), 1).otherwise(0))
    edges = edges.withColumn("_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edges.groupBy(key, "_gid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("rows").alias("rows"),
        F.array_distinct(F.flatten(F.collect_list("_labels"))).alias("_labels"),
    )
    return inner.unionByName(merged.select(*cols)).withColumnRenamed("_labels", label)


def failure_bursts_by_host(
    spark: SparkSession, data_dir: str, gap_minutes: int = 10, min_rows: int = 5
) -> DataFrame:
    """Bursts of failing executions on one build agent.

    A burst is a maximal run of failing rows on a host where each starts at
    most ``gap_minutes`` after the previous one; bursts of at least
    ``min_rows`` rows are reported with their distinct suites. Sessions are
    found per (host, hour) and joined across hours (see ``sessions``).
    """
    df = executions(spark, data_dir, failing_only=True)
    hour = F.date_trunc("hour", F.col("started_at"))
    out = sessions(df, "agent_host", "started_at", gap_minutes * 60_000_000, hour, SUITE)
    return out.filter(F.col("rows") >= min_rows).select(
        "agent_host",
        "session_start",
        "session_end",
        F.col("rows").alias("failing_rows"),
        F.size(SUITE).cast("long").alias("suites"),
    )


def signature_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a suite's signature appeared or vanished versus the day before.

    Each (suite, signature)'s active days are compared with the previous and
    next active day (``lag``/``lead`` over one row per active day), bounded
    by the first and last start date of the whole table; the masking runs
    once.
    """
    daily = (
        events(spark, data_dir)
        .groupBy(SUITE, "signature", F.to_date("started_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    bounds = raw_executions(spark, data_dir).select(F.to_date("started_at").alias("d"))
    first_day = bounds.select(F.min("d")).scalar()
    last_day = bounds.select(F.max("d")).scalar()
    w = Window.partitionBy(SUITE, "signature").orderBy("day")
    marked = daily.select(
        SUITE,
        "signature",
        "day",
        "events",
        F.lag("day").over(w).alias("_prev"),
        F.lead("day").over(w).alias("_next"),
    )
    appeared = F.when(
        (F.col("day") > first_day)
        & F.coalesce(F.col("_prev") != F.date_sub("day", 1), F.lit(True)),
        F.struct(F.col("day").alias("day"), F.lit("appeared").alias("change")),
    )
    vanished = F.when(
        (F.date_add("day", 1) <= last_day) & F.coalesce(F.col("_next") != F.date_add("day", 1), F.lit(True)),
        F.struct(F.date_add("day", 1).alias("day"), F.lit("vanished").alias("change")),
    )
    out = marked.select(SUITE, "signature", "events", F.explode(F.array(appeared, vanished)).alias("_c"))
    return out.filter(F.col("_c").isNotNull()).select(SUITE, "signature", "_c.day", "_c.change", "events")


def daily_suite_reports(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The suite error report computed separately for each landing day."""
    df = executions(spark, data_dir, failing_only=True).withColumn("report_date", F.to_date("ingested_at"))
    return suite_report(df, keys=("report_date", SUITE), n=n, order=("ingested_at", "execution_id"))


def write_daily_reports(
    spark: SparkSession,
    data_dir: str,
    out: str,
    days: list | None = None,
    n: int = 5,
    days_per_job: int = 7,
) -> list:
    """Write the per-day reports under ``out``, one ``report_date=`` partition per day.

    Without ``days``, only the days not yet done are computed, so a stopped
    run resumes where it left off. Passing ``days`` redoes exactly those days:
    dynamic partition overwrite replaces their partitions and no other. Days
    are committed ``days_per_job`` at a time, so a stop loses at most the
    chunk in flight; after each chunk commits, its days are logged under
    ``out/_done`` (a day without failures has no partition but is done too). A day that is redone
    and has no failures any more keeps a single row without a suite in place of its old report;
    ``read_daily_reports`` leaves it out. Returns the days written.
    """
    src = executions(spark, data_dir).withColumn("report_date", F.to_date("ingested_at"))
    done_log = f"{out.rstrip('/')}/_done"
    if days is None:
        all_days = src.select("report_date").distinct()
        todo = all_days
        if snapshots.list_names(spark, done_log):
            done = spark.read.parquet(done_log).select("report_date")
            todo = all_days.join(done, "report_date", "left_anti")
    else:
        todo = spark.createDataFrame([(d,) for d in days], "report_date date")
    todo_days = sorted(r[0] for r in todo.collect())
    if not todo_days:
        return []
    for start in range(0, len(todo_days), days_per_job):
        chunk = todo_days[start : start + days_per_job]
        rows = src.filter(F.col("report_date").isin(*chunk))
        report = suite_report(rows, keys=("report_date", SUITE), n=n, ordered=False)
        if days is not None:
            redone = spark.createDataFrame([(d,) for d in chunk], "report_date date")
            without = redone.join(report.select("report_date"), "report_date", "left_anti")
            report = report.unionByName(without, allowMissingColumns=True)
        (
            report.repartition("report_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_date")
            .parquet(out)
        )
        marks = spark.createDataFrame([(d,) for d in chunk], "report_date date")
        marks.write.mode("append").parquet(done_log)
    return todo_days


def read_daily_reports(spark: SparkSession, out: str) -> DataFrame:
    """The reports that ``write_daily_reports`` has written."""
    return spark.read.parquet(out).filter(F.col(SUITE).isNotNull())


def signature_regressions(
    spark: SparkSession, data_dir: str, days: int = 7, factor: float = 3.0, min_events: int = 5
) -> DataFrame:
    """Days on which a suite's signature spiked against its recent past.

    For each (suite, signature) and calendar day of start time with events,
    ``trailing_avg`` is the mean daily events over the ``days`` days before
    (days without events count as 0). A day is reported when it has at least
    ``min_events`` events and at least ``factor`` times max(trailing_avg, 1).
    The trailing sum is a bounded range window over each pair's days, so a
    window partition holds one row per active day of the pair.
    Columns: day, test_suite, signature, events, trailing_avg, ratio.
    """
    daily = (
        events(spark, data_dir)
        .groupBy(SUITE, "signature", F.to_date("started_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("_d", F.unix_date("day"))
    )
    w = Window.partitionBy(SUITE, "signature").orderBy("_d").rangeBetween(-days, -1)
    trailing = F.coalesce(F.sum("events").over(w), F.lit(0)) / F.lit(float(days))
    scored = daily.withColumn("trailing_avg", trailing).withColumn(
        "ratio", F.col("events") / F.greatest(F.col("trailing_avg"), F.lit(1.0))
    )
    hit = (F.col("events") >= min_events) & (F.col("ratio") >= factor)
    return scored.filter(hit).select("day", SUITE, "signature", "events", "trailing_avg", "ratio")
