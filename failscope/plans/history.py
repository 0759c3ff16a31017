"""Suite error reports over any range of days, from counts kept per landing day.

Masking messages is the expensive part of the report, and a delivery that has
landed does not change. ``update_counts`` therefore masks each landing day once
and stores its counts; a report over a year then adds up the stored counts and
reads no execution. Counts of days add up exactly: events and tests are sums,
and the example message is the one with the least (position, landing time, id).

The store holds one ``landing_date=`` partition per day. Its size grows with the
number of different signatures a day, not with the number of executions. A row without a suite
holds the number of deliveries of its day, whether or not any of them failed.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.functions.text import FAILING_STATUSES
from failscope.operators.numbering import number_texts
from failscope.operators.report import order_report, pivot_report, rank_within, report_counts
from failscope.session import stored, work_folder
from failscope.sources import snapshots
from failscope.sources.tables import null_tokens, raw_executions

SUITE = "test_suite"
DAY = "landing_date"
ORDER = ("ingested_at", "execution_id")
WEEK = 7


def update_counts(
    spark: SparkSession, executions: DataFrame, store: str, days: Sequence[datetime.date] | None = None
) -> datetime.date | None:
    """Bring the daily counts under ``store`` up to date with ``executions``, as delivered.

    Only deliveries from the last stored day on are read, as more may have landed on that day
    since; the filter on ``ingested_at`` reaches the scan. Deliveries without a landing time are
    counted anew each time. With ``days``, exactly those days are counted again, for instance
    after a correction of the source. The last stored day moves on only after the counts are
    written, so a run that was stopped is repeated by the next one. Returns the last stored day,
    or None before there is any.
    """
    progress = f"{store.rstrip('/')}/_last_day"
    done = snapshots.read_latest(spark, progress, f"{DAY} date").first()
    last = done[0] if done else None
    landed = F.col("ingested_at")
    if days is not None:
        rows = executions.filter(F.to_date(landed).isin(*days))
    elif last is not None:
        start = F.lit(datetime.datetime.combine(last, datetime.time())).cast(executions.schema["ingested_at"].dataType)
        rows = executions.filter((landed >= start) | landed.isNull())
    else:
        rows = executions
    failures = rows.filter(F.col("execution_result").isin(*FAILING_STATUSES))
    by_day = null_tokens(failures).withColumn(DAY, F.to_date(landed))
    counts = report_counts(by_day, (DAY, SUITE), ORDER, example_key=True, null_keys=(DAY,))
    # A row stands for each partition that may have lost its last delivery, as its old counts
    # would stay otherwise.
    recounted = [(day,) for day in days] if days is not None else [(None,)]
    delivered = rows.groupBy(F.to_date(landed).alias(DAY)).agg(F.count("*").alias("events"))
    for extra in (delivered, spark.createDataFrame(recounted, f"{DAY} date")):
        counts = counts.unionByName(extra, allowMissingColumns=True)
    writer = counts.hint("rebalance", F.col(DAY)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(store)
    if days is not None:
        return last
    newest = rows.select(F.to_date(F.max(landed))).first()[0]
    if newest is not None and newest != last:
        version = (snapshots.latest_version(spark, progress) or 0) + 1
        snapshots.publish(spark.createDataFrame([(newest,)], f"{DAY} date"), progress, version)
    return newest or last


def stored_counts(
    spark: SparkSession, store: str, first: datetime.date | None = None, last: datetime.date | None = None
) -> DataFrame:
    """The daily counts of the days from ``first`` to ``last``, both included; other days are not read.

    Deliveries without a landing time are part of the counts only if neither is given.
    """
    counts = spark.read.parquet(store).filter(F.col(SUITE).isNotNull())
    if first is not None:
        counts = counts.filter(F.col(DAY) >= F.lit(first))
    if last is not None:
        counts = counts.filter(F.col(DAY) <= F.lit(last))
    return counts


def landing_days(spark: SparkSession, store: str) -> DataFrame:
    """The days on which deliveries landed, as the store knows them: one column ``report_date``."""
    delivered = F.col(SUITE).isNull() & (F.col("events") > 0) & F.col(DAY).isNotNull()
    return spark.read.parquet(store).filter(delivered).select(F.col(DAY).alias("report_date"))


def report_of_counts(counts: DataFrame, keys: Sequence[str] = (SUITE,), n: int = 5) -> DataFrame:
    """The suite error report of stored counts, added up over all days of the same ``keys``."""
    total = counts.groupBy(*keys, "signature").agg(
        *[F.sum(c).alias(c) for c in ("events", "failed_tests", "unstable_tests")],
        F.min_by("example_message", "example_key").alias("example_message"),
    )
    return order_report(pivot_report(total, keys, n), keys, n)


def suite_report_from_history(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The suite error report over all days, from daily counts: equal to the report over all executions."""
    store = work_folder(spark, "suite_report_from_history")
    update_counts(spark, raw_executions(spark, data_dir), store)
    return report_of_counts(stored_counts(spark, store), n=n)


def weekly_suite_reports(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """One suite error report for each week in which deliveries landed, from daily counts.

    ``week`` is its Monday. Deliveries without a landing time belong to no week.
    """
    store = work_folder(spark, "weekly_suite_reports")
    update_counts(spark, raw_executions(spark, data_dir), store)
    weeks = stored_counts(spark, store).filter(F.col(DAY).isNotNull())
    return report_of_counts(weeks.withColumn("week", F.to_date(F.date_trunc("week", DAY))), ("week", SUITE), n)


def error_movement(counts: DataFrame, dates: DataFrame, n: int = 5) -> DataFrame:
    """The top ``n`` signatures of each suite in the week up to each of ``dates``, and in the week before.

    ``counts`` are daily counts and must cover the two weeks up to each ``report_date``. Messages
    and signatures are long, so the sums over weeks carry numbers that order as the signatures do;
    the example is sought and the texts are taken only for the top ones. A signature's rank in the
    week before is the number of signatures that were ahead of it, which needs no order over all
    signatures of a suite.
    """
    daily = counts.filter(F.col("signature").isNotNull() & F.col(DAY).isNotNull())
    texts = number_texts(daily.select(F.col("signature").alias("text")))
    daily = stored(daily.join(texts.withColumnRenamed("text", "signature"), "signature"), "numbered_counts")
    in_week = F.date_diff("report_date", DAY) < WEEK

    def total(column: str, when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    group = ("report_date", SUITE)
    reached = F.explode(F.sequence(F.col(DAY), F.date_add(DAY, 2 * WEEK - 1))).alias("report_date")
    sums = ("events", "failed_tests", "unstable_tests")
    weeks = (
        daily.select(SUITE, "number", DAY, *sums, reached)
        .join(F.broadcast(dates), "report_date")
        .groupBy(*group, "number")
        .agg(*[total(c, in_week).alias(c) for c in sums], total("events", ~in_week).alias("previous_events"))
    )
    ranked = F.row_number().over(rank_within(group, tie="number")).cast("int")
    top = weeks.filter("events > 0").withColumn("rank", ranked).filter(F.col("rank") <= n)
    top = stored(top, "top_of_weeks")
    before = weeks.filter("previous_events > 0").select(
        *group, F.col("number").alias("other"), F.col("previous_events").alias("other_events")
    )
    ahead = (F.col("other_events") > F.col("previous_events")) | (
        (F.col("other_events") == F.col("previous_events")) & (F.col("other") <= F.col("number"))
    )
    # The few top rows are looked up, and a suite's many signatures pass by them unsorted.
    known = top.filter("previous_events > 0").select(*group, "number", "previous_events")
    ranks = before.join(known.hint("shuffle_hash"), list(group)).filter(ahead)
    ranks = ranks.groupBy(*group, "number").agg(F.count("*").cast("int").alias("previous_rank"))
    shown = top.select(*group, "number", F.explode(F.sequence(F.date_sub("report_date", WEEK - 1), "report_date")).alias(DAY))
    of_day = [DAY, SUITE, "number"]
    keys = shown.join(daily.select(*of_day, "example_key"), of_day).groupBy(*group, "number")
    first = keys.agg(F.min("example_key").alias("example_key")).withColumn(DAY, F.to_date("example_key.ingested_at"))
    return (
        top.join(first.drop("example_key"), [*group, "number"])
        .join(daily.select(*of_day, "signature", "example_message"), of_day)
        .join(ranks, [*group, "number"], "left")
        .select(*group, "rank", "signature", *sums, "example_message", "previous_events", "previous_rank")
    )


def weekly_error_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each suite's top errors moved, for the seven days up to every day with deliveries.

    Masks each landing day once; the figures of a day never change through later deliveries.
    """
    store = work_folder(spark, "weekly_error_movement")
    update_counts(spark, raw_executions(spark, data_dir), store)
    return error_movement(stored_counts(spark, store), landing_days(spark, store))
