"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters.

Each uses a mergeable sketch as the aggregation buffer, so partial
aggregation on every task produces a fixed-size summary regardless of how
many rows a suite or signature has, and the shuffle moves only summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.plans.signatures import events
from failscope.sources.tables import executions

SUITE = "test_suite"


def approx_distinct_signatures(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct signatures per suite (HyperLogLog++, relative std. error ``rsd``)."""
    return events(spark, data_dir).groupBy(SUITE).agg(
        F.approx_count_distinct("signature", rsd).alias("est_signatures")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of execution duration per suite.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose rank error is
    at most n / ``accuracy``, and it returns values that occur in the data.
    """
    df = executions(spark, data_dir).filter(F.col(SUITE).isNotNull() & (F.col("duration_ms") >= 0))
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy(SUITE).agg(F.count(F.lit(1)).alias("executions"), q.alias("_q"))
    return out.select(
        SUITE,
        "executions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_signatures(
    spark: SparkSession,
    data_dir: str,
    support: float = 0.01,
    slack: float = 0.0005,
    tracked: int = 20_000,
) -> DataFrame:
    """Heavy-hitter signatures: those with at least ``support`` of all events.

    ``approx_top_k`` keeps a frequent-items sketch of ``tracked`` counters;
    its count error is a small fraction of the total (about 3.5 / tracked),
    well under ``slack``. Signatures whose estimate reaches
    ``support - slack`` of all events are reported, so every true heavy
    hitter is found and none far below the support is.
    """
    ev = events(spark, data_dir, drop_null_suites=False).select("signature")
    k = int(1 / max(support - slack, 1e-6)) + 1
    summary = ev.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(signature, {k}, {tracked})").alias("top"),
    )
    items = summary.select("total", F.inline("top"))
    return items.filter(F.col("count") >= (support - slack) * F.col("total")).select(
        F.col("item").alias("signature"), F.col("count").cast("long").alias("est_events")
    )
