"""Analyses of failure signatures across suites, tests, hosts, time and labels.

All start from the signature events of the executions (one per failing row
and distinct signature among its messages, repeats included). Aggregations
that need a distinct count or a per-key winner are done in two levels - first
per (key, sub-key), then per key - so that map-side partial aggregation
shrinks hot keys before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.operators.messages import row_signatures, signature_events, signature_pairs
from failscope.sources.tables import executions, read_table

SUITE = "test_suite"
EXAMPLE_KEY = ("message_position", "ingested_at", "execution_id")


def events(spark: SparkSession, data_dir: str, drop_null_suites: bool = True) -> DataFrame:
    """Signature events of the data set's executions, carrying every row column."""
    ev = signature_events(executions(spark, data_dir, failing_only=True))
    return ev.filter(F.col(SUITE).isNotNull()) if drop_null_suites else ev


def _example_key() -> F.Column:
    return F.struct(*[F.col(c) for c in EXAMPLE_KEY])


def global_top_signatures(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The N most frequent signatures over all suites, with how many suites they hit.

    The per-signature table is reduced with a top-N sort (per-task top N, then
    a merge), so no single task sees every signature.
    """
    per_suite = events(spark, data_dir).groupBy("signature", SUITE).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("is_failed").alias("failed_tests"),
        F.sum("is_unstable").alias("unstable_tests"),
        F.min(F.struct(_example_key().alias("k"), F.col("message_raw").alias("raw"))).alias("ex"),
    )
    per_sig = per_suite.groupBy("signature").agg(
        F.sum("events").alias("events"),
        F.sum("failed_tests").cast("long").alias("failed_tests"),
        F.sum("unstable_tests").cast("long").alias("unstable_tests"),
        F.count(F.lit(1)).alias("suites"),
        F.min("ex")["raw"].alias("example_message"),
    )
    top = per_sig.orderBy(F.col("events").desc(), F.col("signature").asc()).limit(n)
    # The final numbering runs over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("signature").asc()))
        .cast("int")
        .alias("rank"),
        "signature",
        "events",
        "failed_tests",
        "unstable_tests",
        "suites",
        "example_message",
    )


def signature_suite_spread(spark: SparkSession, data_dir: str, min_suites: int = 3) -> DataFrame:
    """Signatures seen in at least ``min_suites`` distinct suites, with the suite list."""
    per_suite = events(spark, data_dir).groupBy("signature", SUITE).agg(F.count(F.lit(1)).alias("events"))
    per_sig = per_suite.groupBy("signature").agg(
        F.count(F.lit(1)).alias("suites"),
        F.sort_array(F.collect_list(SUITE)).alias("suite_list"),
        F.sum("events").alias("events"),
    )
    return per_sig.filter(F.col("suites") >= min_suites)


def daily_signature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily (calendar date of started_at) counts of each suite's signatures."""
    ev = events(spark, data_dir).withColumn("day", F.to_date("started_at"))
    return ev.groupBy("day", SUITE, "signature").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("is_failed").cast("long").alias("failed_tests"),
        F.sum("is_unstable").cast("long").alias("unstable_tests"),
    )


def signature_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last start time of each suite's signature and its active days."""
    daily = (
        events(spark, data_dir)
        .groupBy(SUITE, "signature", F.to_date("started_at").alias("day"))
        .agg(
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    return daily.groupBy(SUITE, "signature").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("day").alias("active_days"),
        F.sum("events").alias("events"),
    )


def new_signatures_last_week(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Signatures whose first event in a suite is within the last ``days`` days of data.

    The horizon is the latest start time over all executions, a scalar
    subquery rather than a value collected to the driver.
    """
    latest = read_table(spark, data_dir, "test_executions").select(F.max("started_at")).scalar()
    per = events(spark, data_dir).groupBy(SUITE, "signature").agg(
        F.min("started_at").alias("first_seen"),
        F.count(F.lit(1)).alias("events"),
        F.min_by("message_raw", _example_key()).alias("example_message"),
    )
    return per.filter(F.col("first_seen") > latest - F.make_dt_interval(F.lit(days)))


def signature_affected_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tests each suite's signature hits, and the test it hits most."""
    per_test = events(spark, data_dir).groupBy(SUITE, "signature", "test_name").agg(
        F.count(F.lit(1)).alias("test_events")
    )
    named = F.col("test_name").isNotNull()
    best = F.when(named, F.struct(-F.col("test_events"), F.col("test_name")))
    top = F.min_by(F.struct("test_name", "test_events"), best)
    out = per_test.groupBy(SUITE, "signature").agg(
        F.sum("test_events").alias("events"),
        F.count("test_name").alias("tests"),
        top.alias("_top"),
    )
    return out.select(
        SUITE,
        "signature",
        "events",
        "tests",
        F.col("_top.test_name").alias("most_affected_test"),
        F.col("_top.test_events").alias("test_events"),
    )


def signature_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct signatures shown by one failing row, with rows and suites.

    Pairs are formed inside each row's own small signature array, never by
    joining rows with each other. Null suites count as rows but not as suites.
    """
    rows = row_signatures(executions(spark, data_dir, failing_only=True), keep=[SUITE])
    pairs = rows.select(SUITE, F.inline(signature_pairs()))
    per_suite = pairs.groupBy("signature_a", "signature_b", SUITE).agg(F.count(F.lit(1)).alias("rows"))
    return per_suite.groupBy("signature_a", "signature_b").agg(
        F.sum("rows").alias("row_count"), F.count(SUITE).alias("suites")
    )


def signature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per suite: distinct and one-off signatures, events, and the top signature's share."""
    counts = events(spark, data_dir).groupBy(SUITE, "signature").agg(F.count(F.lit(1)).alias("events"))
    return counts.groupBy(SUITE).agg(
        F.count(F.lit(1)).alias("distinct_signatures"),
        F.count_if(F.col("events") == 1).alias("singleton_signatures"),
        F.sum("events").alias("events"),
        (F.max("events") / F.sum("events")).alias("top1_share"),
    )


# A token that survived masking: a run of letters, decimal digits or
# underscores that holds at least one decimal digit.
DIGIT_TOKEN = r"[\p{L}\p{Nd}_]*\p{Nd}[\p{L}\p{Nd}_]*"


def unmasked_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suite signatures that still hold digits after masking, with those tokens."""
    counts = events(spark, data_dir).groupBy(SUITE, "signature").agg(F.count(F.lit(1)).alias("events"))
    tokens = F.array_distinct(F.regexp_extract_all("signature", F.lit(DIGIT_TOKEN), 0))
    return (
        counts.filter(F.col("signature").rlike(r"\p{Nd}"))
        .select(SUITE, "signature", "events", tokens.alias("tokens"))
        .filter(F.size("tokens") > 0)
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each suite signature's events whose execution has a triage label."""
    labeled = (
        read_table(spark, data_dir, "triage_labels")
        .select("execution_id")
        .distinct()
        .withColumn("_labeled", F.lit(1))
    )
    ev = events(spark, data_dir).select(SUITE, "signature", "execution_id")
    joined = ev.join(labeled, "execution_id", "left")
    out = joined.groupBy(SUITE, "signature").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("_labeled").alias("labeled_events"),
    )
    return out.withColumn("labeled_share", F.col("labeled_events") / F.col("events"))


def host_concentrated_signatures(
    spark: SparkSession, data_dir: str, min_events: int = 20
) -> DataFrame:
    """Signatures with at least ``min_events`` events of which one agent carries over half."""
    per_host = (
        events(spark, data_dir, drop_null_suites=False)
        .groupBy("signature", "agent_host")
        .agg(F.count(F.lit(1)).alias("host_events"))
    )
    per_sig = per_host.groupBy("signature").agg(
        F.sum("host_events").alias("events"),
        F.max_by("agent_host", "host_events").alias("agent_host"),
        F.max("host_events").alias("host_events"),
    )
    hot = per_sig.filter((F.col("events") >= min_events) & (F.col("host_events") * 2 > F.col("events")))
    return hot.select(
        "signature",
        "agent_host",
        "host_events",
        "events",
        (F.col("host_events") / F.col("events")).alias("share"),
    )


def flaky_signatures(spark: SparkSession, data_dir: str, min_events: int = 10) -> DataFrame:
    """Signatures whose failures tend to pass on a rerun in the same CI run.

    An event is flaky when its test (suite and name) also has an execution
    with status exactly PASSED in the same run; events without a test name or
    run cannot be matched and count as not flaky. Per signature with at least
    ``min_events`` events (null suites dropped): events, flaky_events,
    flaky_share and the number of distinct suites. A high share points at
    infrastructure or test trouble rather than a product fault.
    """
    test = [SUITE, "test_name", "run_id"]
    passed = (
        executions(spark, data_dir)
        .filter((F.col("execution_result") == "PASSED") & F.col(SUITE).isNotNull())
        .select(*test)
        .distinct()
        .withColumn("_passed", F.lit(1))
    )
    ev = events(spark, data_dir).select("signature", *test)
    flagged = ev.join(passed, test, "left")
    per_suite = flagged.groupBy("signature", SUITE).agg(
        F.count(F.lit(1)).alias("events"), F.count("_passed").alias("flaky_events")
    )
    per_sig = per_suite.groupBy("signature").agg(
        F.sum("events").alias("events"),
        F.sum("flaky_events").alias("flaky_events"),
        F.count(F.lit(1)).alias("suites"),
    )
    return per_sig.filter(F.col("events") >= min_events).withColumn(
        "flaky_share", F.col("flaky_events") / F.col("events")
    ).select("signature", "events", "flaky_events", "flaky_share", "suites")
