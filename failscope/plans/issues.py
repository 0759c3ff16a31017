"""A register of issues: when each suite's error opened, when it went quiet, and whether it came back.

An issue is a series of failures with one signature in one suite, none of which starts more than
a week after the one before. The register is kept as tables that batches of deliveries update:

* ``shown``: the signatures that each execution shows by its latest delivery, in buckets of ids;
* ``events``: the same by suite and signature, in buckets of these. An execution whose newer
  delivery no longer shows a signature leaves a row there that says so;
* ``issues``: the issues of each suite and signature, in the same buckets, of which only those
  with new events are written;
* ``clock``: the latest start of any execution, from which an issue counts as quiet.

In all of them the latest delivery wins, so batches may come in any order, late or twice. ``shown``
is published last: a batch that was stopped half-way is fed again, before any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.operators.messages import DEFAULT_MESSAGES, first_per_signature, message_structs
from failscope.functions.text import is_failing
from failscope.plans.merge import latest_deliveries
from failscope.session import work_folder
from failscope.sources import snapshots
from failscope.sources.tables import null_tokens, raw_executions

SUITE = "test_suite"
ERROR = (SUITE, "signature")
QUIET_DAYS = 7
READ = ("execution_id", "ingested_at", "started_at", SUITE, "test_name", "execution_result",
        "failure_message_1", "failure_message_2")
SHOWN_SQL = "execution_id long, ingested_at timestamp_ntz, test_suite string, signatures array<string>"
ISSUES_SQL = (
    "test_suite string, signature string, issue_no int, opened_at timestamp_ntz, last_seen_at timestamp_ntz, "
    "events long, tests long"
)


def _latest_word(events: DataFrame) -> DataFrame:
    """What the latest delivery says of each execution, suite and signature; it may also show what it replaces."""
    said = F.struct("ingested_at", "shows", "started_at", "test_name")
    latest = events.groupBy(*ERROR, "execution_id").agg(F.max_by(said, F.struct("ingested_at", "shows")).alias("said"))
    return latest.select(*ERROR, "execution_id", "said.*")


def find_issues(events: DataFrame) -> DataFrame:
    """The issues among ``events``, and a row without a number for each error that has none left.

    Failures of one day are never more than a week apart, so series are made out of days, however
    often an error strikes.
    """
    seen = [F.min("opened_at").alias("opened_at"), F.max("last_seen_at").alias("last_seen_at"), F.sum("events").alias("events")]
    tests = (
        events.filter("shows")
        .groupBy(*ERROR, F.to_date("started_at").alias("day"), "test_name")
        .agg(F.min("started_at").alias("opened_at"), F.max("started_at").alias("last_seen_at"), F.count("*").alias("events"))
    )
    order = Window.partitionBy(*ERROR).orderBy("day")
    quiet = F.col("opened_at") > F.lag("last_seen_at").over(order) + F.make_dt_interval(F.lit(QUIET_DAYS))
    days = tests.groupBy(*ERROR, "day").agg(*seen).withColumn("returns", quiet)
    days = days.select(*ERROR, "day", (F.count_if("returns").over(order) + 1).cast("int").alias("issue_no"))
    issues = (
        tests.join(days, [*ERROR, "day"])
        .groupBy(*ERROR, "issue_no", "test_name")
        .agg(*seen)
        .groupBy(*ERROR, "issue_no")
        .agg(*seen, F.count("test_name").alias("tests"))
    )
    gone = events.groupBy(*ERROR).agg(F.bool_or("shows").alias("shows")).filter("not shows").drop("shows")
    return issues.unionByName(gone, allowMissingColumns=True)


def update_issues(spark: SparkSession, store: str, deliveries: DataFrame, buckets: int = 64) -> None:
    """Bring the register under ``store`` up to date with a batch of deliveries, as they came.

    Only the messages of the batch are masked, and only issues in buckets with new events are
    worked out again. ``buckets`` counts those of a new register; an existing one keeps its own.
    """
    store = store.rstrip("/")
    current = null_tokens(latest_deliveries(deliveries.select(*READ)))
    counts = is_failing("execution_result") & F.col(SUITE).isNotNull()
    messages = first_per_signature(message_structs(DEFAULT_MESSAGES, with_signature=True))
    signatures = F.when(counts, F.transform(messages, lambda m: m["signature"])).otherwise(F.array().cast("array<string>"))
    masked = current.select("execution_id", "ingested_at", "started_at", SUITE, "test_name", signatures.alias("signatures"))
    # Stored, since masked messages are read several times below.
    batch = spark.read.schema(masked.schema).parquet(snapshots.publish(masked, f"{store}/batch", 1))

    known = snapshots.read_latest(spark, f"{store}/shown", SHOWN_SQL)
    known = known.select("execution_id", *[F.col(c).alias(f"known_{c}") for c in ("ingested_at", SUITE, "signatures")])
    newer = batch.join(known, "execution_id", "left").filter(
        "known_ingested_at is null or ingested_at > known_ingested_at"
    )
    common = ("execution_id", "ingested_at", "started_at", "test_name")
    shows = newer.select(SUITE, F.explode("signatures").alias("signature"), *common, F.lit(True).alias("shows"))
    # What an execution shows again isn't replaced, so the batch has one row for each error of an execution.
    again = F.when(F.col(SUITE) == F.col(f"known_{SUITE}"), F.col("signatures")).otherwise(F.array().cast("array<string>"))
    gone = F.explode(F.array_except("known_signatures", again)).alias("signature")
    replaced = newer.select(F.col(f"known_{SUITE}").alias(SUITE), gone, *common, F.lit(False).alias("shows"))
    version = snapshots.merge_buckets(
        spark, f"{store}/events", shows.unionByName(replaced), ERROR, _latest_word, buckets, combined=True
    )
    written = snapshots.written_buckets(spark, f"{store}/events", version)
    if written:
        events, count = written
        snapshots.publish_buckets(find_issues(events), f"{store}/issues", version, ERROR, count)

    clock = snapshots.read_latest(spark, f"{store}/clock", "latest timestamp_ntz")
    latest = deliveries.select(F.max("started_at").alias("latest")).unionByName(clock).agg(F.max("latest").alias("latest"))
    snapshots.publish(latest, f"{store}/clock", (snapshots.latest_version(spark, f"{store}/clock") or 0) + 1)
    shown = batch.select("execution_id", "ingested_at", SUITE, "signatures")
    snapshots.merge_buckets(spark, f"{store}/shown", shown, ["execution_id"], latest_deliveries, buckets, combined=True)


def issue_register(spark: SparkSession, store: str) -> DataFrame:
    """All issues of the register: 'open' while last seen within a week of the latest execution.

    ``issue_no`` counts the issues of a suite and signature in time order; from 2 on they are relapses.
    """
    latest = snapshots.read_latest(spark, f"{store.rstrip('/')}/clock", "latest timestamp_ntz")
    latest = latest.select(F.max("latest")).scalar()
    recent = F.col("last_seen_at") >= latest - F.make_dt_interval(F.lit(QUIET_DAYS))
    issues = snapshots.read_latest(spark, f"{store.rstrip('/')}/issues", ISSUES_SQL).filter("issue_no is not null")
    names = [name.strip().split(" ")[0] for name in ISSUES_SQL.split(",")]
    return issues.select(*names, F.when(recent, "open").otherwise("closed").alias("state"))


def error_issue_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of issues after all deliveries so far."""
    store = work_folder(spark, "error_issue_register")
    update_issues(spark, store, raw_executions(spark, data_dir))
    return issue_register(spark, store)
