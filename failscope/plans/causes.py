"""Where failures come from: breakages already known on main, suspicious machines and branches, and
words that keep one error apart from itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.functions.signature import signature
from failscope.functions.text import is_failing, message_value
from failscope.operators.messages import signature_events
from failscope.plans.labels import signature_votes
from failscope.plans.merge import latest_deliveries
from failscope.session import ensure_checkpoint_dir
from failscope.sources.tables import executions, null_tokens, raw_executions, read_table

SUITE = "test_suite"
STATUS = "execution_result"
TEST = (SUITE, "test_name")
RUN_ATTRIBUTES = ("agent_pool", "branch", "job_name")
ATTRIBUTES = ("agent_host", SUITE, *RUN_ATTRIBUTES)
HOLE = "<*>"


def build_failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing test of every CI run, with what a triager asks first.

    ``verdict`` compares the test with the last run on main before this one that tells good from
    bad: 'new' if the test was good there, 'known' if it was bad, 'untested' without such a run.
    A test is good in a run in which it passed at least once. The message of its last failing
    execution gives the signature, whose usual triage label gives the category. Only that one
    message per test and run is masked.
    """
    needed = ("execution_id", "ingested_at", "started_at", "run_id", *TEST, STATUS, "failure_message_1", "failure_message_2")
    current = null_tokens(latest_deliveries(raw_executions(spark, data_dir).select(*needed))).dropna(subset=TEST)
    message = F.coalesce(message_value("failure_message_1"), message_value("failure_message_2"))
    told = is_failing(STATUS) & message.isNotNull()
    tests = current.groupBy("run_id", *TEST).agg(
        (F.count_if(F.col(STATUS) == "PASSED") > 0).alias("good"),
        F.count_if(is_failing(STATUS)).alias("failing"),
        F.max_by(F.when(told, message), F.when(told, F.struct("started_at", "execution_id"))).alias("message"),
    )
    runs = read_table(spark, data_dir, "test_runs").select("run_id", "branch", F.col("started_at").alias("ran_at"))
    judged = tests.filter("good or failing > 0").join(runs, "run_id")
    earlier = Window.partitionBy(*TEST).orderBy("ran_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    on_main = F.when(F.col("branch") == "main", F.struct("run_id", "good"))
    bad = (
        judged.withColumn("main", F.last(on_main, ignorenulls=True).over(earlier))
        .filter(~F.col("good"))
        .withColumn("signature", F.when(F.col("message").isNotNull(), signature("message")))
    )
    teams = read_table(spark, data_dir, "suites").select(F.col("suite_name").alias(SUITE), "team")
    votes = signature_votes(spark, data_dir).select("signature", "category")
    verdict = F.when(F.col("main").isNull(), "untested").when(F.col("main.good"), "new").otherwise("known")
    return (
        bad.join(teams, SUITE, "left")
        .join(votes, "signature", "left")
        .select(
            "run_id",
            *TEST,
            "branch",
            "team",
            verdict.alias("verdict"),
            F.col("main.run_id").alias("main_run_id"),
            "signature",
            "category",
        )
    )


def _by_attribute(counts: DataFrame, runs: DataFrame, *keys: str) -> DataFrame:
    """Counts per run, host and suite added up for each value of each attribute: (keys, attribute, value, n)."""
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in ATTRIBUTES])
    values = counts.join(runs, "run_id", "left").select(*keys, "n", F.inline(pairs))
    return values.filter("value is not null").groupBy(*keys, "attribute", "value").agg(F.sum("n").alias("n"))


def signature_suspects(spark: SparkSession, data_dir: str, min_events: int = 20) -> DataFrame:
    """For each frequent signature, the machine, suite, pool, branch and job that stands out most.

    If an error struck at random, a value would see as large a share of its events as of all
    executions. Of each attribute, the value with the most events beyond that is named, of equal
    ones the first by name; values without an event are no suspects. Executions and events are
    counted per run, host and suite before they meet the table of runs, and excesses are compared
    as whole numbers.
    """
    runs = read_table(spark, data_dir, "test_runs").select("run_id", *RUN_ATTRIBUTES)
    place = ("run_id", "agent_host", SUITE)
    rows = executions(spark, data_dir).select(*place)
    shown = signature_events(executions(spark, data_dir, failing_only=True), keep=place)
    shown = shown.groupBy("signature", *place).agg(F.count("*").alias("n"))
    totals = shown.groupBy("signature").agg(F.sum("n").alias("events")).filter(F.col("events") >= min_events)
    usual = _by_attribute(rows.groupBy(*place).agg(F.count("*").alias("n")), runs).withColumnRenamed("n", "value_rows")
    all_rows = raw_executions(spark, data_dir).select(F.count("*")).scalar()
    found = (
        _by_attribute(shown, runs, "signature")
        .join(totals, "signature")
        .join(usual, ["attribute", "value"])
        .withColumn("all_rows", all_rows)
    )

    def times(a: str, b: str) -> F.Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    excess = times("n", "all_rows") - times("events", "value_rows")
    expected = F.col("events").cast("double") * F.col("value_rows") / F.col("all_rows")
    suspect = F.struct("value", F.col("n").alias("value_events"), expected.alias("expected_events"), "events")
    best = found.groupBy("signature", "attribute").agg(F.min_by(suspect, F.struct(-excess, "value")).alias("best"))
    return best.select("signature", "attribute", "best.*")


def mask_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that alone keep signatures apart, with what masking them would merge.

    A row is a signature with a hole at one word (``pattern``, ``position`` from 1) that several
    signatures fill differently, from ``low_word`` to ``high_word``.
    """
    ensure_checkpoint_dir(spark)
    shown = signature_events(executions(spark, data_dir, failing_only=True), keep=())
    # Stored, since the signatures are read three times and masking is what takes long.
    return differing_words(shown.groupBy("signature").agg(F.count("*").alias("events")).checkpoint())


def differing_words(counts: DataFrame) -> DataFrame:
    """Patterns with one hole that at least two of the distinct signatures of ``counts`` fit.

    A signature of n words has n patterns, each nearly as long as itself. To keep long logs
    affordable, patterns are first compared by hash: the hashes of all words at their positions,
    combined by exclusive or, without the one at the hole. Texts are put together only for
    patterns whose hash comes twice, and these decide.
    """
    words = F.split("signature", " ")
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, i))
    whole = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    # An array of one element binds both values, which are then computed once for each signature.
    holes = F.flatten(
        F.transform(
            F.array(F.struct(hashes.alias("hashes"), whole.alias("whole"))),
            lambda s: F.transform(
                s["hashes"], lambda h, i: F.struct((i + 1).alias("position"), h.bitwiseXOR(s["whole"]).alias("rest"))
            ),
        )
    )
    patterns = counts.select(F.xxhash64("signature").alias("id"), F.inline(holes))
    shared = patterns.groupBy("position", "rest").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared = shared.filter("low < high").select("position", "rest")
    wanted = patterns.join(shared, ["position", "rest"]).groupBy("id").agg(F.collect_set("position").alias("positions"))
    fitting = (
        counts.withColumn("id", F.xxhash64("signature"))
        .join(wanted, "id")
        .select("events", words.alias("words"), F.explode("positions").alias("position"))
        .filter(F.col("position") <= F.size("words"))
    )
    before = F.slice("words", F.lit(1), F.col("position") - 1)
    after = F.slice("words", F.col("position") + 1, F.size("words"))
    return (
        fitting.select(
            F.concat_ws(" ", before, F.lit(HOLE), after).alias("pattern"),
            "position",
            "events",
            F.get("words", F.col("position") - 1).alias("word"),
        )
        .groupBy("pattern", "position")
        .agg(
            F.count("*").alias("signatures"),
            F.sum("events").alias("events"),
            F.min("word").alias("low_word"),
            F.max("word").alias("high_word"),
        )
        .filter("signatures > 1")
    )
