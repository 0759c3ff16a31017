"""Learned models over failures: triage category from text, and test flakiness.

Both are Spark ML pipelines: features are built with DataFrame expressions and
``pyspark.ml`` transformers, and training runs distributed over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.functions.text import is_failing
from failscope.plans.labels import labelled_messages
from failscope.plans.merge import latest_deliveries
from failscope.session import stored
from failscope.sources.tables import executions

SUITE = "test_suite"
# Messages stay behind: they are most of a row, and no feature needs them.
HISTORY_COLUMNS = (
    "execution_id", "ingested_at", "run_id", SUITE, "test_name", "execution_result", "attempt", "started_at"
)


def category_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Text classifier: words and word pairs of the signature and of the raw
    message, TF-IDF weighted, into a multinomial naive Bayes model.

    Naive Bayes trains in one aggregation pass; on held-out labels it was as
    accurate as a logistic regression that needs one Spark job per iteration.
    """
    stages = [
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        SQLTransformer(
            statement="SELECT *, concat_ws(' ', signature, lower(coalesce(message, ''))) AS text "
            "FROM __THIS__"
        ),
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}<>_]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        NaiveBayes(smoothing=0.5, modelType="multinomial"),
    ]
    return Pipeline(stages=stages)


def failure_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the triage category of held-out labels from their message text.

    Current labels of even execution ids train the model; those of odd ids
    are predicted, and their categories are never seen in training. Without labels to learn from
    nothing is predicted.
    """
    cur = labelled_messages(spark, data_dir)
    train = cur.filter(F.col("execution_id") % 2 == 0)
    test = cur.filter(F.col("execution_id") % 2 == 1)
    if train.isEmpty():
        return spark.createDataFrame([], "label_id long, execution_id long, predicted string")
    model = category_pipeline().fit(train)
    indexer = model.stages[0]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = to_name.transform(model.transform(test.drop("category")))
    return scored.select("label_id", "execution_id", "predicted")


def _failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing executions with whether they were flaky and their test's history.

    A failure is flaky when the same test passed in the same CI run. History
    features only look at the test's earlier failures (by start time).
    """
    df = latest_deliveries(executions(spark, data_dir).select(*HISTORY_COLUMNS))
    df = df.filter(F.col(SUITE).isNotNull() & F.col("test_name").isNotNull())
    passed = (
        df.filter((F.col("execution_result") == "PASSED") & F.col("run_id").isNotNull())
        .select(SUITE, "test_name", "run_id")
        .distinct()
        .withColumn("_passed", F.lit(1))
    )
    fails = df.filter(is_failing("execution_result")).join(passed, [SUITE, "test_name", "run_id"], "left")
    fails = fails.withColumn("flaky", F.coalesce("_passed", F.lit(0)).cast("double"))
    return prior_counts(fails.withColumn("_day", F.to_date("started_at"))).select(
        SUITE,
        "test_name",
        "started_at",
        "flaky",
        (F.col("execution_result") == "UNSTABLE").cast("double").alias("unstable"),
        F.col("attempt").cast("double").alias("attempt"),
        "prior_failures",
        "prior_flaky",
    )


def prior_counts(fails: DataFrame) -> DataFrame:
    """Earlier failures and earlier flaky failures of each failure's test.

    Running counts in two levels: inside each (test, day) with a window, plus
    the totals of the test's earlier days from a window over one row per
    (test, day). No task orders a whole test's history.
    """
    test = [SUITE, "test_name"]
    within = Window.partitionBy(*test, "_day").orderBy("started_at", "execution_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = fails.withColumn("_n_before", F.count(F.lit(1)).over(within)).withColumn(
        "_f_before", F.coalesce(F.sum("flaky").over(within), F.lit(0.0))
    )
    days = fails.groupBy(*test, "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum("flaky").alias("_f"))
    earlier = Window.partitionBy(*test).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        *test,
        "_day",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_days"),
        F.coalesce(F.sum("_f").over(earlier), F.lit(0.0)).alias("_f_days"),
    )
    joined = local.join(offsets, [*test, "_day"])
    return joined.withColumn("prior_failures", (F.col("_n_days") + F.col("_n_before")).cast("double")).withColumn(
        "prior_flaky", (F.col("_f_days") + F.col("_f_before")).cast("double")
    )


def _features(df: DataFrame) -> DataFrame:
    share = (F.col("prior_flaky") + 1.0) / (F.col("prior_failures") + 2.0)
    return df.withColumn("prior_share", share).withColumn("log_prior", F.log1p("prior_failures"))


FLAKINESS_COLUMNS = (
    "test_suite string, test_name string, failures long, flaky_failures long, "
    "flaky_probability double, holdout_log_loss double, baseline_log_loss double"
)


def flakiness_model(spark: SparkSession, data_dir: str, holdout_share: float = 0.25) -> DataFrame:
    """Chance that each test's next failure is flaky rather than a real break.

    A logistic regression learns from each failure's history (earlier
    failures of the test, how many of them were flaky, status, attempt) whether
    that failure was flaky. ``holdout_log_loss`` and ``baseline_log_loss`` (a
    constant rate) measure a fit to the earlier failures on the latest
    ``holdout_share`` of them. The model that scores each test, with its full
    history, is then fitted on all failures. Without failures there is no test to score.
    Columns: test_suite, test_name, failures, flaky_failures,
    flaky_probability, holdout_log_loss, baseline_log_loss.
    """
    # Stored, since both fits and the figures below read it again and again.
    hist = stored(_features(_failure_history(spark, data_dir)), "failure_history")
    micros = F.unix_micros(F.col("started_at").cast("timestamp"))
    cutoff = hist.select(F.percentile_approx(micros, 1 - holdout_share)).first()[0]
    if cutoff is None:
        return spark.createDataFrame([], FLAKINESS_COLUMNS)
    cols = ["prior_share", "log_prior", "unstable", "attempt"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LogisticRegression(labelCol="flaky", maxIter=50, regParam=0.01),
        ]
    )
    train = hist.filter(micros <= cutoff)
    hold = hist.filter(micros > cutoff)
    model = pipe.fit(train)
    p = F.greatest(F.least(vector_to_array("probability")[1], F.lit(1 - 1e-9)), F.lit(1e-9))
    loss = -(F.col("flaky") * F.log(p) + (1 - F.col("flaky")) * F.log(1 - p))
    rate = train.select(F.avg("flaky")).first()[0]
    base_p = F.greatest(F.least(F.lit(rate), F.lit(1 - 1e-9)), F.lit(1e-9))
    base_loss = -(F.col("flaky") * F.log(base_p) + (1 - F.col("flaky")) * F.log(1 - base_p))
    quality = model.transform(hold).agg(
        F.avg(loss).alias("holdout_log_loss"), F.avg(base_loss).alias("baseline_log_loss")
    )
    measured = quality.first()
    per_test = hist.groupBy(SUITE, "test_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum("flaky").cast("long").alias("flaky_failures"),
        F.max("attempt").alias("attempt"),
    )
    nxt = per_test.select(
        SUITE,
        "test_name",
        "failures",
        "flaky_failures",
        F.col("failures").cast("double").alias("prior_failures"),
        F.col("flaky_failures").cast("double").alias("prior_flaky"),
        F.lit(0.0).alias("unstable"),
        F.lit(1.0).alias("attempt"),
    )
    scored = pipe.fit(hist).transform(_features(nxt)).select(
        SUITE,
        "test_name",
        "failures",
        "flaky_failures",
        vector_to_array("probability")[1].alias("flaky_probability"),
    )
    return scored.withColumns({name: F.lit(value) for name, value in measured.asDict().items()})
