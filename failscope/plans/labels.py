"""Human triage labels: conflicts, the current label, and propagation by signature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.functions.signature import signature
from failscope.functions.text import is_failing, message_value
from failscope.plans.merge import executions_upsert
from failscope.sources.tables import null_tokens, read_table

# Reference SQL: executions whose labels disagree, with the standing label.
LABEL_CONFLICTS_SQL = """
SELECT execution_id, count(*)::BIGINT AS labels, list_sort(list(DISTINCT category)) AS categories,
       arg_max(category, (labeled_at, label_id)) AS current_category
FROM triage_labels GROUP BY execution_id HAVING count(DISTINCT category) >= 2
"""


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triage_labels")


def current_labels(df: DataFrame) -> DataFrame:
    """The standing label of each execution: latest ``labeled_at``, then largest ``label_id``."""
    cols = [c for c in df.columns if c != "execution_id"]
    best = F.max_by(F.struct(*cols), F.struct("labeled_at", "label_id"))
    return df.groupBy("execution_id").agg(best.alias("_l")).select("execution_id", "_l.*")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions whose labels disagree, with the label that currently stands."""
    out = labels(spark, data_dir).groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("labels"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.max_by("category", F.struct("labeled_at", "label_id")).alias("current_category"),
    )
    return out.filter(F.size("categories") >= 2)


def signature_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signature of a labelled message: the majority category, its votes, all votes."""
    cur = current_labels(labels(spark, data_dir))
    voting = cur.select(message_value("message").alias("m"), "category").filter(F.col("m").isNotNull())
    per_cat = voting.groupBy(signature("m").alias("signature"), "category").agg(
        F.count(F.lit(1)).alias("votes")
    )
    return per_cat.groupBy("signature").agg(
        F.min_by(F.struct("category", "votes"), F.struct(-F.col("votes"), F.col("category"))).alias("_w"),
        F.sum("votes").alias("label_count"),
    ).select("signature", "_w.category", "_w.votes", "label_count")


def propagate_triage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for unlabelled failing executions from same-signature labels.

    Candidates are the latest deliveries that fail and have no label at all;
    each takes the majority category of its first message's signature.
    """
    current = null_tokens(executions_upsert(spark, data_dir))
    labelled = labels(spark, data_dir).select("execution_id")
    todo = (
        current.filter(is_failing("execution_result"))
        .join(labelled, "execution_id", "left_anti")
        .select("execution_id", message_value("failure_message_1").alias("m"))
        .filter(F.col("m").isNotNull())
        .select("execution_id", signature("m").alias("signature"))
    )
    return todo.join(signature_votes(spark, data_dir), "signature").select(
        "execution_id", "signature", "category", "votes", "label_count"
    )


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current labels with the signature of their message (blank messages give '')."""
    cur = current_labels(labels(spark, data_dir))
    return cur.withColumn("signature", signature(message_value("message")))

