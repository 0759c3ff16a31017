"""Data-quality audits of the raw executions: names, statuses and late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.functions.text import FAILING_STATUSES, KNOWN_STATUSES, WHITESPACE_CLASS, sql_null_words
from failscope.sources.tables import executions, raw_executions

SUITE = "test_suite"
MICROS_PER_HOUR = 3_600_000_000


_NULLS = sql_null_words()


def _clean_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NULLS}) THEN NULL ELSE {c} END"


_WS = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x{85}\\p{Z}]"

# Reference SQL: suite spellings that differ only in case or surrounding whitespace.
SUITE_NAME_VARIANTS_SQL = f"""
WITH s AS (
  SELECT test_suite, count(*)::BIGINT AS row_count,
         lower(regexp_replace(test_suite, '^{_WS}+|{_WS}+$', '', 'g')) AS canonical
  FROM (SELECT {_clean_sql("test_suite")} AS test_suite FROM test_executions) t
  WHERE test_suite IS NOT NULL GROUP BY test_suite
)
SELECT test_suite, canonical, row_count FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) >= 2)
"""

# Reference SQL: every raw status value, whether the report keeps it, and its canonical form.
STATUS_VALUE_AUDIT_SQL = f"""
SELECT execution_result, count(*)::BIGINT AS row_count,
       coalesce(execution_result IN ('FAILED', 'UNSTABLE'), false) AS kept,
       CASE WHEN upper(regexp_replace(execution_result, '^{_WS}+|{_WS}+$', '', 'g'))
                 IN ('PASSED', 'FAILED', 'UNSTABLE', 'SKIPPED', 'INCONCLUSIVE')
            THEN upper(regexp_replace(execution_result, '^{_WS}+|{_WS}+$', '', 'g')) END AS canonical
FROM test_executions GROUP BY execution_result
"""

# Reference SQL: late landings per day of execution.
LATE_ARRIVALS_SQL = """
SELECT started_at::DATE AS day, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(started_at) > 86400000000)::BIGINT AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(started_at)) / 3600000000.0 AS max_delay_hours
FROM test_executions GROUP BY 1
"""


def strip_whitespace(c: F.Column) -> F.Column:
    """Remove leading and trailing Unicode whitespace."""
    ws = f"[{WHITESPACE_CLASS}]"
    return F.regexp_replace(c, f"(?U)^{ws}+|{ws}+$", "")


def suite_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suite names that differ only in case or surrounding whitespace."""
    per_raw = (
        executions(spark, data_dir)
        .filter(F.col(SUITE).isNotNull())
        .groupBy(SUITE)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("canonical", F.lower(strip_whitespace(F.col(SUITE))))
    )
    multi = (
        per_raw.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .filter(F.col("_variants") >= 2)
        .select("canonical")
    )
    return per_raw.join(multi, "canonical").select(SUITE, "canonical", "row_count")


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw status value with its count, whether the report keeps it, and its
    canonical spelling when it is a near miss of a known status."""
    per_value = raw_executions(spark, data_dir).groupBy("execution_result").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    status = F.col("execution_result")
    canon = F.upper(strip_whitespace(status))
    return per_value.select(
        "execution_result",
        "row_count",
        F.coalesce(status.isin(*FAILING_STATUSES), F.lit(False)).alias("kept"),
        F.when(canon.isin(*KNOWN_STATUSES), canon).alias("canonical"),
    )


def late_arrivals(spark: SparkSession, data_dir: str, late_hours: int = 24) -> DataFrame:
    """Per day of execution: rows, rows landing over a day late, and the worst delay."""
    df = raw_executions(spark, data_dir)
    delay = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ingested_at"))
    return df.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay > late_hours * MICROS_PER_HOUR).alias("late_rows"),
        (F.max(delay) / F.lit(MICROS_PER_HOUR)).alias("max_delay_hours"),
    )
