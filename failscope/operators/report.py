"""The suite error report: top-N signatures per group, plus a remainder bucket.

The report runs in two steps, keyed by the group columns (usually the suite):

* ``report_counts`` - one aggregation per (group, signature): events split by
  status and an example message. Each failing row also emits a marker event
  (null signature) carrying its status and its number of distinct
  signatures, so the same aggregation yields the group's failing-row totals
  and total events. Partial aggregation runs before the shuffle, so a hot
  suite sends one row per map task and signature, not one per event.
* ``pivot_report`` - ranks each group's rows (marker first, then events
  descending, signature ascending) and keeps ranks up to N + 1. The rank is
  filtered right after the window, so Spark plans a partial
  ``WindowGroupLimit`` before the exchange and at most N + 1 rows per group
  leave each task, however many signatures a group has. One aggregation per
  group pivots them into the wide row.

The report needs no join. ``signature_counts``, ``top_signatures`` and
``status_totals`` are the same steps as stand-alone operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failscope.functions.text import is_failing
from failscope.operators.messages import DEFAULT_MESSAGES, distinct_messages, row_signatures

# Fields of the report with their labels: in the slot of a top signature, and in the remainder.
FIELD_LABELS = {
    "message": ("Error Message", None),
    "events": ("Occurrences", "Error Occurrences"),
    "failed_tests": ("Failed Count", "Failed Tests"),
    "unstable_tests": ("Unstable Count", "Unstable Tests"),
}
SLOT_FIELDS = tuple(FIELD_LABELS)
OTHER_COLUMNS = tuple(f"other_{field}" for field, (_, other) in FIELD_LABELS.items() if other)


def report_columns(n: int) -> list[str]:
    """Machine names of the report columns after the group keys."""
    cols = []
    for i in range(1, n + 1):
        cols += [f"top{i}_{f}" for f in SLOT_FIELDS]
    return cols + list(OTHER_COLUMNS)


def display_names(suite: str, n: int) -> dict[str, str]:
    """Display header of each report column."""
    slots = {
        f"top{i}_{field}": f"Top {i} {label}" for i in range(1, n + 1) for field, (label, _) in FIELD_LABELS.items()
    }
    rest = {f"other_{field}": f"Other {label}" for field, (_, label) in FIELD_LABELS.items() if label}
    return {suite: "Test Suite Name"} | slots | rest


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def status_totals(
    df: DataFrame, keys: Sequence[str] = ("test_suite",), status: str = "execution_result"
) -> DataFrame:
    """Failing rows per group by status, with or without a message.

    Columns: keys, ``failed_tests_total``, ``unstable_tests_total``. Groups
    with a null key are dropped.
    """
    rows = _non_null(df.filter(is_failing(status)), keys)
    return rows.groupBy(*keys).agg(
        F.count_if(F.col(status) == "FAILED").alias("failed_tests_total"),
        F.count_if(F.col(status) == "UNSTABLE").alias("unstable_tests_total"),
    )


def signature_counts(
    events: DataFrame,
    keys: Sequence[str] = ("test_suite",),
    order: Sequence[str] = ("ingested_at", "execution_id"),
) -> DataFrame:
    """Per group and signature: events, failed_tests, unstable_tests, example_message.

    The example is the raw message with the lowest message position, then the
    smallest ``order`` columns.
    """
    rank_key = F.struct(F.col("message_position"), *[F.col(c) for c in order])
    return (
        _non_null(events, keys)
        .groupBy(*keys, "signature")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("is_failed").cast("long").alias("failed_tests"),
            F.sum("is_unstable").cast("long").alias("unstable_tests"),
            F.min_by("message_raw", rank_key).alias("example_message"),
        )
    )


def rank_within(keys: Sequence[str], metric: str = "events", tie: str = "signature") -> Window:
    """Window ordering a group's rows by ``metric`` descending, then ``tie`` ascending."""
    return Window.partitionBy(*keys).orderBy(F.col(metric).desc(), F.col(tie).asc())


def top_signatures(
    counts: DataFrame, keys: Sequence[str] = ("test_suite",), n: int = 5
) -> DataFrame:
    """The N most frequent signatures of each group, in long form with ``rank``."""
    ranked = counts.withColumn("rank", F.row_number().over(rank_within(keys)))
    return ranked.filter(F.col("rank") <= n)


def order_report(report: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Report row order: top1_events descending, then the group keys ascending."""
    if n >= 1:
        return report.orderBy(F.col("top1_events").desc(), *[F.col(k).asc() for k in keys])
    return report.orderBy(*[F.col(k).asc() for k in keys])


def report_counts(
    executions: DataFrame,
    keys: Sequence[str] = ("test_suite",),
    order: Sequence[str] = ("ingested_at", "execution_id"),
    messages: Sequence[str] = DEFAULT_MESSAGES,
    status: str = "execution_result",
    spread_input: bool = True,
    example_key: bool = False,
    null_keys: Sequence[str] = (),
) -> DataFrame:
    """Signature counts plus one totals row per group, from a single aggregation.

    Each failing row emits its distinct signatures and one marker event with a
    null signature that carries the row's status and its number of distinct
    signatures. Grouped by (keys, signature), the marker group of a group
    holds its failing-row totals by status (``failed_tests``,
    ``unstable_tests``) and its total signature events (``events``). The
    masking therefore runs once per message even though the report needs both
    per-signature and per-group figures.

    With ``example_key`` the counts carry what picked the example message, so that
    counts of separate inputs can be added up. Groups with a null key are
    dropped, except for keys named in ``null_keys``.
    """
    carry = list(dict.fromkeys([*keys, *order, status]))
    rows = row_signatures(_non_null(executions, [k for k in keys if k not in null_keys]), carry, messages, status, spread_input)
    distinct = distinct_messages()
    marker = F.struct(
        F.lit(None).cast("int").alias("message_position"),
        F.lit(None).cast("string").alias("message_raw"),
        F.lit(None).cast("string").alias("signature"),
        F.size(distinct).cast("long").alias("weight"),
    )
    with_weight = F.transform(
        distinct,
        lambda m: F.struct(
            m["message_position"].cast("int").alias("message_position"),
            m["message_raw"].alias("message_raw"),
            m["signature"].alias("signature"),
            F.lit(1).cast("long").alias("weight"),
        ),
    )
    ev = rows.select(
        *carry,
        F.col("is_failed").cast("long").alias("is_failed"),
        F.col("is_unstable").cast("long").alias("is_unstable"),
        F.inline(F.concat(F.array(marker), with_weight)),
    )
    rank_key = F.struct(F.col("message_position"), *[F.col(c) for c in order])
    return ev.groupBy(*keys, "signature").agg(
        F.sum("weight").alias("events"),
        F.sum("is_failed").alias("failed_tests"),
        F.sum("is_unstable").alias("unstable_tests"),
        F.min_by("message_raw", rank_key).alias("example_message"),
        *([F.min(rank_key).alias("example_key")] if example_key else []),
    )


def pivot_report(counts: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The wide report from ``report_counts``.

    One window ranks each group's rows with the marker first, then signatures
    by events descending and signature ascending; keeping ranks up to N + 1
    lets Spark apply a partial ``WindowGroupLimit`` before the shuffle. One
    aggregation per group then pivots the kept rows into slots.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col("signature").isNull().desc(), F.col("events").desc(), F.col("signature").asc()
    )
    top = counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n + 1)
    is_marker = F.col("signature").isNull()
    zero = F.lit(0).cast("long")
    slots = []
    for i in range(1, n + 1):
        hit = f"_rank = {i + 1}"
        slots += [
            F.expr(f"coalesce(max(CASE WHEN {hit} THEN example_message END), '')").alias(f"top{i}_message"),
            F.expr(f"coalesce(max(CASE WHEN {hit} THEN events END), 0L)").alias(f"top{i}_events"),
            F.expr(f"coalesce(max(CASE WHEN {hit} THEN failed_tests END), 0L)").alias(f"top{i}_failed_tests"),
            F.expr(f"coalesce(max(CASE WHEN {hit} THEN unstable_tests END), 0L)").alias(f"top{i}_unstable_tests"),
        ]

    def marker(c):
        return F.coalesce(F.max(F.when(is_marker, F.col(c))), zero)

    def top_sum(c):
        return F.coalesce(F.sum(F.when(~is_marker, F.col(c))), zero)

    wide = top.groupBy(*keys).agg(
        *slots,
        F.greatest(zero, marker("events") - top_sum("events")).alias("other_events"),
        F.greatest(zero, marker("failed_tests") - top_sum("failed_tests")).alias("other_failed_tests"),
        F.greatest(zero, marker("unstable_tests") - top_sum("unstable_tests")).alias("other_unstable_tests"),
        F.max(F.when(is_marker, F.col("events"))).alias("_group_events"),
    )
    return wide.filter(F.col("_group_events") > 0).drop("_group_events")


def suite_report(
    executions: DataFrame,
    keys: Sequence[str] = ("test_suite",),
    n: int = 5,
    order: Sequence[str] = ("ingested_at", "execution_id"),
    messages: Sequence[str] = DEFAULT_MESSAGES,
    status: str = "execution_result",
    ordered: bool = True,
    spread_input: bool = True,
) -> DataFrame:
    """The whole report over executions whose role cells are already cleaned.

    ``keys`` are the grouping columns (the suite last by convention),
    ``order`` the columns that pick the example message after the message
    position, ``messages`` the message columns in priority order. Groups with
    a null key and groups without any message are absent.
    """
    if n < 0:
        raise ValueError("n must be at least 0")
    counts = report_counts(executions, keys, order, messages, status, spread_input)
    report = pivot_report(counts, keys, n)
    return order_report(report, keys, n) if ordered else report


def label_report(report: DataFrame, suite: str, n: int) -> DataFrame:
    """Rename report columns to their display names, in report order."""
    names = display_names(suite, n)
    return report.select(*[F.col(c).alias(names.get(c, c)) for c in report.columns])
