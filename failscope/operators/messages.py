"""From execution rows to signature events.

An *event* is one (execution row, distinct signature among its messages)
pair. A row whose two messages mask to the same signature counts once, and the
event keeps the message from the lowest message column. The de-duplication is
done on each row's own small array, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failscope.functions.signature import signature
from failscope.functions.text import is_failing, message_value
from failscope.operators.partitioning import spread

DEFAULT_MESSAGES = ("failure_message_1", "failure_message_2")


def failing(df: DataFrame, status: str = "execution_result") -> DataFrame:
    """Rows whose status is exactly FAILED or UNSTABLE; repeats stay."""
    return df.filter(is_failing(status))


def message_structs(messages: Sequence[str], with_signature: bool) -> Column:
    """Per row: its messages as an array of (message_position, message_raw[,
    signature]), in column order, keeping only cells with visible text."""
    items = []
    for pos, name in enumerate(messages, start=1):
        raw = message_value(name)
        fields = [F.lit(pos).alias("message_position"), raw.alias("message_raw")]
        if with_signature:
            fields.append(signature(raw).alias("signature"))
        items.append(F.struct(*fields))
    return F.filter(F.array(*items), lambda m: m["message_raw"].isNotNull())


def message_rows(
    df: DataFrame,
    keep: Sequence[str],
    messages: Sequence[str] = DEFAULT_MESSAGES,
) -> DataFrame:
    """One row per message cell holding visible text, with its column position.

    ``keep`` are the columns carried from the execution row.
    """
    return df.select(*keep, F.inline(message_structs(messages, with_signature=False)))


def first_per_signature(arr: Column) -> Column:
    """Keep the first element of an array of messages for each signature."""
    return F.filter(
        arr,
        lambda m, i: ~F.exists(F.slice(arr, 1, i), lambda e: e["signature"] == m["signature"]),
    )


def row_signatures(
    df: DataFrame,
    keep: Sequence[str],
    messages: Sequence[str] = DEFAULT_MESSAGES,
    status: str = "execution_result",
    spread_input: bool = True,
) -> DataFrame:
    """Failing rows with ``_all``: their messages as an array of
    (message_position, message_raw, signature), plus 0/1 status flags.

    Signatures are computed once per message in this projection. Consumers
    de-duplicate with ``distinct_messages()`` inside the expression that uses
    the array (a generator or aggregate input), which keeps the masking out
    of any per-element re-evaluation. Pass ``spread_input=False`` when ``df``
    comes out of a shuffle and is spread over the cluster already.
    """
    keys = [c for c in ("execution_id",) if c in df.columns]
    rows = failing(df, status)
    if spread_input:
        rows = spread(rows, *keys)
    return rows.select(
        *keep,
        (F.col(status) == "FAILED").cast("int").alias("is_failed"),
        (F.col(status) == "UNSTABLE").cast("int").alias("is_unstable"),
        message_structs(messages, with_signature=True).alias("_all"),
    )


def distinct_messages() -> Column:
    """Per row of ``row_signatures``: one message per distinct signature, the first
    message column showing it winning."""
    return first_per_signature(F.col("_all"))


def signature_events(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    messages: Sequence[str] = DEFAULT_MESSAGES,
    status: str = "execution_result",
) -> DataFrame:
    """Signature events of the failing rows of ``df``.

    Columns: the ``keep`` columns (all non-message columns by default),
    ``signature``, ``message_position``, ``message_raw``, ``is_failed`` and
    ``is_unstable``.
    """
    if keep is None:
        keep = [c for c in df.columns if c not in messages]
    rows = row_signatures(df, keep, messages, status)
    return rows.select(*keep, F.inline(distinct_messages()), "is_failed", "is_unstable")


def signature_pairs() -> Column:
    """Per row of ``row_signatures``: every pair (a < b) of its distinct signatures."""
    sigs = F.array_sort(F.transform(distinct_messages(), lambda m: m["signature"]))
    return F.flatten(
        F.transform(
            sigs,
            lambda x, i: F.transform(
                F.slice(sigs, i + 2, F.size(sigs)),
                lambda y: F.struct(x.alias("signature_a"), y.alias("signature_b")),
            ),
        )
    )
