"""Secrets in documents, with weak finds confirmed by the parts that belong to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """A kind of credential part.

    `needs` names kinds that must all occur within the scope for a find to be reported; a
    part without needs is reported wherever it stands. If `value` is set, that group of the
    pattern must have `least` characters.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...] = ()
    value: int | None = None
    least: int = 0


ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
CREDENTIAL_PARTS = (
    Part("assign", ASSIGNMENT, value=2, least=8),
    Part("access", "AKIA[A-Z0-9]{12,}"),
    Part("hex", "(?<![0-9a-f])[0-9a-f]{32,}"),
    # Forty base-64 characters are a secret key only beside an access identifier. An equals sign
    # before them assigns them to a name; one after them is padding of a longer value.
    Part("key", "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", needs=("access",)),
    # An address is part of a credential only beside both an identifier and its secret.
    Part("endpoint", r"https?://[^\s\"'<>]+", needs=("access", "key")),
)


def _finds(part: Part, number: int) -> Column:
    """The matches of a part's pattern in the column `text`, each with the gap before it."""
    pieces = F.arrays_zip(
        F.split("text", part.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", F.lit(part.pattern), F.lit(0)).alias("match"),
    )

    def find(piece: Column, at: Column) -> Column:
        good = F.lit(True)
        if part.value is not None:
            good = F.length(F.regexp_extract(piece["match"], part.pattern, part.value)) >= part.least
        return F.struct(
            F.lit(number).alias("number"),
            at.alias("at"),
            F.length(piece["gap"]).alias("gap"),
            F.length(piece["match"]).alias("size"),
            good.alias("good"),
        )

    # The text after the last match has no match beside it.
    return F.filter(F.transform(pieces, find), lambda f: f["size"].isNotNull())


def find_secrets(
    docs: DataFrame,
    parts: tuple[Part, ...] = CREDENTIAL_PARTS,
    scope: int = 400,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The secrets of every document: (id, secrets), an array ordered by place, then kind.

    A secret is a struct of start and end (code points, end exclusive), the number and the
    name of its kind. Finds of one kind never overlap. A part with needs is reported only if
    each needed kind starts within `scope` characters of its own start. That is an interval join of
    the document's parts, done by sliding windows, which need no pairs of parts.

    Null texts count as empty. Every row is returned, those that repeat an id as well.
    """
    texts = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    finds = [_finds(part, number) for number, part in enumerate(parts)]
    # The text's hash tells rows that repeat an id apart; whole copies are counted.
    row = ["id", "hash"]
    found = texts.select("id", F.xxhash64("text").alias("hash"), F.explode_outer(F.concat(*finds)).alias("find"))
    spread = found.select(*row, "find.*").repartition(*row)
    spread = spread.groupBy(*row, "number", "at", "gap", "size", "good").agg(F.count("*").alias("copies"))
    before = Window.partitionBy(*row, "number").orderBy("at")
    placed = (
        spread.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("good", F.coalesce("good", F.lit(False)))
    )
    near = Window.partitionBy(*row).orderBy("start").rangeBetween(-scope, scope)
    kinds = [part.kind for part in parts]
    needed = sorted({kind for part in parts for kind in part.needs})
    placed = placed.withColumns(
        {f"near_{k}": F.max(F.col("good") & (F.col("number") == kinds.index(k))).over(near) for k in needed}
    )
    reported = F.col("good")
    for number, part in enumerate(parts):
        for kind in part.needs:
            reported &= (F.col("number") != number) | F.col(f"near_{kind}")
    names = F.array(*map(F.lit, kinds))
    secret = F.struct("start", "number", "end", F.get(names, F.col("number")).alias("kind"))
    listed = F.array_sort(F.collect_list(F.when(reported, secret)))
    every = placed.groupBy(*row).agg(listed.alias("secrets"), F.max("copies").alias("copies"))
    return every.select("id", "secrets", F.explode(F.expr("array_repeat(0, int(copies))"))).select("id", "secrets")


def redact(text: Column | str, secrets: Column | str, placeholder: str = "[SECRET]") -> Column:
    """A text with its secrets replaced; secrets that overlap share a placeholder.

    A null text stays null; without secrets (null or none) the text is unchanged.
    """
    text = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))

    def add(done: Column, secret: Column) -> Column:
        between = F.substring(text, done["end"] + 1, secret["start"] - done["end"])
        return F.struct(
            F.greatest(done["end"], secret["end"]).alias("end"),
            F.when(secret["start"] < done["end"], done["text"])
            .otherwise(F.concat(done["text"], between, F.lit(placeholder)))
            .alias("text"),
        )

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))

    return F.coalesce(F.aggregate(secrets, start, add, finish), text)
