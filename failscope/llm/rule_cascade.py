"""Quality rules for documents, tried in the order that rejects most per second of work."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[^ \t-\r]+")
SYMBOLS = re.compile("[#*$%&|<>]")


def words_in_repeats(words: Sequence[str], window: int = 8) -> int:
    """How many words lie in word windows that occur twice or more, all occurrences included.

    Windows are compared exactly: equal windows get equal numbers, built by joining the
    numbers of two shorter windows until the full width is reached.
    """
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    width = 1
    while width < window:
        if len(numbers) == len(words):
            return 0
        step = min(width, window - width)
        pairs = codes[:-step] * (int(codes.max()) + 1) + codes[step:]
        distinct, codes = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(codes):
            return 0
        width += step
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


class Measures:
    """Measures of one text, each taken when first asked for. Null counts as empty."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return len(SYMBOLS.findall(self.text))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if WORD.search(line)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return words_in_repeats(self.words)

    @cached_property
    def n_exclamations(self) -> int:
        return self.text.count("!")


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text."""

    name: str
    rejects: Callable[[Measures], bool]


WEB_TEXT_RULES = (
    Rule("few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule("symbols", lambda m: 2 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 40 * m.n_words),
    Rule("exclamations", lambda m: 2 * m.n_exclamations > m.n_words),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", share: float = 0.01, most: int = 2_000
) -> list[Rule]:
    """The rules ordered by rejections per second on a sample of the documents.

    The sample is a `share` of the rows, `most` at most. It decides only the order, never
    which texts are rejected. Rules tie in the order given, as all do when the sample is empty.
    """

    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            for number, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = rule.rejects(Measures(value))  # measures afresh: a rule may come first
                rows.append({"rule": number, "rejected": rejected, "seconds": time.perf_counter() - began})
        each = len(rules)
        return pa.array([rows[i : i + each] for i in range(0, len(rows), each)], pa.list_(row))

    row = pa.struct([("rule", pa.int32()), ("rejected", pa.bool_()), ("seconds", pa.float64())])
    measured = F.arrow_udf(measure, "array<struct<rule:int,rejected:boolean,seconds:double>>")
    sample = docs.select(text).sample(share, seed=1).limit(most).select(F.inline(measured(text)))
    totals = sample.groupBy("rule").agg(F.count_if("rejected").alias("rejected"), F.sum("seconds").alias("seconds"))
    value = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in totals.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-value.get(i, 0), i))]


def first_rejection(text: Column | str, rules: Sequence[Rule], measures: Sequence[str] = ()) -> Column:
    """Struct of `rejected_by`, the first of the rules that rejects a text, and of measures.

    Later rules do not run on a rejected text. `rejected_by` is null for a text that passes.
    The named measures are reported for every text.
    """
    fields = [("rejected_by", pa.string()), *((name, pa.int64()) for name in measures)]

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            taken = Measures(value)
            reason = next((rule.name for rule in rules if rule.rejects(taken)), None)
            rows.append({"rejected_by": reason} | {name: getattr(taken, name) for name in measures})
        return pa.array(rows, pa.struct(fields))

    returns = ",".join(["rejected_by:string", *(f"{name}:long" for name in measures)])
    return F.arrow_udf(run, f"struct<{returns}>")(text)
