"""Document quality learned from preference pairs (Bradley-Terry model).

A labelled good document is preferred to a labelled poor one. The model gives every document
a strength, a weighted sum of text features, such that the logistic function of two documents'
difference in strength is the chance that the first is preferred.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER, UPPER, DIGITS = bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789"
SENTENCE_MARKS, SYMBOLS, EMPHASIS = b".,;:?'\"()-", b"#*$%&|<>{}[]\\/=+~^_@", b"!"
BAD_CHARACTERS = re.compile("[\x00-\x08\x0e-\x1f\x7f-\x9f�]")


def text_features(text: str | None) -> list[float]:
    """Shares that describe a text's form; a text without words has zeros and a flag."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * 17 + [1.0]
    size, count = len(raw), len(words)

    def share(characters: bytes) -> float:
        return 1 - len(raw.translate(None, characters)) / size

    lines = [line for line in raw.split(b"\n") if line.strip()]
    common = Counter(words).most_common(1)[0][1]
    lower, upper = share(LOWER), share(UPPER)
    return [
        lower,
        upper,
        upper / (lower + upper + 0.01),
        share(DIGITS),
        share(SENTENCE_MARKS),
        min(1.0, 5 * share(SYMBOLS)),
        min(1.0, 5 * share(EMPHASIS)),
        min(1.0, 20 * len(BAD_CHARACTERS.findall(text)) / size),
        min(2.0, size / count / 8),
        len(set(words)) / count,
        len(set(words)) / math.sqrt(count) / 10,
        common / count,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        len(set(lines)) / len(lines),
        min(1.0, len(lines) / count),
        math.log1p(count) / 10,
        1.0 / count,
        0.0,
    ]


def features(text: Column | str) -> Column:
    """The features of a text column, as an array of doubles."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def fit_strengths(good: np.ndarray, poor: np.ndarray, pairs: int, penalty: float = 1e-3, seed: int = 7) -> np.ndarray:
    """Weights that maximise the likelihood of preferring good to poor rows, by Newton steps."""
    chosen = np.random.default_rng(seed)
    difference = good[chosen.integers(len(good), size=pairs)] - poor[chosen.integers(len(poor), size=pairs)]
    weights = np.zeros(difference.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - chance) / pairs - penalty * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def strength(text: Column | str, weights: np.ndarray) -> Column:
    """Strength of a text column: the weighted sum of its features."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_features(t) for t in texts.to_pylist()]).reshape(-1, len(weights)) @ weights)

    return F.arrow_udf(run, "double")(text)


def count_strengths(labelled: DataFrame, edges: np.ndarray) -> pa.Table:
    """Good and poor documents, and the least and greatest strength, between each two edges.

    `labelled` has one row (strength, label) for each label.
    """

    def run(strengths: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, strengths.to_numpy(zero_copy_only=False)))

    placed = labelled.select("label", "strength", F.arrow_udf(run, "long")("strength").alias("bin"))
    counts = placed.groupBy("bin").agg(
        F.count_if(F.col("label") == 1).alias("good"),
        F.count_if(F.col("label") == 0).alias("poor"),
        F.min("strength").alias("least"),
        F.max("strength").alias("greatest"),
    )
    return counts.orderBy("bin").toArrow()


@dataclass(frozen=True)
class QualityModel:
    """Weights of a fitted model and the strength at which documents are cut off."""

    weights: tuple[float, ...]
    cut: float
    quantile: float

    def score(self, text: Column | str) -> Column:
        """Quality between 0 and 1 of a text column; the cut-off strength scores 0.5."""
        return 1 / (1 + F.exp(self.cut - strength(text, np.array(self.weights))))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_labels: int = 20_000,
    pairs: int = 100_000,
) -> QualityModel:
    """Learn quality from labelled documents (label 1 good, 0 poor).

    The weights are fitted on at most `max_labels` labels, those with the smallest hash of their
    id, so the sample does not depend on how rows are stored. Only their features reach the driver.
    The cut-off is the strength that separates all labels best, by their counts between the
    sample's strengths; among equals, the middle of the gap. Null ids and labels are left out.
    Without labels of both kinds nothing can be preferred: every document then scores 0.5.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    known = known.filter("id is not null and label in (0, 1)")
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_labels)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", features("text").alias("features")).toArrow()
    values = np.array(rows["features"].to_pylist()).reshape(len(rows), len(text_features("")))
    good = rows["label"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel((0.0,) * len(text_features("")), 0.0, 0.0)
    order = np.lexsort((*values.T, good))  # rows arrive in any order; pairs are drawn by position
    values, good = values[order], good[order]
    weights = fit_strengths(values[good], values[~good], pairs)
    strengths = np.unique(values @ weights)
    # Every document is measured before the join, so that only numbers are shuffled, not texts.
    measured = texts.select("id", strength("text", weights).alias("strength")).join(known, "id")
    counts = count_strengths(measured, (strengths[1:] + strengths[:-1]) / 2)
    good, poor, least, greatest = (counts[name].to_numpy() for name in ("good", "poor", "least", "greatest"))
    # Errors of a cut before each bin and after the last: good documents below, poor ones above.
    errors = np.concatenate(([0], np.cumsum(good))) + np.concatenate((np.cumsum(poor[::-1])[::-1], [0]))
    best = np.flatnonzero(errors == errors.min())
    at = int(best[len(best) // 2])
    below = np.concatenate(([least[0] - 1], greatest))
    above = np.concatenate((least, [greatest[-1] + 1]))
    share = float((good + poor)[:at].sum() / (good + poor).sum())
    return QualityModel(tuple(weights.tolist()), float((below[at] + above[at]) / 2), share)
