"""Removal of word passages that repeat across and within documents.

The words of the corpus form a De Bruijn graph: short runs of words (anchors) are its edges,
and a document is a path over them. Where every document that takes an edge goes on alike, the
path around that edge does not branch, and all of its windows are settled as one row. Only
around branching edges are windows compared one by one. Source coordinates then tell which
occurrence came first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failscope.llm.anchors import (
    anchor_runs,
    covered,
    lists,
    mark_documents,
    shared_anchors,
    stretches,
    together,
    with_runs,
)
from failscope.session import stored

EDGE_WORDS = 8
KNOWN_WORDS = 500_000
STEPS_SQL = "anchor long, span long, id long, version long, first long, count long, windows array<long>"


class _WordCodes(dict):
    """64-bit codes of words, remembered while they are few."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


_CODES = _WordCodes()


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code for each word; words end at ASCII white space."""
    return np.fromiter(map(_CODES.__getitem__, (text or "").encode().split()), np.uint64)


def _steps(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each document around edges that other documents take as well."""
    for batch in batches:
        for doc_id, version, text, shared in zip(*(column.to_pylist() for column in batch.columns)):
            wanted = np.array(shared, np.int64).view(np.uint64)
            for runs in anchor_runs(word_codes(text), window, EDGE_WORDS):
                chosen = np.isin(runs.anchor, wanted)
                windows = runs.windows[np.repeat(chosen, runs.count)].view(np.int64)
                yield pa.record_batch(
                    [
                        pa.array(runs.anchor[chosen].view(np.int64)),
                        pa.array(runs.span[chosen].view(np.int64)),
                        pa.array(np.full(np.count_nonzero(chosen), doc_id, np.int64)),
                        pa.array(np.full(np.count_nonzero(chosen), version, np.int64)),
                        pa.array(runs.first[chosen]),
                        pa.array(runs.count[chosen]),
                        lists(runs.count[chosen], pa.array(windows)),
                    ],
                    names=["anchor", "span", "id", "version", "first", "count", "windows"],
                )


def repeated_windows(texts: DataFrame, marked: DataFrame, window: int) -> DataFrame:
    """Windows that start in an earlier document too, as stretches: (id, version, first, count).

    `marked` comes from `mark_documents` over `texts`; a smaller id is earlier, and the version tells
    different texts of one id apart. Equal steps are merged before their windows are compared,
    each with its earliest document, and only that one needs the comparison.
    """
    takers = texts.join(shared_anchors(marked), "id").select("id", "version", "text", "shared")
    steps = stored(
        takers.mapInArrow(lambda batches: together(_steps(batches, window)), STEPS_SQL), "repeated_paths"
    )
    places = steps.select("anchor", "span", "id", "version", "first", "count")
    # A path that an earlier document took as a whole is settled as one row.
    taken = steps.groupBy("anchor", "span").agg(F.min("id").alias("source"), F.max("id").alias("last"))
    taken = taken.filter("source < last").drop("last")
    whole = places.join(taken, ["anchor", "span"]).filter("id > source")
    # Where an edge branches, the first document of each path may share windows with the others.
    branching = steps.groupBy("anchor").agg(F.min("span").alias("low"), F.max("span").alias("high"))
    branching = branching.filter("low < high").select("anchor")
    paths = steps.groupBy("anchor", "span", "windows").agg(F.min("id").alias("source")).join(branching, "anchor")
    windows = paths.select("anchor", "span", "source", F.posexplode("windows").alias("at", "window"))
    earliest = windows.groupBy("anchor", "window").agg(F.min("source").alias("earliest"), F.max("source").alias("last"))
    earliest = earliest.filter("earliest < last").drop("last")
    later = windows.join(earliest, ["anchor", "window"]).filter("source > earliest")
    later = stored(later.select("anchor", "span", "source", "at"), "repeated_windows")
    single = places.join(later, ["anchor", "span"]).filter("id = source")
    place = (F.col("first") + F.col("at")).alias("first")
    return whole.select("id", "version", "first", "count").unionByName(
        single.select("id", "version", place, F.lit(1).cast("long").alias("count"))
    )


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        ids, texts, runs = batch.columns
        for doc_id, text, found in zip(ids.to_pylist(), texts.to_pylist(), stretches(runs)):
            words = (text or "").encode().split()
            removed = covered(len(words), window, *found)
            kept = b" ".join(word for word, gone in zip(words, removed.tolist()) if not gone)
            rows.append((doc_id, len(words), int(removed.sum()), kept.decode()))
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            names=["id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document without the words of windows that start earlier in the corpus too.

    A window is `window` consecutive words of one document. It starts earlier if the same words
    start in a document with a smaller id, or further ahead in the same one. Windows are judged on
    the whole input. Returns (id, n_words, n_removed, kept), the kept words joined by spaces.

    Null texts count as empty. A document with a null id is compared with itself only; so are
    rows that repeat an id, except that all of them are compared with other ids.
    """
    texts = docs.select(
        F.col(id).cast("long").alias("id"), F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text")
    )
    marked = mark_documents(texts, word_codes, window, EDGE_WORDS, "passage_marks")
    return with_runs(texts, marked, repeated_windows(texts, marked, window)).mapInArrow(
        lambda batches: _keep(batches, window), "id long, n_words long, n_removed long, kept string"
    )
