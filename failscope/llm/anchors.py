"""Where documents may share long passages: anchors that equal windows have in common.

Every window of a text picks one short stretch inside it, its anchor: the one with the
smallest hash. Equal windows pick equal anchors, so a window whose anchor stands in no other
document occurs in no other document. Neighbouring windows mostly pick the same anchor, which
leaves far fewer anchors than windows to compare across the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failscope.session import stored

BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 15  # windows looked at together; their hashes fit a processor's cache
PLACE = np.uint64((1 << 17) - 1)  # low bits of a hash that give way to its place in the block
MARKED_SQL = "id long, version long, anchors array<long>, inside array<struct<first:long,count:long>>"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; equal values stay equal, others differ."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_TABLES = {base: _powers(base, BLOCK + 4096) for base in (BASE, INVERSE)}


class SpanHashes:
    """Hashes of any spans of a sequence, each from two sums."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _TABLES[BASE][: len(codes)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _TABLES[INVERSE][starts])

    def every(self, size: int) -> np.ndarray:
        """The hashes of all spans of `size` codes."""
        sums = self.sums[size:] - self.sums[:-size]
        return mix(sums * _TABLES[INVERSE][: len(sums)])


@dataclass(frozen=True)
class Runs:
    """Runs of neighbouring windows that share an anchor: `count` windows from `first` on."""

    anchor: np.ndarray
    first: np.ndarray
    count: np.ndarray
    place: np.ndarray
    block: int
    window: int
    hashes: SpanHashes

    @cached_property
    def span(self) -> np.ndarray:
        """A hash of all that each run covers and of where in it the anchor stands."""
        start = self.first - self.block
        return mix(self.hashes(start, start + self.count + self.window - 1) + self.place)

    @cached_property
    def windows(self) -> np.ndarray:
        """The hashes of the single windows, run after run."""
        return self.hashes.every(self.window)


def anchor_runs(codes: np.ndarray, window: int, size: int) -> Iterator[Runs]:
    """The runs of a sequence given as 64-bit codes, for anchors of `size` codes."""
    for block in range(0, len(codes) - window + 1, BLOCK):
        hashes = SpanHashes(codes[block : block + BLOCK + window - 1])
        anchors = hashes.every(size)
        # The smallest hash of each window; of equal ones, the first.
        least, width = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64), 1
        while width < window - size + 1:
            step = min(width, window - size + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        count = np.diff(first, append=len(least))
        chosen = (least[first] & PLACE).astype(np.int64)
        yield Runs(
            anchors[chosen], first + block, count, (chosen - first).astype(np.uint64), block, window, hashes
        )


def _repeated_inside(runs: list[Runs]) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start earlier in the same sequence, as stretches (first, count).

    Equal windows have equal anchors, so only runs whose anchor comes again are compared.
    """
    anchors = np.concatenate([part.anchor for part in runs])
    _, kind, times = np.unique(anchors, return_inverse=True, return_counts=True)
    again = times[kind] > 1
    if not again.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts, hashes, at = [], [], 0
    for part in runs:
        own = np.repeat(again[at : at + len(part.anchor)], part.count)
        at += len(part.anchor)
        if own.any():
            starts.append(np.flatnonzero(own) + part.block)
            hashes.append(part.windows[own])
    starts, hashes = np.concatenate(starts), np.concatenate(hashes)
    later = np.ones(len(starts), bool)
    later[np.unique(hashes, return_index=True)[1]] = False
    starts = starts[later]
    cuts = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return starts[cuts], np.diff(cuts, append=len(starts))


def lists(sizes: list[int] | np.ndarray, values: pa.Array) -> pa.ListArray:
    """Lists of the given sizes that hold the values one after another."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), values)


def structs(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(values) for values in fields.values()], list(fields))


def together(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Join small record batches to larger ones, since each batch that goes to Spark takes its time."""
    group, size = [], 0
    for batch in batches:
        group.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield from pa.Table.from_batches(group).combine_chunks().to_batches()
            group, size = [], 0
    if group:
        yield from pa.Table.from_batches(group).combine_chunks().to_batches()


def mark_documents(
    docs: DataFrame, codes: Callable[[str | None], np.ndarray], window: int, size: int, name: str
) -> DataFrame:
    """What each text of `docs` (id, version, text) says by itself, stored: (id, version, anchors, inside).

    `anchors` are its distinct anchors, `inside` stretches (first, count) of windows that also
    start earlier in the same text. Texts are not copied.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.uint64)
        for batch in batches:
            anchors, inside = [nothing], [(nothing.view(np.int64),) * 2]
            for text in batch.column(2).to_pylist():
                runs = list(anchor_runs(codes(text), window, size))
                anchors.append(np.unique(np.concatenate([part.anchor for part in runs])) if runs else nothing)
                inside.append(_repeated_inside(runs) if runs else inside[0])
            first, count = map(np.concatenate, zip(*inside))
            marks = [
                lists([len(part) for part in anchors[1:]], pa.array(np.concatenate(anchors).view(np.int64))),
                lists([len(part) for part, _ in inside[1:]], structs(first=first, count=count)),
            ]
            yield pa.record_batch([*batch.columns[:2], *marks], names=["id", "version", "anchors", "inside"])

    return stored(docs.select("id", "version", "text").mapInArrow(mark, MARKED_SQL), name)


def shared_anchors(marked: DataFrame) -> DataFrame:
    """The anchors that each document shares with others: (id, anchors).

    Documents that share none, or have a null id, do not appear. Anchors are counted before
    their documents are looked up, so one that stands in very many documents is joined as a
    single row.
    """
    anchors = marked.filter("id is not null").select("id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = shared.filter("first < last").select("anchor")
    found = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("shared"))
    return stored(found, "shared_anchors")


def with_runs(docs: DataFrame, marked: DataFrame, found: DataFrame) -> DataFrame:
    """Every text of `docs` with all stretches of repeated windows in it: (id, text, runs).

    They are those `found` in earlier documents (id, version, first, count) and those that the
    marks name inside of the text itself.
    """
    inside = marked.select("id", "version", F.inline("inside"))
    runs = stored(found, "repeated_stretches").unionByName(inside).groupBy("id", "version").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    runs = runs.withColumnsRenamed({"id": "found_id", "version": "found_version"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    return docs.join(runs, same, "left").select("id", "text", "runs")


def stretches(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The firsts and counts of each row of a column of stretches."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    first, count = (values.to_numpy(zero_copy_only=False) for values in column.flatten().flatten())
    cuts = np.cumsum(sizes)[:-1]
    return zip(np.split(first, cuts), np.split(count, cuts))


def covered(size: int, window: int, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which places of a sequence lie in windows of the stretches (first, count)."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + count + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0
