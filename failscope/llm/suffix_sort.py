"""Removal of repeated byte strings, found with suffix arrays.

Texts that share an anchor are brought together with the bytes around it, and a suffix array
of these pieces puts equal strings side by side, whatever piece they stand in. It is built in
two stages: only suffixes smaller than their successor are sorted directly, all others follow
from them in one scan over the buckets of first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failscope.llm.anchors import (
    anchor_runs,
    covered,
    lists,
    mark_documents,
    mix,
    shared_anchors,
    stretches,
    structs,
    together,
    with_runs,
)
from failscope.session import stored

ANCHOR_BYTES = 24
ARRAY_BYTES = 1_000_000  # bytes of pieces in one suffix array, more only for a larger group
GROUP_BYTES = 200_000  # bytes of different pieces that stay together around one anchor
CELLS = (16, 4, 1)  # places of the anchor in a window that share a group, once it is split
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
PIECES_SQL = "anchor long, span long, id long, version long, first long, count long, place long, piece binary"


def byte_codes(text: str | None) -> np.ndarray:
    """A 64-bit code for each byte of a text."""
    return BYTE_CODES[np.frombuffer((text or "").encode(), np.uint8)]


def _packed(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """For each place the next few symbols as one number, and how many they are."""
    bits = int(symbols.max()).bit_length()
    width = min(63 // bits, depth)
    size = len(symbols) + depth
    padded = np.concatenate((symbols, np.zeros(depth + width, symbols.dtype))).astype(np.uint64)
    words = np.zeros(size, np.uint64)
    for at in range(width):
        words = (words << np.uint64(bits)) | padded[at : at + size]
    return words, width


def _sort_directly(symbols: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the `depth` symbols from there on, a few at a time.

    After each step, only groups of places that tied so far and now differ are sorted on.
    """
    words, width = _packed(symbols, depth)
    order = places[np.argsort(words[places], kind="stable")]
    key = words[order]
    group = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
    for at in range(width, depth, width):
        same = np.concatenate(([False], group[1:] == group[:-1], [False]))
        tied = np.flatnonzero(same[1:] | same[:-1])
        if not len(tied):
            break
        key, own = words[order[tied] + at], group[tied]
        differ = np.zeros(int(group[-1]) + 1, bool)
        differ[own[1:][(own[1:] == own[:-1]) & (key[1:] != key[:-1])]] = True
        chosen = differ[own]
        tied, key, own = tied[chosen], key[chosen], own[chosen]
        by = np.lexsort((key, own))
        order[tied] = order[tied][by]
        key = key[by]
        new = np.zeros(len(order), np.int64)
        new[tied[1:]] = (own[1:] == own[:-1]) & (key[1:] != key[:-1])
        group = np.cumsum(np.concatenate(([0], group[1:] != group[:-1])) + new)
    return order


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes in order of their first `depth` symbols at least.

    Symbols are small integers above 0; the end counts as smaller than any symbol.
    """
    size = len(symbols)
    if not size:
        return np.empty(0, np.int64)
    # A suffix is smaller than its successor if the next different symbol is larger.
    change = np.flatnonzero(np.diff(symbols.astype(np.int64)))
    rises = np.concatenate((symbols[change + 1] > symbols[change], [False]))
    smaller = rises[np.searchsorted(change, np.arange(size))]
    direct = _sort_directly(symbols, np.flatnonzero(smaller), depth)
    firsts = symbols[direct]
    top = int(symbols.max()) + 1
    bounds = np.searchsorted(firsts, np.arange(top + 1))
    induced: list[list[np.ndarray]] = [[] for _ in range(top)]
    induced[int(symbols[-1])].append(np.array([size - 1]))  # its successor is the end
    result = []

    def pass_on(found: np.ndarray, own: int) -> np.ndarray:
        """Give the larger predecessors of sorted suffixes to their buckets, in order."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = symbols[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        here = before[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if symbols[part[0]] == own:
                here = part
            else:
                induced[int(symbols[part[0]])].append(part)
        return here

    for symbol in range(top):
        # Larger suffixes stand first in their bucket; a run of one symbol passes on to itself.
        found = np.concatenate(induced[symbol]) if induced[symbol] else np.empty(0, np.int64)
        while len(found):
            result.append(found)
            found = pass_on(found, symbol)
        found = direct[bounds[symbol] : bounds[symbol + 1]]
        if len(found):
            result.append(found)
            pass_on(found, symbol)
    return np.concatenate(result)


def common_prefixes(symbols: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in order shares `depth` symbols with the one before it."""
    words, width = _packed(symbols, depth)
    same = np.arange(1, len(order))
    for at in [*range(0, depth - width, width), depth - width]:
        same = same[words[order[same] + at] == words[order[same - 1] + at]]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out


def first_sources(pieces: list[bytes], sources: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """For each of the first `counts` windows of each piece, the smallest source that has it."""
    lengths = np.array([len(piece) for piece in pieces])
    # Bytes count from 2; every piece ends with 1, which no window includes.
    symbols = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint16) + 2
    symbols = np.insert(symbols, np.cumsum(lengths), 1)
    # Numbers without gaps keep the order and need fewer bits.
    present = np.zeros(258, np.uint16)
    present[symbols] = 1
    symbols = np.cumsum(present, dtype=np.uint16)[symbols]
    order = suffix_array(symbols, window)
    owner = np.repeat(np.arange(len(pieces)), lengths + 1)
    starts = np.cumsum(lengths + 1) - lengths - 1
    inside = np.arange(len(symbols)) - starts[owner] < counts[owner]
    order = order[inside[order]]
    classes = np.cumsum(~common_prefixes(symbols, order, window)) - 1
    first = np.full(int(classes[-1]) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, classes, sources[owner[order]])
    out = np.empty(len(symbols), np.int64)
    out[order] = first[classes]
    return out[inside]


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that a document shares with others."""
    for batch in batches:
        for doc_id, version, text, shared in zip(*(column.to_pylist() for column in batch.columns)):
            wanted, raw = np.array(shared, np.int64).view(np.uint64), text.encode()
            for runs in anchor_runs(byte_codes(text), window, ANCHOR_BYTES):
                chosen = np.isin(runs.anchor, wanted)
                first, count = runs.first[chosen], runs.count[chosen]
                ends = first + count + window - 1
                yield pa.record_batch(
                    [
                        pa.array(runs.anchor[chosen].view(np.int64)),
                        pa.array(runs.span[chosen].view(np.int64)),
                        pa.array(np.full(len(first), doc_id, np.int64)),
                        pa.array(np.full(len(first), version, np.int64)),
                        pa.array(first),
                        pa.array(count),
                        pa.array(runs.place[chosen].view(np.int64)),
                        pa.array([raw[a:b] for a, b in zip(first.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["anchor", "span", "id", "version", "first", "count", "place", "piece"],
                )


def _sources(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Sort the pieces of whole anchor groups; rows come ordered by anchor."""
    rows: list[tuple] = []
    size = 0

    def solved() -> pa.RecordBatch:
        anchor, span, source, count, piece = zip(*rows)
        counts = np.array(count)
        first = first_sources(list(piece), np.array(source), counts, window)
        # Neighbouring windows of a piece with the same source make one stretch.
        starts = np.cumsum(counts) - counts
        cuts = np.union1d(np.flatnonzero(np.diff(first)) + 1, starts)
        owner = np.searchsorted(starts, cuts, "right") - 1
        stretch = structs(at=cuts - starts[owner], size=np.diff(cuts, append=len(first)), source=first[cuts])
        return pa.record_batch(
            [
                pa.array(anchor, pa.int64()),
                pa.array(span, pa.int64()),
                lists(np.bincount(owner, minlength=len(counts)), stretch),
            ],
            names=["anchor", "span", "sources"],
        )

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size > ARRAY_BYTES and row[0] != rows[-1][0]:
                yield solved()
                rows, size = [], 0
            rows.append(row)
            size += len(row[-1])
    if rows:
        yield solved()


def _split(pieces: DataFrame, window: int, cell: int) -> DataFrame:
    """Pieces cut into groups of fewer texts, in which equal windows still meet.

    Equal windows have their anchor at the same place. Windows whose anchor stands at one of
    `cell` neighbouring places all hold the same stretch around it, window - cell + 1 bytes
    long, and only those that agree on this stretch stay together. With cells of one place
    the stretch is the window, so all pieces of a group are equal.
    """
    last = F.col("place") - F.col("count") + 1
    cells = F.sequence(F.floor(last / cell), F.floor(F.col("place") / cell))
    cut = pieces.withColumn("cell", F.explode(cells))
    most = F.least("place", F.col("cell") * cell + cell - 1)
    cut = cut.withColumns({"at": F.col("place") - most, "size": most - F.greatest(last, F.col("cell") * cell) + 1})
    shared = F.substring("piece", F.col("place") - F.col("cell") * cell + 1, F.lit(window - cell + 1))
    cut = cut.select(
        F.xxhash64("anchor", "cell", shared).alias("anchor"),
        "id",
        "version",
        (F.col("first") + F.col("at")).alias("first"),
        F.col("size").alias("count"),
        (F.col("place") - F.col("at")).alias("place"),
        F.substring("piece", F.col("at") + 1, F.col("size") + window - 1).alias("piece"),
    )
    return cut.withColumn("span", F.xxhash64("piece", "place")).selectExpr(*pieces.columns)


def anchored_pieces(texts: DataFrame, marked: DataFrame, window: int) -> DataFrame:
    """The stored bytes around shared anchors, in groups (`anchor`) that hold all equal windows.

    A phrase with very many different surroundings would make a group that grows with the
    corpus. Groups of more than GROUP_BYTES of different pieces are split until they are smaller.
    """
    pieces = stored(
        texts.join(shared_anchors(marked), "id").select("id", "version", "text", "shared").mapInArrow(
            lambda batches: together(_pieces(batches, window)), PIECES_SQL
        ),
        "suffix_pieces",
    )
    done = []
    for cell in CELLS:
        sizes = pieces.select("anchor", "span", "count").distinct().groupBy("anchor")
        large = sizes.agg(F.sum(F.col("count") + window - 1).alias("bytes")).filter(F.col("bytes") > GROUP_BYTES)
        large = stored(large.select("anchor"), "large_anchors")
        if large.isEmpty():
            break
        done.append(pieces.join(large, "anchor", "left_anti"))
        pieces = stored(_split(pieces.join(large, "anchor", "left_semi"), window, cell), "suffix_pieces")
    for part in done:
        pieces = pieces.unionByName(part)
    return pieces


def repeated_strings(texts: DataFrame, marked: DataFrame, window: int) -> DataFrame:
    """Windows of bytes that start in an earlier document too, as stretches: (id, version, first, count).

    `marked` comes from `mark_documents` over `texts`; the version tells different texts of one id apart.
    Equal pieces are merged before they are sorted, each with its earliest document, so a
    passage in very many documents is sorted once.
    """
    pieces = anchored_pieces(texts, marked, window)
    distinct = pieces.groupBy("anchor", "span", "count", "piece").agg(F.min("id").alias("source"))
    ordered = distinct.select("anchor", "span", "source", "count", "piece").repartition("anchor")
    sources = ordered.sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _sources(batches, window), "anchor long, span long, sources array<struct<at:long,size:long,source:long>>"
    )
    found = pieces.select("anchor", "span", "id", "version", "first").join(sources, ["anchor", "span"])
    found = found.select("id", "version", "first", F.inline("sources")).filter("source < id")
    return found.select("id", "version", (F.col("first") + F.col("at")).alias("first"), F.col("size").alias("count"))


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        rows = []
        ids, texts, runs = batch.columns
        for doc_id, text, found in zip(ids.to_pylist(), texts.to_pylist(), stretches(runs)):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            removed = covered(len(raw), window, *found)
            spans = np.count_nonzero(np.diff(removed, prepend=False) & removed)
            rows.append((doc_id, len(raw), int(removed.sum()), int(spans), raw[~removed].tobytes()))
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeated_strings(docs: DataFrame, window: int = 100, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes of strings that start earlier in the corpus too.

    A string of `window` bytes starts earlier if it starts in a document with a smaller id, or
    further ahead in the same one. Strings are judged on the whole input and never cross
    documents. Returns (id, n_bytes, n_removed, n_spans, kept): the spans are maximal removed
    runs, and `kept` holds the other bytes, which may cut a character.

    Null texts count as empty. A document with a null id is compared with itself only; so are
    rows that repeat an id, except that all of them are compared with other ids.
    """
    texts = docs.select(
        F.col(id).cast("long").alias("id"), F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text")
    )
    marked = mark_documents(texts, byte_codes, window, ANCHOR_BYTES, "string_marks")
    return with_runs(texts, marked, repeated_strings(texts, marked, window)).mapInArrow(
        lambda batches: _keep(batches, window), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
