"""Benchmark passages in training documents, found with a positional inverted index.

The index is cut by documents: a segment holds whole documents and, for every term in them,
the places where it stands. A passage is looked up term by term from its rarest one. Each
term's places, less the term's offset in the passage, say where the passage could begin, and
the places that all terms agree on are its occurrences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns all ASCII characters but letters and digits into spaces. Bytes of
# other characters stay, so words also hold every character beyond ASCII.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the same words as a pattern
SEGMENT_WORDS = 500_000
ITEM_BLOCK_BYTES = 16_000_000
CANDIDATES = 500_000  # places looked at together
INDEX_SQL = (
    "doc_ids array<long>, ends array<long>, terms array<binary>, term_ends array<long>, places binary"
)
INDEX = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("terms", pa.list_(pa.binary())),
        ("term_ends", pa.list_(pa.int64())),
        ("places", pa.binary()),
    ]
)
NAMES = "array<array<string>>"
FOUND = pa.schema(
    [*INDEX, ("hits", pa.binary()), *((name, pa.list_(pa.list_(pa.string()))) for name in ("items", "near_items"))]
)
DOCUMENTS_SQL = (
    "id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>, near_items array<string>"
)
DOCUMENTS = pa.schema(
    [
        ("id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
        ("near_items", pa.list_(pa.string())),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; null has none."""
    return (text or "").encode().translate(FOLD).split()


def _segment(doc_ids: list, documents: list[list[bytes]]) -> pa.RecordBatch:
    """Postings of some documents, whose words are numbered on from document to document."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(documents)), np.int32)
    order = np.argsort(codes, kind="stable")
    term_ends = np.cumsum(np.bincount(codes, minlength=len(numbers)))
    ends = np.cumsum([len(words) for words in documents])
    columns = [[doc_ids], [ends.tolist()], [list(numbers)], [term_ends.tolist()], [order.astype("<i4").tobytes()]]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, INDEX)], schema=INDEX)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids, documents, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            doc_ids.append(doc_id)
            documents.append(words_of(text))
            size += len(documents[-1])
            if size >= SEGMENT_WORDS:
                yield _segment(doc_ids, documents)
                doc_ids, documents, size = [], [], 0
    if doc_ids:
        yield _segment(doc_ids, documents)


def index_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of documents, one row per segment; write it to keep it.

    A segment closes at SEGMENT_WORDS words; a longer document has one of its own.
    """
    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(_index, INDEX_SQL)


class Passages:
    """The word windows of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], list[str]] = {}
        for name, text in items:
            codes = [numbers.setdefault(word, len(numbers)) for word in words_of(text)]
            for at in range(max(1, len(codes) - window + 1) if codes else 0):
                owners = windows.setdefault(tuple(codes[at : at + window]), [])
                if name is not None and name not in owners[-1:]:
                    owners.append(name)
        self.terms = list(numbers)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.owners = list(windows.values())
        # Shorter windows are filled up with -1.
        self.codes = np.full((len(windows), window), -1, np.int64)
        for row, codes in enumerate(windows):
            self.codes[row, : len(codes)] = codes


def find_passages(
    passages: Passages, terms: list[bytes], term_ends: np.ndarray, places: np.ndarray, ends: np.ndarray, slack: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences of windows in a segment, as arrays of window, first place and shift.

    The shift is how far the most displaced word stands from its place in the window; 0 is an
    exact match. Words may be up to `slack` places off.
    """
    known = {term: number for number, term in enumerate(terms)}
    local = np.array([known.get(term, -1) for term in passages.terms] + [-1], np.int64)
    starts = np.concatenate(([0], term_ends))[:-1].astype(np.int64)
    codes = local[passages.codes]
    filled = passages.codes >= 0
    counts = np.append(term_ends - starts, 0)[codes]  # -1, a term that the segment lacks, has none
    counts = np.where(filled, counts, np.iinfo(np.int64).max)
    rarest_first = np.argsort(counts, axis=1, kind="stable")
    fewest = counts.min(axis=1)
    live = np.flatnonzero(fewest > 0)
    total = int(ends[-1]) if len(ends) else 0
    # Postings in one sorted list: by term, then place.
    postings = np.repeat(np.arange(len(terms)), term_ends - starts) * (total + 1) + places
    loads = np.cumsum(fewest[live])
    for part in np.split(live, np.searchsorted(loads, np.arange(CANDIDATES, loads[-1] if len(loads) else 0, CANDIDATES))):
        if not len(part):
            continue
        offset = rarest_first[part, 0]
        term, count = codes[part, offset], fewest[part]
        row = np.repeat(part, count)
        first = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[term], count)
        begin = places[first] - np.repeat(offset, count)
        document = np.searchsorted(ends, places[first], side="right")
        low, high = np.concatenate(([0], ends))[document], ends[document]
        inside = (begin >= low) & (begin + passages.lengths[row] <= high)
        row, begin, low, high = row[inside], begin[inside], low[inside], high[inside]
        shift = np.zeros(len(row), np.int64)
        for step in range(1, passages.codes.shape[1]):
            offset = rarest_first[row, step]
            used = filled[row, offset]
            wanted = begin + offset
            base = codes[row, offset] * (total + 1)
            after = np.searchsorted(postings, base + wanted)
            off = np.full(len(row), slack + 1, np.int64)
            for beside in (after - 1, after):
                at = postings[np.clip(beside, 0, len(postings) - 1)] - base
                good = (at >= low) & (at < high)
                off = np.minimum(off, np.where(good, np.abs(at - wanted), slack + 1))
            off[~used] = 0
            stay = off <= slack
            row, begin, low, high = row[stay], begin[stay], low[stay], high[stay]
            shift = np.maximum(shift[stay], off[stay])
        yield row, begin, shift


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Segments one at a time: as Python objects, those of a whole batch would fill a worker's memory."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def _search(
    batches: Iterator[pa.RecordBatch], passages: Passages, slack: int, last: bool
) -> Iterator[pa.RecordBatch]:
    """Segments with what they share with the passages added to what was found before.

    After the last passages, the documents in them.
    """
    for segment in _segments(batches):
        ends = np.array(segment["ends"], np.int64)
        places = np.frombuffer(segment["places"], "<i4").astype(np.int64)
        term_ends = np.array(segment["term_ends"], np.int64)
        exact = [set(names) for names in segment["items"] or [()] * len(ends)]
        near = [set(names) for names in segment["near_items"] or [()] * len(ends)]
        edges = np.zeros(len(places) + 1, np.int64)
        for row, begin, shift in find_passages(passages, segment["terms"], term_ends, places, ends, slack):
            hit = shift == 0
            np.add.at(edges, begin[hit], 1)
            np.add.at(edges, (begin + passages.lengths[row])[hit], -1)
            document = np.searchsorted(ends, begin, side="right")
            for found, kind in ((exact, hit), (near, ~hit)):
                for d, w in np.unique(np.stack((document[kind], row[kind])), axis=1).T.tolist():
                    found[d].update(passages.owners[w])
        hits = np.packbits(np.cumsum(edges[:-1]) > 0)
        if segment["hits"]:
            hits |= np.frombuffer(segment["hits"], np.uint8)
        segment |= {
            "hits": hits.tobytes(),
            "items": [sorted(names) for names in exact],
            "near_items": [sorted(names) for names in near],
        }
        yield _documents(segment) if last else pa.RecordBatch.from_pylist([segment], FOUND)


def _documents(segment: dict) -> pa.RecordBatch:
    """What was found in a segment, document by document."""
    ends = [0, *segment["ends"]]
    hits = np.unpackbits(np.frombuffer(segment["hits"], np.uint8), count=ends[-1])
    spans = []
    for first, end in zip(ends, ends[1:]):
        turns = np.flatnonzero(np.diff(hits[first:end], prepend=0, append=0) % 256)
        spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
    columns = [segment["doc_ids"], np.diff(ends).tolist(), spans, segment["items"], segment["near_items"]]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, DOCUMENTS)], schema=DOCUMENTS)


def search_index(
    index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, id: str = "item_id", text: str = "text"
) -> DataFrame:
    """What each indexed document shares with benchmark items.

    An item is searched by all its windows of `window` consecutive words; an item of fewer
    words is one window. Returns one row per document: (id, n_words, spans, items,
    near_items). Spans are the word runs that exact occurrences cover, `items` the items that
    occur exactly, and `near_items` those found with words displaced by 1 to `slack` places.

    Items are sent to the tasks in blocks of ITEM_BLOCK_BYTES of text, or one item if it is
    longer; every block passes over the whole index. Null texts and items without words occur
    nowhere. Passages of items with a null id count as hits but are not listed.
    """
    context = index.sparkSession.sparkContext
    blocks, block, size = [], [], 0
    for name, passage in items.select(F.col(id).cast("string"), F.col(text)).toLocalIterator():
        if block and size + len(passage or "") > ITEM_BLOCK_BYTES:
            blocks.append(context.broadcast(Passages(block, window)))
            block, size = [], 0
        block.append((name, passage))
        size += len(passage or "")
    blocks.append(context.broadcast(Passages(block, window)))
    found = index.selectExpr("*", "cast(null as binary) hits", *(f"cast(null as {NAMES}) {c}" for c in ("items", "near_items")))
    for number, passages in enumerate(blocks, start=1):
        last = number == len(blocks)

        def search(batches, passages=passages, last=last):
            return _search(batches, passages.value, slack, last)

        found = found.mapInArrow(search, DOCUMENTS_SQL if last else f"{INDEX_SQL}, hits binary, items {NAMES}, near_items {NAMES}")
    return found
