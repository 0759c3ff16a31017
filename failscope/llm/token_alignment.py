"""Alignment of two tokenizers' tokens over a corpus.

Both tokenizers cut the same bytes, a text after one space. Where tokens of both end together, a
group ends; the tokens that end there are linked. How often two ids are linked in the whole corpus
tells which tokens of one vocabulary stand for which of the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.llm.byte_bpe import ByteBpe

GROUP_CHARACTERS = 1_000_000
CHUNK_LINKS = 4_000_000
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays that hold the same numbers; both arrays have the same last number.

    Stretches in which the arrays agree place by place are jumped, in probes that double while they
    hold. Between stretches the arrays are advanced one by one.
    """
    begins: list[int] = []
    shifts: list[int] = []
    lengths: list[int] = []
    one, other = first.tolist(), second.tolist()
    i, shift, size, room = 0, 0, len(first), len(second)
    while i < size:
        begin, probe = i, 32
        while i < size:
            end = min(i + probe, size, room - shift)
            differs = first[i:end] != second[i + shift : end + shift]
            at = int(differs.argmax())
            if differs[at]:
                i += at
                break
            i, probe = end, 2 * probe
        begins.append(begin)
        shifts.append(shift)
        lengths.append(i - begin)
        if i < size:
            j = i + shift
            a, b = one[i], other[j]
            while a != b:
                if a < b:
                    i += 1
                    a = one[i]
                else:
                    j += 1
                    b = other[j]
            shift = j - i
    count = np.array(lengths, np.int64)
    before = np.cumsum(count) - count
    places = np.arange(count.sum()) + np.repeat(np.array(begins, np.int64) - before, count)
    return places, places + np.repeat(np.array(shifts, np.int64), count)


@dataclass
class _Alignment:
    """Token ids of one text, and the places of the last token of each group."""

    first: np.ndarray
    second: np.ndarray
    first_last: np.ndarray
    second_last: np.ndarray


NOTHING = _Alignment(*(np.empty(0, np.int64) for _ in range(4)))


class _Aligner:
    """Both tokenizers in one Python worker."""

    def __init__(self, first: ByteBpe, model: bytes):
        self.codec = first.codec()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.bytes_of = [
            bytes([int(found[1], 16)]) if (found := BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode()
            for name in names
        ]
        self.sizes = np.array([len(piece) for piece in self.bytes_of])
        size = max(len(self.codec.sizes), len(names))
        self.spelled = np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], bytes)

    def align(self, texts: list[str | None]) -> Iterator[_Alignment]:
        """The alignment of each text, with groups of texts encoded together."""
        begin, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size > GROUP_CHARACTERS or end == len(texts):
                group = [t or "" for t in texts[begin:end]]
                tokens = self.codec.encode([f" {t}" for t in group])
                for own, packed, ids in zip(group, tokens, self.pieces.encode(group, num_threads=1)):
                    yield self._align(own, packed, ids)
                begin, size = end, 0

    def _align(self, text: str, packed: bytes, ids: list[int]) -> _Alignment:
        raw = b" " + text.encode()
        if not text or b"".join(map(self.bytes_of.__getitem__, ids)) != raw:
            return NOTHING
        first, second = np.frombuffer(packed, "<u4").astype(np.int64), np.array(ids, np.int64)
        ends = np.cumsum(self.codec.sizes[first]), np.cumsum(self.sizes[second])
        # A byte-level tokenizer changes a text only by leaving out bytes that its vocabulary lacks.
        if not len(first) or ends[0][-1] != len(raw):
            return NOTHING
        return _Alignment(first, second, *shared_ends(*ends))

    def spell(self, found: _Alignment) -> bytes:
        """Groups as text: ids joined by commas, the two sides by a bar, groups by semicolons."""
        if not len(found.first):
            return b""
        marks = len(self.spelled) // 3
        first, second = found.first.copy(), found.second.copy()
        first[found.first_last] += marks
        second[found.second_last] += 2 * marks
        # Each token stands after the tokens of its own side and those of the other side before it.
        sizes = [np.diff(last, prepend=-1) for last in (found.first_last, found.second_last)]
        out = np.empty(len(first) + len(second), np.int64)
        out[np.arange(len(first)) + np.repeat(found.second_last + 1 - sizes[1], sizes[0])] = first
        out[np.arange(len(second)) + np.repeat(found.first_last + 1, sizes[1])] = second
        return self.spelled[out].tobytes().translate(None, b"\0")[:-1]  # shorter numbers are filled up with zero bytes


@lru_cache(maxsize=1)
def _aligner(first: ByteBpe, model: bytes) -> _Aligner:
    return _Aligner(first, model)


CHUNKS = pa.schema(
    [
        ("chunk", pa.int64()),
        ("id", pa.int64()),
        ("n_first", pa.int64()),
        ("n_second", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups_sha256", pa.string()),
        ("links", pa.binary()),
        ("pairs", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
    ]
)
CHUNKS_SQL = (
    "chunk long, id long, n_first long, n_second long, n_groups long, groups_sha256 string, links binary, "
    "pairs array<long>, counts array<long>"
)


@dataclass(frozen=True)
class TokenAligner:
    """A byte-level BPE tokenizer beside a sentencepiece model that puts a space before a text.

    Both travel with the functions, so executors need no tokenizer files. Special tokens' names in
    a text are ordinary text. A text has no tokens if it is null or empty, or if a tokenizer
    changes it, so that its tokens' bytes aren't those of the text.
    """

    first: ByteBpe
    model: bytes = field(repr=False)

    @staticmethod
    def from_files(first: str, second: str) -> TokenAligner:
        """From a tokenizers JSON file and a sentencepiece model."""
        with open(second, "rb") as file:
            return TokenAligner(ByteBpe.from_json(first), file.read())

    def groups(self, text: Column | str) -> Column:
        """The groups of a text column, each with the ids of both tokenizers."""
        first, model = self.first, self.model

        def listed(found: _Alignment) -> list[dict]:
            cuts = [np.concatenate(([0], last + 1)).tolist() for last in (found.first_last, found.second_last)]
            return [
                {"first": found.first[a:b].tolist(), "second": found.second[c:d].tolist()}
                for a, b, c, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])
            ]

        ids = pa.list_(pa.int32())
        kind = pa.list_(pa.struct([("first", ids), ("second", ids)]))

        def run(texts: pa.Array) -> pa.Array:
            return pa.array([listed(found) for found in _aligner(first, model).align(texts.to_pylist())], kind)

        return F.arrow_udf(run, "array<struct<first:array<int>,second:array<int>>>")(text)

    def _align_chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One task's documents, in chunks that each list their different pairs of ids once."""
        aligner = _aligner(self.first, self.model)
        chunk, rows, links, size = TaskContext.get().partitionId() << 32, [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            places, pairs = pd.factorize(np.concatenate(links))
            counts = np.bincount(places, minlength=len(pairs))
            cuts = np.cumsum([len(own) for own in links])[:-1]
            for at, own in enumerate(np.split(places.astype("<u4"), cuts)):
                rows[at] += (own.tobytes(), None, None)
            rows.append((chunk, None, None, None, None, None, None, pairs, counts))
            for at in range(0, len(rows), 1000):
                columns = zip(*rows[at : at + 1000])
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, CHUNKS)], schema=CHUNKS)

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), aligner.align(batch.column(1).to_pylist())):
                own = found.first[found.first_last] << 32 | found.second[found.second_last]
                groups = aligner.spell(found)
                digest = hashlib.sha256(groups).hexdigest() if groups else ""
                rows.append((chunk, doc_id, len(found.first), len(found.second), len(own), digest))
                links.append(own)
                size += len(own)
                if size >= CHUNK_LINKS:
                    yield from packed()
                    chunk, rows, links, size = chunk + 1, [], [], 0
        if rows:
            yield from packed()

    def write_links(self, docs: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> None:
        """Align whole texts and store their links in `path` for `score_links`."""
        chosen = docs.select(F.col(id).cast("long"), F.col(text).cast("string"))
        chosen.mapInArrow(self._align_chunks, CHUNKS_SQL).write.option("compression", "zstd").parquet(path)


def pair_counts(chunks: DataFrame) -> DataFrame:
    """How often each two ids are linked in the corpus: (first, second, n, best).

    `best` marks the pairs that are the most frequent of their second id, equals included.
    """
    pairs = chunks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("found"))
    totals = pairs.groupBy(F.col("found.pairs").alias("pair")).agg(F.sum("found.counts").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # An id has no more partners than the first vocabulary has ids.
    most = F.max("n").over(Window.partitionBy("second"))
    named = totals.select(F.shiftright("pair", 32).alias("first"), second.alias("second"), "pair", "n")
    return named.withColumn("best", F.col("n") == most)


def _score(rows: pa.Table) -> pa.Table:
    """Documents of one chunk with what the corpus says of their links."""
    values = rows.filter(pc.is_valid(rows["place"]))
    order = np.argsort(values["place"].to_numpy())
    counts = values["n"].to_numpy()[order]
    best = values["best"].to_numpy().astype(np.int64)[order]
    documents = rows.filter(pc.is_null(rows["place"]))
    links = [np.frombuffer(own, "<u4") for own in documents["links"].to_pylist()]
    sums = [[int(value[own].sum()) for own in links] for value in (best, counts)]
    kept = documents.select(["id", "n_first", "n_second", "n_groups", "groups_sha256"])
    for name, column in zip(("n_best", "count_sum"), sums):
        kept = kept.append_column(name, pa.array(column, pa.int64()))
    return kept


def score_links(spark: SparkSession, path: str) -> DataFrame:
    """How well each stored document's links agree with the corpus.

    Returns (id, n_first, n_second, n_groups, groups_sha256, n_best, count_sum), one row for each
    document: its tokens by both tokenizers, its groups, each of which has one link, a checksum of
    the groups (empty without tokens), its links whose pair is the most frequent of its second id,
    and the sum of its links' counts in the corpus.
    """
    chunks = spark.read.schema(CHUNKS_SQL).parquet(path)
    listed = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair"))
    values = listed.join(pair_counts(chunks).select("pair", "n", "best"), "pair").select("chunk", "place", "n", "best")
    documents = chunks.filter("pairs is null").drop("pairs", "counts")
    parts = documents.unionByName(values, allowMissingColumns=True)
    return parts.groupBy("chunk").applyInArrow(
        _score,
        "id long, n_first long, n_second long, n_groups long, groups_sha256 string, n_best long, count_sum long",
    )
