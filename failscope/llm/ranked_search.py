"""Ranked search for words over a corpus of any size.

`index_words` turns documents into an inverted index: a table of segments, each with one row for
every word that it holds. `rank_documents` joins the words of many searches to it and ranks each
segment on its own: the words that few documents hold are summed up first, and the sums then act
as one more list among the lists of frequent words, which are read in document order, skipping
documents that can't reach the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_WORDS = 4_000_000
SEARCHES_TOGETHER = 1_000
SHORT_LIST = 1 / 32  # of a segment's documents: shorter lists are summed up first
RUN_DOCUMENTS = 1_024  # documents that are looked at together
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX = pa.schema(
    [
        ("segment", pa.int64()),
        ("word", pa.string()),
        ("n_documents", pa.int64()),
        ("places", pa.list_(pa.int32())),
        ("counts", pa.list_(pa.int32())),
        ("ids", pa.list_(pa.int64())),
    ]
)
INDEX_SQL = "segment long, word string, n_documents long, places array<int>, counts array<int>, ids array<long>"


def words(text: str | None) -> list[bytes]:
    """The words of a text, with A to Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


def _segment(number: int, ids: list, lengths: list[int], known: dict[bytes, int], found: list[np.ndarray]) -> pa.Table:
    """One segment: a row without word for its documents, then one for each word.

    `found` holds the numbers of each document's words by `known`.
    """
    places = np.repeat(np.arange(len(ids), dtype=np.int64), lengths)
    keys, counts = np.unique(np.concatenate(found) * len(ids) + places, return_counts=True)
    word, place = keys // len(ids), (keys % len(ids)).astype(np.int32)
    starts = np.searchsorted(word, np.arange(len(known) + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(starts, pa.array(v)) for v in (place, counts.astype(np.int32))]
    table = pa.table(
        [
            pa.array(np.full(len(known), number)),
            pa.array(list(known), pa.binary()).cast(pa.string()),
            pa.array(np.diff(starts).astype(np.int64)),
            *lists,
            pa.nulls(len(known), pa.list_(pa.int64())),
        ],
        schema=INDEX,
    )
    documents = [[number], [None], [len(ids)], [None], [lengths], [ids]]
    return pa.concat_tables([pa.table([pa.array(c, f.type) for c, f in zip(documents, INDEX)], schema=INDEX), table])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of one task's documents, which come as id and text."""
    number = TaskContext.get().partitionId() << 32
    ids, lengths, known, found, size = [], [], {}, [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own := words(text):
                ids.append(doc_id)
                lengths.append(len(own))
                found.append(np.array([known.setdefault(word, len(known)) for word in own], np.int64))
                size += len(own)
            if size >= SEGMENT_WORDS:
                yield from _segment(number, ids, lengths, known, found).to_batches(50_000)
                number += 1
                ids, lengths, known, found, size = [], [], {}, [], 0
    if ids:
        yield from _segment(number, ids, lengths, known, found).to_batches(50_000)


def index_words(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """An inverted index of documents with integer ids; store it before searching.

    Each row lists the documents of a segment that hold a word, by their places in the segment,
    and how often they hold it. The row without word lists the segment's documents with their
    numbers of words. Null texts and texts without words are not part of the index. Each row
    is a document of its own, also where ids repeat or are null.
    """
    return docs.select(F.col(id).cast("long"), F.col(text).cast("string")).mapInArrow(_index, INDEX_SQL)


class _Segment:
    """The lists of one segment, with what each adds to a document's score."""

    def __init__(self, lists: dict[str, tuple], size: int):
        self.size = size
        self.lists = lists  # word: (places, additions, greatest addition)

    def best(self, wanted: list[tuple[str, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best documents, and of all that equal the last, for words with their numbers."""
        short = [(word, n) for word, n in wanted if len(self.lists[word][0]) <= self.size * SHORT_LIST]
        long = [(self.lists[word], n) for word, n in wanted if len(self.lists[word][0]) > self.size * SHORT_LIST]
        lists = [(places, additions * n, most * n) for (places, additions, most), n in long]
        if short:
            lists.append(self._sum_up(short))
        # The least that a document needs grows as documents are found. Lists whose greatest additions
        # together stay below it can't bring a document in on their own: they are only looked up.
        lists.sort(key=lambda entry: entry[2])
        reach = np.cumsum([most for *_, most in lists])
        places, scores, least, leading = np.empty(0, np.int32), np.empty(0, np.int64), 1, 0
        at = 0
        while at < self.size:
            while leading < len(lists) and reach[leading] < least:
                leading += 1
            if leading == len(lists):
                break
            heads = [np.searchsorted(entry[0], at) for entry in lists[leading:]]
            # The next run ends where a leading list has given its share of documents.
            ends = [entry[0][h + RUN_DOCUMENTS] for entry, h in zip(lists[leading:], heads) if h + RUN_DOCUMENTS < len(entry[0])]
            end = min(ends, default=self.size)
            total = np.zeros(end - at, np.int64)
            for (own, additions, _), head in zip(lists[leading:], heads):
                tail = np.searchsorted(own, end)
                total[own[head:tail] - at] += additions[head:tail]
            run = np.flatnonzero(total)
            score = total[run]
            for number in range(leading - 1, -1, -1):
                able = score + reach[number] >= least
                run, score = run[able], score[able]
                own, additions, _ = lists[number]
                spot = np.searchsorted(own, run + at)
                hit = np.flatnonzero(own[np.minimum(spot, len(own) - 1)] == run + at)
                score[hit] += additions[spot[hit]]
            able = score >= least
            places = np.concatenate((places, (run[able] + at).astype(np.int32)))
            scores = np.concatenate((scores, score[able]))
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
                places, scores = places[scores >= least], scores[scores >= least]
            at = end
        return places, scores

    def _sum_up(self, short: list[tuple[str, int]]) -> tuple:
        """The lists of rare words as one list of documents with their sums."""
        places = np.concatenate([self.lists[word][0] for word, _ in short])
        additions = np.concatenate([self.lists[word][1] * n for word, n in short])
        own, at = np.unique(places, return_inverse=True)
        sums = np.zeros(len(own), np.int64)
        np.add.at(sums, at, additions)
        return own, sums, int(sums.max())


def _ranker(k: int, n_documents: int, n_words: int):
    """Ranks one segment for one block of searches."""

    def run(rows: pa.Table) -> pa.Table:
        found: dict[str, list] = {"search": [], "id": [], "place": [], "score": []}
        columns = {name: rows[name].combine_chunks() for name in rows.column_names}
        names = columns["word"].to_pylist()
        head = names.index(None)

        def values(name: str, row: int) -> np.ndarray:
            return columns[name][row].values.to_numpy(zero_copy_only=False)

        ids, lengths = columns["ids"][head].values, values("counts", head).astype(np.int64)
        # The longer a document beside the average, the less each occurrence counts.
        damping = 12 * (75 + 25 * lengths * n_documents // n_words)
        weights, lists, searches = columns["weight"].to_pylist(), {}, {}
        for row, word in enumerate(names):
            if word is None:
                continue
            places, counts = values("places", row), values("counts", row).astype(np.int64)
            additions = weights[row] * (1_000_000_000 * counts // (1000 * counts + damping[places]))
            lists[word] = (places, additions, int(additions.max()))
            for search in columns["searches"][row].as_py():
                searches.setdefault(search["search"], []).append((word, search["n"]))
        segment = _Segment(lists, len(lengths))
        for search, wanted in searches.items():
            places, scores = segment.best(sorted(wanted), k)
            found["search"] += [search] * len(places)
            found["id"] += ids.take(pa.array(places)).to_pylist()
            found["place"] += places.tolist()
            found["score"] += scores.tolist()
        found["segment"] = columns["segment"].to_pylist()[:1] * len(found["id"])
        return pa.table(found, schema=pa.schema([(name, pa.int64()) for name in found]))

    return run


def search_words(searches: DataFrame, id: str, text: str) -> DataFrame:
    """The words of all searches with their numbers: (search, word, n). Equal rows count once."""
    rows = searches.select(F.col(id).cast("long").alias("search"), F.col(text).cast("string").alias("text")).distinct()
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return rows.select("search", F.explode(found).alias("word")).groupBy("search", "word").agg(F.count("*").alias("n"))


def rank_documents(index: DataFrame, searches: DataFrame, k: int = 20, id: str = "item_id", text: str = "text") -> DataFrame:
    """The k best documents of a stored index for every search: (search, rank, id, score).

    A word weighs more the fewer documents hold it, and each occurrence adds less than the one
    before, the more so in long documents. Scores are whole numbers. Documents with equal scores
    rank by id, those without id first. A search finds fewer documents if fewer score above 0.

    Searches have integer ids. Rows that share an id are one search with the words of all of
    them, though exact copies of a row count once; rows without id are one search, too.
    """
    documents, lists = index.filter("word is null"), index.filter("word is not null")
    total = documents.agg(
        F.coalesce(F.sum("n_documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda n, own: n + own)), F.lit(0)).alias("words"),
    ).first()
    wanted = search_words(searches, id, text)
    # Searches are answered in blocks, so that a task never holds more than one block.
    blocks = math.ceil(wanted.select("search").distinct().count() / SEARCHES_TOGETHER)
    block = F.pmod(F.xxhash64("search"), F.lit(max(blocks, 1))).cast("int").alias("block")
    grouped = wanted.groupBy(block, "word").agg(F.collect_list(F.struct("search", "n")).alias("searches"))
    spread = (
        lists.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.sum("n_documents").alias("df"))
    )
    weight = F.floor(1000 * F.log((F.lit(2.0) * total["documents"] + 2) / (2 * F.col("df") + 1)))
    grouped = grouped.join(spread.select("word", weight.alias("weight")), "word")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block")
    columns = ["segment", "block", "word", "weight", "searches", "places", "counts", "ids"]
    parts = lists.join(grouped, "word").select(columns).unionByName(
        documents.select("*", every_block).withColumns({"weight": F.lit(None), "searches": F.lit(None)}).select(columns)
    )
    ranked = parts.groupBy("segment", "block").applyInArrow(
        _ranker(k, total["documents"], total["words"]), "search long, id long, place long, score long, segment long"
    )
    best_first = Window.partitionBy("search").orderBy(F.desc("score"), "id", "segment", "place")
    return ranked.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(
        "search", "rank", "id", "score"
    )
