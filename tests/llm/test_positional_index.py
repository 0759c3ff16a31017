import hashlib
import random
import re

import pyarrow as pa

from failscope.llm import positional_index, queries
from failscope.llm.positional_index import index_documents, search_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items, window=10):
    """Hit words and items of a document, by comparing every place."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        terms = words(item)
        size = min(window, len(terms))
        for at in range(len(terms) - size + 1 if terms else 0):
            for place in range(len(own) - size + 1):
                if own[place : place + size] == terms[at : at + size]:
                    hit.update(range(place, place + size))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def make(rng, texts):
    prose = [words(t) for t in texts.values() if t and len(t) > 50]
    items = [(None, "river-stone LAMP"), (3, None), (4, "?!"), (5, "one two, three"), (6, "not in any document at all")]
    for name in range(10, 40):
        own = rng.choice(prose)
        at = rng.randrange(len(own))
        items.append((name, "  ".join(own[at : at + rng.randint(1, 25)]).upper()))
    return [*items, items[-1]]


def test_documents_agree_with_comparing_every_place(spark, texts, corpus, by_id, monkeypatch):
    rng = random.Random(8)
    short = {i: t for i, t in texts.items() if len(t or "") < 5000}
    items = make(rng, short)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    benchmark.write.mode("overwrite").parquet(f"{corpus}/benchmark.parquet")
    found = by_id(queries.benchmark_overlap(spark, corpus))
    assert found.keys() == texts.keys()
    for i, text in short.items():
        n_words, n_hit, names = overlap(text, items)
        row = found[i]
        names = [n for n in names if n != "None"]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (n_words, n_hit, len(names))
        assert row["items_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert row["contaminated"] == (n_hit > 0)
    # Many small blocks of items and small segments give the same answer.
    monkeypatch.setattr(positional_index, "ITEM_BLOCK_BYTES", 900)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    again = {r["id"]: r for r in search_index(index_documents(docs), benchmark).collect()}
    assert {i: len(r["items"]) for i, r in again.items()} == {i: r["n_items"] for i, r in found.items()}
    hits = {i: sum(s["end"] - s["start"] for s in r["spans"]) for i, r in again.items()}
    assert hits == {i: r["n_hit"] for i, r in found.items()}


def test_proximity_and_empty_tables(spark, empty_corpus):
    docs = [(1, "a b c d e"), (2, "a b x c d e"), (3, "a x x x b c d e"), (4, "e d c b a"), (4, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([("q", "a b c d e")], "item_id string, text string")
    found = search_index(index_documents(docs), items, slack=1).orderBy("id", "n_words").collect()
    assert [(r["items"], r["near_items"]) for r in found] == [(["q"], []), ([], ["q"]), ([], []), ([], []), ([], [])]
    assert search_index(index_documents(docs.limit(0)), items).count() == 0
    assert {len(r["items"]) for r in search_index(index_documents(docs), items.limit(0)).collect()} == {0}


def test_segments_of_a_batch_are_read_one_at_a_time():
    rows = [{"doc_ids": [i], "terms": [b"word"] * 3} for i in range(4)]
    batch = pa.RecordBatch.from_pylist(rows)
    read = []

    class Watched:
        num_rows = batch.num_rows

        def slice(self, row, length):
            read.append((row, length))
            return batch.slice(row, length)

    segments = positional_index._segments([Watched()])
    assert next(segments) == rows[0] and read == [(0, 1)]
    assert list(segments) == rows[1:]
