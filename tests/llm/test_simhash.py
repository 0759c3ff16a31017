import random

import xxhash
from pyspark.sql import functions as F

from failscope.llm import queries, simhash
from failscope.llm.simhash import near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, distance):
    """Smallest id that chains of close fingerprints reach, by comparing all pairs."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    component[a], changed = component[b], True
    return component


def test_documents_agree_with_all_pairs(spark, corpus, texts, by_id):
    found = by_id(queries.fingerprint_groups(spark, corpus))
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: row["fingerprint"] for i, row in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: row["component_id"] for i, row in found.items()} == plain_components(prints, 4)


def test_links_join_chains_and_tight_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)  # large buckets are compared tile by tile
    rng = random.Random(9)
    prints = {}
    for centre in (rng.getrandbits(64) for _ in range(12)):
        for _ in range(rng.choice([1, 5, 40])):
            centre ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            if centre not in prints.values():
                prints[len(prints)] = centre
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    links = near_links(spark.createDataFrame(signed, "fingerprint long, id long"), 4).distinct().collect()
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            assert a != b
            component[a] = component[b] = min(component[a], component[b])
    assert component == plain_components(prints, 4)


def test_null_and_repeated_ids(spark, empty_corpus):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (7, None)], "doc_id long, text string")
    found = simhash.near_duplicates(docs).orderBy(F.col("id").asc_nulls_first()).collect()
    assert [(r["id"], r["component"]) for r in found] == [(None, None), (4, 4), (4, 4), (7, 7)]
    assert queries.fingerprint_groups(spark, empty_corpus).count() == 0
