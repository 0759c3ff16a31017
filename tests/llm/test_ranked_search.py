import math
import random
import re
from collections import Counter

import pytest

from failscope.llm import ranked_search
from failscope.llm.ranked_search import index_words, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(text):
    return Counter(found.translate(LOWER) for found in WORD.findall(text or ""))


def best_by_brute_force(docs, searches, k):
    counted = [(doc_id, own) for doc_id, text in docs if (own := count_words(text))]
    total, length = len(counted), sum(own.total() for _, own in counted)
    spread = Counter(word for _, own in counted for word in own)
    out = []
    for search, text in searches:
        scores = []
        for place, (doc_id, own) in enumerate(counted):
            damping = 75 + 25 * own.total() * total // length
            score = sum(
                n
                * math.floor(1000 * math.log((2 * total + 2) / (2 * spread[word] + 1)))
                * (1_000_000_000 * own[word] // (1000 * own[word] + 12 * damping))
                for word, n in count_words(text).items()
                if word in own
            )
            scores.append((-score, doc_id, place))
        best = [entry for entry in sorted(scores) if entry[0] < 0][:k]
        out += [(search, rank, doc_id, -score) for rank, (score, doc_id, _) in enumerate(best, 1)]
    return sorted(out)


def ranked(spark, docs, searches, k, tmp_dir):
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    index_words(rows).write.parquet(f"{tmp_dir}/index")
    items = spark.createDataFrame(searches, "item_id long, text string")
    return sorted(map(tuple, rank_documents(spark.read.parquet(f"{tmp_dir}/index"), items, k).collect()))


def test_odd_texts(spark, texts, tmp_dir):
    docs = list(texts.items())
    searches = [(i, text) for i, text in docs if len(text or "") < 2000] + [(900, "the the THE river"), (901, "unheard of")]
    assert ranked(spark, docs, searches, 5, tmp_dir) == best_by_brute_force(docs, searches, 5)


@pytest.mark.parametrize("seed", [1, 2])
def test_frequent_and_rare_words(spark, tmp_dir, monkeypatch, seed):
    """Made-up words of very different frequency, so that lists of all lengths meet."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(2000)]
    odds = [1 / (i + 1) for i in range(2000)]
    docs = [(i, " ".join(rng.choices(vocabulary, odds, k=rng.randint(1, 60)))) for i in range(6000)]
    docs += [(i, docs[7][1]) for i in range(6000, 6050)]  # ties beyond the last rank
    searches = [(i, " ".join(rng.choices(vocabulary, odds, k=rng.randint(1, 25)))) for i in range(40)]
    searches.append((40, docs[7][1]))
    monkeypatch.setattr(ranked_search, "SEARCHES_TOGETHER", 15)
    assert ranked(spark, docs, searches, 20, tmp_dir) == best_by_brute_force(docs, searches, 20)


def test_skipping_in_small_segments_and_runs():
    """The same lists give the same best documents however they are split into runs."""
    rng = random.Random(5)
    lists = {}
    for word, share in (("a", 0.9), ("b", 0.5), ("c", 0.2), ("d", 0.01), ("e", 0.005)):
        places = [p for p in range(5000) if rng.random() < share]
        additions = [rng.randint(1, 10 if share > 0.1 else 1000) for _ in places]
        lists[word] = (ranked_search.np.array(places), ranked_search.np.array(additions), max(additions))
    scores = Counter()
    for places, additions, _ in lists.values():
        scores.update(dict(zip(places.tolist(), additions.tolist())))
    least = sorted(scores.values())[-10]
    expected = {place: score for place, score in scores.items() if score >= least}
    places, found = ranked_search._Segment(lists, 5000).best([(word, 1) for word in lists], 10)
    assert dict(zip(places.tolist(), found.tolist())) == expected


def test_repeated_rows_and_missing_ids(spark, tmp_dir):
    docs = [(None, "river stone"), (None, "river stone"), (3, "river stone"), (3, "river stone"), (4, "lamp"), (5, None)]
    searches = [(1, "river"), (1, "river"), (None, "lamp"), (2, None), (3, "")]
    found = ranked(spark, docs, [s for s in searches if s[0]], 20, tmp_dir)
    assert [(search, rank, doc_id) for search, rank, doc_id, _ in found] == [(1, 1, None), (1, 2, None), (1, 3, 3), (1, 4, 3)]
    items = spark.createDataFrame(searches, "item_id long, text string")
    [row] = rank_documents(spark.read.parquet(f"{tmp_dir}/index"), items.filter("item_id is null")).collect()
    assert (row["search"], row["id"]) == (None, 4)


def test_empty_tables(spark, tmp_dir):
    assert ranked(spark, [], [(1, "river")], 20, f"{tmp_dir}/a") == []
    assert ranked(spark, [(1, "river")], [], 20, f"{tmp_dir}/b") == []
