import hashlib
import random

import numpy as np

import pytest
from pyspark.sql import functions as F

from failscope.llm import anchors, queries, suffix_sort
from failscope.llm.anchors import anchor_runs, mark_documents, mix
from failscope.llm.suffix_sort import ANCHOR_BYTES, anchored_pieces, byte_codes, common_prefixes, suffix_array


def removed_places(sequences, window):
    """For each sequence (in order), the places covered by windows that start earlier."""
    seen, out = set(), []
    for sequence in sequences:
        gone = set()
        for at in range(len(sequence) - window + 1):
            key = tuple(sequence[at : at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        out.append(gone)
    return out


def made_up_texts():
    """Texts that share passages, with copies, edits inside copies and long runs of one word."""
    rng = random.Random(21)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(15, 60))) for _ in range(12)]
    texts = [None, "", "a", " ".join("x" * 70), " ".join("x" * 45), "é日 " * 30]
    for _ in range(60):
        parts = rng.choices(passages, k=rng.randint(1, 4))
        words = (" ".join(parts) + rng.choice(["", "\n tail"])).split(" ")
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.choice("abcXYZ")
        texts.append(" ".join(words))
    return texts


def write(spark, folder, texts, numbers=None):
    rows = [(i, t, 1, "z") for i, t in zip(numbers or range(3, 3 + len(texts)), texts)]
    schema = "doc_id long, text string, anchor int, first string"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{folder}/documents.parquet")
    return [row[:2] for row in rows]


def test_words_agree_with_comparing_all_windows(spark, tmp_path, by_id):
    rows = write(spark, tmp_path, made_up_texts())
    found = by_id(queries.unrepeated_words(spark, str(tmp_path)))
    words = [(text or "").split() for _, text in rows]
    for (doc_id, _), own, gone in zip(rows, words, removed_places(words, 20)):
        row = found[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone)), doc_id
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert row["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_equal_windows_pick_equal_anchors(monkeypatch):
    monkeypatch.setattr(anchors, "BLOCK", 50)  # long sequences are looked at in blocks
    codes = mix(np.random.default_rng(5).integers(0, 3, 400).astype(np.uint64))
    codes = np.concatenate((codes, codes[37:337]))
    picked = {}
    for runs in anchor_runs(codes, 20, 6):
        for anchor, windows in zip(runs.anchor, np.split(runs.windows, np.cumsum(runs.count)[:-1])):
            for window in windows.tolist():
                assert picked.setdefault(window, anchor) == anchor
    assert len(picked) <= 400


def test_empty_table(spark, empty_corpus):
    assert queries.unrepeated_words(spark, empty_corpus).count() == 0
    assert queries.unrepeated_bytes(spark, empty_corpus).count() == 0


def test_suffix_array_agrees_with_sorting():
    rng = np.random.default_rng(2)
    for size, kinds in ((1, 1), (2, 1), (30, 1), (200, 2), (500, 3), (400, 60)):
        symbols = rng.integers(1, kinds + 1, size).astype(np.uint16)
        symbols = np.concatenate((symbols, symbols[: size // 2]))
        order = suffix_array(symbols, len(symbols))
        assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        shallow = suffix_array(symbols, 8)
        prefixes = [tuple(symbols[i : i + 8].tolist()) for i in shallow]
        assert prefixes == sorted(prefixes)
        shared = common_prefixes(symbols, shallow, 8)
        assert shared.tolist() == [False, *(a == b and len(a) == 8 for a, b in zip(prefixes, prefixes[1:]))]


@pytest.mark.parametrize("group_bytes", [suffix_sort.GROUP_BYTES, 1000, 0])
def test_bytes_agree_with_comparing_all_strings(spark, tmp_path, by_id, monkeypatch, group_bytes):
    monkeypatch.setattr(suffix_sort, "GROUP_BYTES", group_bytes)
    rows = write(spark, tmp_path, made_up_texts())
    found = by_id(queries.unrepeated_bytes(spark, str(tmp_path)))
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), own, gone in zip(rows, texts, removed_places(texts, 100)):
        row = found[doc_id]
        spans = sum(i - 1 not in gone for i in gone)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(own), len(gone), spans), doc_id
        kept = bytes(b for i, b in enumerate(own) if i not in gone)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_different_texts_may_share_an_id(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(40))
    longer = " ".join(f"w{i}" for i in range(60)) + " " + passage
    write(spark, tmp_path, [passage, longer, longer, "short", passage], [1, 2, 2, 2, None])
    words = queries.unrepeated_words(spark, str(tmp_path)).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, words), key=str) == [(1, 40, 0), (2, 1, 0), (2, 100, 40), (2, 100, 40), (None, 40, 0)]
    removed = queries.unrepeated_bytes(spark, str(tmp_path)).select("doc_id", "n_bytes", "n_removed").collect()
    size, all_of = len(passage), len(longer)
    expected = [(1, size, 0), (2, 5, 0), (2, all_of, size), (2, all_of, size), (None, size, 0)]
    assert sorted(map(tuple, removed), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("size", [40, 97, 150])
def test_a_phrase_with_many_surroundings_makes_no_large_group(spark, monkeypatch, size):
    monkeypatch.setattr(suffix_sort, "GROUP_BYTES", 3000)
    rng = random.Random(8)

    def letters(count):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=count))

    phrase = letters(size)
    rows = [(i, 0, letters(120) + phrase + letters(120)) for i in range(300)]
    docs = spark.createDataFrame(rows, "id long, version long, text string")
    marked = mark_documents(docs, byte_codes, 100, ANCHOR_BYTES, "string_marks")
    groups = anchored_pieces(docs, marked, 100).select("anchor", "piece").distinct().groupBy("anchor")
    assert groups.agg(F.sum(F.length("piece")).alias("bytes")).agg(F.max("bytes")).first()[0] <= 3000
