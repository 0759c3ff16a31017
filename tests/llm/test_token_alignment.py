import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from failscope.llm import queries, token_alignment
from failscope.llm.byte_bpe import byte_characters
from failscope.llm.token_alignment import TokenAligner, shared_ends

BYTES = {character: byte for byte, character in enumerate(byte_characters())}


def tokens_of(text, first, second):
    """Ids with their bytes by both tokenizers, or nothing where they change the text."""
    ids = first.encode(" " + text, add_special_tokens=False).ids
    a = [(i, bytes(BYTES[c] for c in first.id_to_token(i))) for i in ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    raw = (" " + text).encode()
    return (a, b) if text and all(b"".join(t for _, t in side) == raw for side in (a, b)) else ([], [])


def align_by_brute_force(texts):
    first = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    links, out = {}, {}
    for doc_id, text in texts.items():
        sides = tokens_of(text or "", first, second)
        ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in sides]
        links[doc_id] = [
            (sides[0][i][0], sides[1][ends[1].index(end)][0]) for i, end in enumerate(ends[0]) if end in set(ends[1])
        ]
        shared, groups = sorted(set(ends[0]) & set(ends[1])), []
        for low, high in zip([0, *shared], shared):
            parts = [",".join(str(i) for (i, _), e in zip(s, es) if low < e <= high) for s, es in zip(sides, ends)]
            groups.append("|".join(parts))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out[doc_id] = [len(sides[0]), len(sides[1]), len(groups), len(links[doc_id]), digest]
    counts = Counter(itertools.chain.from_iterable(links.values()))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for doc_id, own in links.items():
        out[doc_id] += [sum(counts[pair] == most[pair[1]] for pair in own), sum(counts[pair] for pair in own)]
    return out


ODD = ["<|endoftext|> x", "a  b   c", "▁x", " lead", "trail ", "<s>", "x<0x41>", "ＡＢ", " "]


def test_documents_agree_with_brute_force(spark, texts, tmp_dir, monkeypatch, by_id):
    texts = {i: (t or "")[:6000] if t is not None else None for i, t in texts.items()} | dict(enumerate(ODD, 500))
    rows = [(i, t, "links", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, chunk int")
    docs.repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", 500)
    found = by_id(queries.aligned_tokens(spark, tmp_dir))
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert {i: [row[c] for c in columns] for i, row in found.items()} == align_by_brute_force(texts)


def test_groups_hold_the_ids_of_both_sides(spark):
    aligner = TokenAligner.from_files(*map(queries.tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    rows = spark.createDataFrame([("naïve lamps",), (None,), ("",)], "text string")
    first, *empty = [row["groups"] for row in rows.select(aligner.groups("text").alias("groups")).collect()]
    codec = aligner.first.codec()
    assert b"".join(codec.bytes_of[i] for group in first for i in group["first"]) == " naïve lamps".encode()
    assert all(group["first"] and group["second"] for group in first)
    assert empty == [[], []]


def test_shared_ends_of_random_lists():
    def found(*sides):
        return tuple(places.tolist() for places in shared_ends(*(np.array(side, int) for side in sides)))

    rng = random.Random(1)
    for share in (0.1, 0.5, 0.9, 0.999):
        cuts = [sorted({n for n in range(1, 3000) if rng.random() < share} | {3000}) for _ in range(2)]
        common = sorted(set(cuts[0]) & set(cuts[1]))
        assert found(*cuts) == tuple([side.index(n) for n in common] for side in cuts)
        assert found(cuts[0], cuts[0]) == (list(range(len(cuts[0]))),) * 2
    assert found([], []) == ([], [])
    assert found([3, 5], [5]) == ([1], [0]) and found([5], [1, 2, 5]) == ([0], [2])


def test_repeated_and_missing_ids_and_empty_table(spark, empty_corpus, tmp_dir):
    docs = spark.createDataFrame([(1, "lamp"), (1, "lamp"), (None, "lamp")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    rows = queries.aligned_tokens(spark, tmp_dir).collect()
    assert sorted(str(row["doc_id"]) for row in rows) == ["1", "1", "None"]
    assert {row["count_sum"] for row in rows} == {3 * rows[0]["n_links"]}
    assert queries.aligned_tokens(spark, empty_corpus).count() == 0
