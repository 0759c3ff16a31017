import random
import re

import pytest
from pyspark.sql import functions as F

from failscope.llm import queries
from failscope.llm.pairwise_quality import fit_quality
from failscope.llm.rule_cascade import WEB_TEXT_RULES, Rule, first_rejection, plan_cascade, words_in_repeats


def test_quality_on_held_out_documents(spark, tmp_path, corpus):
    rng = random.Random(2)
    word = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    rows, labels = [], []
    for i in range(900):
        words = rng.choices(word, k=rng.randint(20, 200))
        good = i % 4 > 0
        text = " ".join(words) + "." if good else " ### ".join(w.upper() for w in words)
        rows.append((i, text))
        labels.append((i, int(good), 0))
    rows += [(1000, None), (1001, "")]
    labels += [(None, 1, 0), (5000, 0, 0), (3, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.document_quality(spark, str(tmp_path)).cache()
    assert found.count() == len(rows)
    assert found.filter("score is null or score not between 0 and 1").count() == 0
    held = found.filter("held_out and doc_id < 900")
    assert held.count() > 200
    assert held.filter(F.col("predicted") != (F.col("doc_id") % 4 > 0).cast("int")).count() <= 2


def test_without_labels_of_both_kinds_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r[0] for r in docs.select(model.score("text")).collect()] == [0.5, 0.5]


def test_the_cut_off_counts_labels_beyond_the_sample(spark):
    rng = random.Random(3)
    rows = []
    for i in range(800):
        good = rng.random() < 0.5
        shouted = rng.gauss(0.35 if good else 0.65, 0.2)
        words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(60)]
        rows.append((i, " ".join(w.upper() if rng.random() < shouted else w for w in words), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()
    sample = docs.orderBy(F.xxhash64("doc_id")).limit(60)
    whole, part = fit_quality(docs.drop("quality"), docs, max_labels=60), fit_quality(docs.drop("quality"), sample)
    assert whole.weights == part.weights

    def errors(model):
        return docs.filter((model.score("text") >= 0.5) != (F.col("quality") == 1)).count()

    assert errors(whole) < errors(part)


def plain_repeats(words, window=8):
    spans = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    covered = set()
    for i, span in enumerate(spans):
        if spans.count(span) > 1:
            covered.update(range(i, i + window))
    return len(covered)


@pytest.mark.parametrize("window", [1, 3, 8])
def test_repeated_windows_agree_with_counting(window):
    rng = random.Random(window)
    for _ in range(60):
        words = rng.choices("abc", k=rng.randint(0, 40))
        assert words_in_repeats(words, window) == (plain_repeats(words, window) if len(words) > window else 0)


def test_measures_and_verdicts(spark, corpus, texts, by_id):
    found = by_id(queries.rule_verdicts(spark, corpus))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall("[^ \t-\r]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
        repeated = plain_repeats(words) if len(words) < 1000 else found[i]["n_repeat_words"]
        row = found[i]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_repeat_words"] == repeated
        assert row["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert sum(row["kept"] for row in found.values()) > 15


def test_cascade_puts_cheap_effective_rules_first_and_keeps_verdicts(spark):
    def slow(measures):
        return sum(range(20_000)) < 0 or "x" in measures.text

    rules = [Rule("slow", slow), Rule("never", lambda m: False), Rule("fast", lambda m: "x" in m.text)]
    docs = spark.createDataFrame([("x" if i % 2 else "y",) for i in range(400)], "text string")
    planned = plan_cascade(docs, rules, share=0.5)
    assert planned[0].name == "fast" and planned[-1].name == "never"
    verdicts = docs.select("text", first_rejection("text", planned)["rejected_by"].alias("by")).distinct().collect()
    assert {tuple(v) for v in verdicts} == {("x", "fast"), ("y", None)}
    assert plan_cascade(docs.limit(0), WEB_TEXT_RULES) == list(WEB_TEXT_RULES)
