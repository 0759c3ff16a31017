import random

from failscope.llm import queries
from failscope.llm.language_id import fit_languages

# Made-up words with the letter patterns of two languages.
PARTS = {"aa": ["tha", "ing", "oun", "wer", "ly"], "bb": ["sch", "ung", "ein", "über", "keit"]}


def made_up(language, rng, size):
    return " ".join("".join(rng.choices(PARTS[language], k=rng.randint(1, 4))) for _ in range(size))


def learning_rows(rng, size=60):
    return [(i, made_up(lang, rng, 80), lang) for i, lang in enumerate(["aa", "aa", "bb"] * size)]


def test_held_out_documents_of_real_size(spark, sf001, by_id):
    found = by_id(queries.document_languages(spark, sf001))
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    held_out = [row for row in found.values() if row["held_out"]]
    assert found.keys() == truth.keys() and len(held_out) > 100
    right = [row["lang_pred"] == truth[row["doc_id"]] for row in held_out]
    assert sum(right) >= 0.98 * len(right)


def test_odd_texts_and_narrow_margins(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame(
        [*learning_rows(rng), (None, None, "aa"), (1, "", "cc"), (2, "no language", None)], "id long, text string, lang string"
    )
    model = fit_languages(docs)
    assert model.languages == ("aa", "bb")
    texts = {
        "long": made_up("bb", rng, 30_000),
        "short": made_up("aa", rng, 12).upper(),
        "mixed": made_up("aa", rng, 200) + made_up("bb", rng, 200),
        "none": None,
        "empty": "",
        "no letter": "12 + 34 = ½ _ 🙂",
        "foreign": "Ω",
    }
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {row["name"]: row["found"] for row in rows.select("name", model.predict("text").alias("found")).collect()}
    assert (found["long"]["language"], found["short"]["language"]) == ("bb", "aa")
    assert found["mixed"]["score"] < found["short"]["score"]
    for name in ("none", "empty", "no letter"):
        assert tuple(found[name]) == (None, None, 0.0)
    assert (found["foreign"]["language"], found["foreign"]["nearest"]) == (None, "aa")


def test_learning_ignores_order_and_copies(spark):
    rows = learning_rows(random.Random(4))
    schema = "id long, text string, lang string"
    first = fit_languages(spark.createDataFrame(rows, schema))
    again = fit_languages(spark.createDataFrame(rows[::-1] + [rows[0]] * 50, schema).repartition(5))
    assert first == again
    small = fit_languages(spark.createDataFrame(rows, schema), dictionary_bytes=500, sample_texts=5)
    assert all(len(content) == 500 for content in small.dictionaries)


def test_without_known_languages(spark, by_id):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "id long, text string, lang string")
    rows = docs.select("id", fit_languages(docs).predict("text").alias("found")).collect()
    assert all(tuple(row["found"]) == (None, None, 0.0) for row in rows)
    assert fit_languages(docs.limit(0)).languages == ()
