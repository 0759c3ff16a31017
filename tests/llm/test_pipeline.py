import random
from failscope.llm import queries
from failscope.llm.secret_links import find_secrets, redact


def test_redaction(spark):
    text = "é password=token=abcdef123456 end"  # made up for this test
    docs = spark.createDataFrame([(1, text), (2, "plain"), (3, None)], "doc_id long, text string")
    joined = docs.join(find_secrets(docs).withColumnRenamed("id", "doc_id"), "doc_id").orderBy("doc_id")
    assert [r[0] for r in joined.select(redact("text", "secrets")).collect()] == ["é [SECRET] end", "plain", None]
