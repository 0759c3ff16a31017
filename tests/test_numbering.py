"""Numbers that stand for texts order as the texts do."""

from __future__ import annotations

from failscope.operators.graph import connected_components
from failscope.operators.numbering import number_texts


def test_components_of_texts_are_named_by_the_smallest_text(spark):
    texts = ["b", "B", "é", "\U0001f600", "￮", "a long text", ""]
    numbered = number_texts(spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "text string"))
    assert [r.text for r in numbered.orderBy("number").collect()] == sorted(texts)
    links = [("b", "é"), ("é", "B"), ("B", "b"), ("￮", "\U0001f600"), ("", ""), (None, "b")]
    found = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.node: r.component for r in found} == {"b": "B", "B": "B", "é": "B", "￮": "￮", "\U0001f600": "￮"}
    assert len(found) == 5
