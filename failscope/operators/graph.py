"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from failscope.operators.numbering import number_texts
from failscope.session import ensure_checkpoint_dir, stored


def _links(pairs: DataFrame) -> DataFrame:
    """Undirected links as distinct (high, low) rows, without loops."""
    ends = pairs.filter(F.col("a") != F.col("b"))
    return ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest of the node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("next"))
    )
    lowest = both.groupBy("node").agg(F.min("next").alias("lowest"))
    above = both.filter(F.col("next") > F.col("node")).join(lowest, "node")
    return _links(above.select(F.col("next").alias("a"), F.least("node", "lowest").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    below = links.join(lowest, "high").select(F.col("low").alias("a"), F.col("lowest").alias("b"))
    return _links(below.unionByName(lowest.select(F.col("high").alias("a"), F.col("lowest").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph whose links are the rows (a, b).

    Alternates the large-star and small-star steps of Kiveris et al. ("Connected Components
    in MapReduce and Beyond", 2014) until no link changes, however many rounds that takes;
    they are O(log^2 n) in number. The links are checkpointed every round, so a lost executor
    costs one round at most. Ids may be of any type that orders; texts are replaced by numbers of
    the same order while the components are sought.

    Returns (node, component), a component being named by its smallest node. Nodes without a
    link to another node, and links with a null end, do not appear.
    """
    if isinstance(links.schema["a"].dataType, StringType):
        return _components_of_texts(links)
    ensure_checkpoint_dir(links.sparkSession)
    current, before = _links(links).checkpoint(), None
    while (state := _state(current)) != before:
        current, before = _small_star(_large_star(current)).checkpoint(), state
    hubs = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(hubs)


def _components_of_texts(links: DataFrame) -> DataFrame:
    """Components of a graph whose nodes are texts. Only their numbers are sorted and sent in each round."""
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links_of_texts")
    texts = number_texts(links.select(F.explode(F.array("a", "b")).alias("text")))

    def named(table: DataFrame, column: str, text: str) -> DataFrame:
        names = texts.select(F.col("number").alias(column), F.col("text").alias(text))
        return table.join(names, column).drop(column)

    numbers = links
    for end in ("a", "b"):
        codes = texts.select(F.col("text").alias(end), F.col("number").alias(f"{end}_number"))
        numbers = numbers.join(codes, end).drop(end)
    found = connected_components(numbers.select(F.col("a_number").alias("a"), F.col("b_number").alias("b")))
    found = found.select(F.col("node").alias("node_number"), F.col("component").alias("component_number"))
    return named(named(found, "component_number", "component"), "node_number", "node").select("node", "component")


def _state(links: DataFrame) -> tuple:
    """Number and checksum of distinct links: equal states mean equal links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
