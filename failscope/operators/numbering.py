"""Numbers that stand for texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failscope.session import stored


def number_texts(texts: DataFrame) -> DataFrame:
    """The distinct texts of a column ``text``, each with a ``number``; numbers order as the texts do.

    Sorting, comparing and grouping by numbers takes a fraction of the memory that long texts take.
    Null texts have no number.
    """
    ordered = texts.select("text").filter("text is not null").distinct().orderBy("text")
    return stored(ordered.withColumn("number", F.monotonically_increasing_id()), "numbered_texts")
