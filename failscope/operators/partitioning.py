"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

SPREAD_KEY = "spark.failscope.inputPartitions"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` if the session asks for it.

    Masking messages is CPU-heavy, and a data set stored as a few unsplittable files
    runs it in as many tasks. ``spark.failscope.inputPartitions`` names the number of
    partitions to deal such input out to. Unset, as for tables of many files, no
    shuffle is added. Streams are left alone: their source sets their partitions.
    """
    partitions = df.sparkSession.conf.get(SPREAD_KEY, None)
    if df.isStreaming or not partitions:
        return df
    return df.repartition(int(partitions), *keys)
