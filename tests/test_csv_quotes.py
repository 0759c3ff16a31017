"""Stray quotes in CSV exports, compared with Python's csv module."""

import csv
import io
import random

from pyspark.sql import functions as F

from failscope.sources.csv_text import parse_files
from failscope.streaming.jobs import execution_stream


def export(rng):
    """A made-up export whose unquoted fields hold quotes."""
    values = ["", "a", '5" disk full', '3" bolt', 'x"y"z', "two words", "é"]
    quoted = ['"a,b"', '"say ""hi"""', '"line\nbreak"', '""', '"cut"tail', '"""q"""']
    rows = [[rng.choice(values + quoted) for _ in range(3)] for _ in range(rng.randint(1, 12))]
    return "A,B,C\n" + rng.choice(["\n", "\r\n"]).join(",".join(row) for row in rows)


def test_quotes_open_only_at_the_start_of_a_field(spark):
    rng = random.Random(1)
    texts = [export(rng) for _ in range(300)]
    parsed = parse_files(spark.createDataFrame(list(enumerate(texts)), "n int, body string"))
    for row in parsed.orderBy("n").collect():
        expected = [r for r in csv.reader(io.StringIO(texts[row["n"]], newline="")) if r]
        assert [row["header"], *row["rows"]] == expected, texts[row["n"]]


def test_an_unclosed_quote_costs_no_other_record(spark):
    files = spark.createDataFrame([(1, 'A,B\n"open,1\nnext,2\n')], "n int, body string")
    assert parse_files(files).first()["rows"] == [['"open', "1"], ["next", "2"]]


def test_a_table_stored_as_a_folder_streams_whole(spark, sf0001, tmp_dir):
    table = spark.read.parquet(f"{sf0001}/test_executions.parquet")
    table.repartition(3).write.parquet(f"{tmp_dir}/data/test_executions.parquet")
    for name, folder in (("file", sf0001), ("folder", f"{tmp_dir}/data")):
        rows = execution_stream(spark, folder).select(F.col("execution_id"))
        query = rows.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{tmp_dir}/{name}-state")
        query.start(f"{tmp_dir}/{name}").awaitTermination()
        assert spark.read.parquet(f"{tmp_dir}/{name}").count() == table.count()
