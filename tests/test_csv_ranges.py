"""CSV files read in ranges, compared with the same files parsed whole."""

from __future__ import annotations

import random
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql import functions as F

from failscope.sources import csv_ranges, csv_text
from failscope.sources.csv_ranges import load_records, open_after, scan_files

CELLS = ["", "a", '5" disk', "two words", "é", "NA", '"a,b"', '"say ""hi"""', '"line\nbreak"', '"\n\n"', '""', '"cut"tail', '"""q"""']


def export(rng, rows=60):
    """A made-up export with quoted line breaks, empty lines, and records of wrong length."""
    lines = ["B,A,C"]
    for _ in range(rng.randint(0, rows)):
        lines.append(rng.choice(["", ",".join(rng.choices(CELLS, k=rng.choice([1, 2, 3, 3, 3, 4])))]))
    return "\n".join(lines).replace("\n", rng.choice(["\n", "\r\n"])) + rng.choice(["", "\n"])


@pytest.fixture()
def small_ranges(spark):
    """Ranges of a few bytes, so that they begin everywhere."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 37)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def expected(spark, texts):
    """Kept and rejected records of whole files."""
    parsed = csv_text.parse_files(spark.createDataFrame(list(texts.items()), "file string, body string"))
    records = csv_text.record_rows(parsed, ["file"])
    kept = csv_text.bind_columns(records, ["file"], [("A", "A"), ("C", "C"), ("Z", "Z")])
    long = records.filter("field_count > header_fields").select("file", "record_no", "fields")
    return [sorted(map(tuple, df.collect()), key=str) for df in (kept, long)]


def found(spark, folder, texts):
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    files = scan_files(spark, [f"{folder}/{name}" for name in texts])
    out = load_records(spark, files, ["A", "C", "Z"])
    return files, [sorted(((r[0].rsplit("/", 1)[1], *r[1:]) for r in df.collect()), key=str) for df in out]


def test_ranges_give_the_records_of_whole_files(spark, tmp_dir, small_ranges):
    rng = random.Random(2)
    texts = {f"{n}.csv": export(rng) for n in range(12)}
    files, rows = found(spark, tmp_dir, texts)
    assert len(files.starts) > 5 * len(texts) and any(start.open for start in files.starts.values())
    assert rows == expected(spark, texts)


def test_a_quote_that_is_never_closed_is_text(spark, tmp_dir, small_ranges):
    plain = "".join(f"{n},some text,more\n" for n in range(12))
    quoted = plain + '1,"a\nb",2\n'
    texts = {
        "late.csv": f'A,B,C\n{quoted}x,"open,1\n\n{plain}"",y,z\n',
        "header.csv": f'A,"B,C\n{plain}',
        "last.csv": f'A,B,C\n{plain}x,"open',
        "first.csv": f'\n\nA,B,C\n"{plain}',
    }
    assert found(spark, tmp_dir, texts)[1] == expected(spark, texts)


def test_files_have_headers_of_their_own(spark, tmp_dir):
    texts = {"a.csv": "A,C\n1,2\n", "b.csv": "C,X,A\r\n3,4,5\r\n", "c é.csv": "", "d é.csv": "\n\n", "e é.csv": '"A\n1",C'}
    files, rows = found(spark, tmp_dir, texts)
    names = {unquote(file.rsplit("/", 1)[1]): header for file, header in files.headers.items()}
    assert names == {"a.csv": ("A", "C"), "b.csv": ("C", "X", "A"), "c é.csv": None, "d é.csv": None, "e é.csv": ("A\n1", "C")}
    assert rows == [[("a.csv", 1, "1", "2", None), ("b.csv", 1, "5", "3", None)], []]


def test_states_of_lines():
    rng = np.random.default_rng(4)
    for size in (1, 2, 50):
        opens, stays = rng.random((2, size)) < 0.5
        for begin in (False, True):
            state, states = begin, []
            for a, b in zip(opens, stays):
                state = bool(b if state else a)
                states.append(state)
            assert open_after(opens, stays, begin).tolist() == states


def test_the_setting_for_ranges_is_restored(spark):
    key = "spark.sql.files.minPartitionNum"
    with csv_ranges._same_ranges(spark):
        assert spark.conf.get(key)
    assert spark.conf.get(key, None) is None


def test_a_task_gets_a_bounded_share_of_the_kept_records(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(csv_ranges, "TASK_LINES", 50)
    monkeypatch.setattr(csv_ranges, "BLOCK_RECORDS", 5)
    with open(f"{tmp_dir}/long.csv", "w", encoding="utf-8") as file:
        file.write("A,C\n" + "".join(f"{n},text\n" for n in range(1000)))
    kept, _ = load_records(spark, scan_files(spark, [f"{tmp_dir}/long.csv"]), ["A", "C"])
    shares = kept.groupBy(F.spark_partition_id()).count().collect()
    assert sum(share["count"] for share in shares) == 1000
    assert max(share["count"] for share in shares) <= 150
