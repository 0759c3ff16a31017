"""Documents made up for these tests, with the odd cases that real tables bring."""

from __future__ import annotations

import random
import tempfile

import pytest

WORDS = "the of river stone lamp quiet über naïve señor 日本 data café x1 42 Go! end. a,b The".split()


def odd_texts() -> list[str | None]:
    rng = random.Random(11)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(25)]
    near = prose[3].split()
    near[-1] = "changed"
    return [
        *prose,
        prose[0],  # exact copies
        prose[0],
        " ".join(near),
        prose[1] + "\n" + prose[2],  # shares passages with other texts
        "\n".join([prose[4], prose[5], prose[4], "", "  ", prose[4]]),
        None,
        "",
        "   \n\t \r\n",
        "word",
        "one two three",
        "same " * 400,
        "a" * 3000,
        "\x00\x1c\x1d weird\x0bspaces here and　there \x85 end",
        "🙂🙃 emoji and é́ combining marks",
        " ".join(rng.choices(WORDS, k=9000)),  # much longer than the rest
    ]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(odd_texts(), start=10))


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """A data folder whose documents carry extra columns with names that operators use inside."""
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", f"s{i % 3}", None, "x", 1, "y") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars int, id string, hash int, tokens string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_corpus(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def by_id():
    """Rows of a query as dictionaries by document."""

    def collect(df, key="doc_id"):
        rows = [row.asDict() for row in df.collect()]
        assert len({row[key] for row in rows}) == len(rows)
        return {row[key]: row for row in rows}

    return collect
