"""Languages told apart by compression.

A text compresses best after text of its own language. One zstandard dictionary of plain text
is learned for each language; a text gets the language whose dictionary leaves the fewest bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_CHARACTERS = 1000
BLOCK_BYTES = 1000  # compressed one by one, so that a long text can't learn from itself
LEVEL = 9


def letters_only(text: Column | str) -> Column:
    """Lower-case words of letters between single spaces; what all languages share is left out."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))
    return made


def compressed_sizes(text: str, dictionaries: tuple[bytes, ...]) -> list[int]:
    """Bytes that a text takes after each dictionary, over all its blocks."""
    raw = text.encode()
    blocks = [raw[at : at + BLOCK_BYTES] for at in range(0, len(raw), BLOCK_BYTES)]
    return [sum(len(c.compress(block)) for block in blocks) for c in _compressors(dictionaries)]


@dataclass(frozen=True)
class LanguageModel:
    """Dictionaries by language, the most frequent language first."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...] = field(repr=False)
    least_margin: float = 0.01

    def predict(self, text: Column | str) -> Column:
        """Language of a text column: struct (language, nearest, score).

        `nearest` is the language that compresses the text best, the more frequent one of equals.
        `score` is the share of bytes that it saves against the next best, from 0 to 1 (1 if only
        one language is known). `language` is `nearest`, or null where the score is below
        `least_margin`. Null texts, texts without letters, and all texts if no language is known,
        have neither language, and score 0.
        """
        languages, dictionaries, least = self.languages, self.dictionaries, self.least_margin

        def judge(text: str | None) -> dict:
            if text is None or not languages:
                return {"language": None, "nearest": None, "score": 0.0}
            sizes = compressed_sizes(text, dictionaries)
            best, *others = sorted(sizes)
            nearest = languages[sizes.index(best)]
            score = 1 - best / others[0] if others else 1.0
            return {"language": nearest if score >= least else None, "nearest": nearest, "score": score}

        kind = pa.struct([("language", pa.string()), ("nearest", pa.string()), ("score", pa.float64())])

        def run(texts: pa.Array) -> pa.Array:
            return pa.array([judge(text) for text in texts.to_pylist()], kind)

        text = F.col(text) if isinstance(text, str) else text
        known = F.when(text.rlike(r"\p{L}"), letters_only(text))
        return F.arrow_udf(run, "struct<language:string,nearest:string,score:double>")(known)


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    dictionary_bytes: int = 65_536,
    sample_texts: int = 400,
    least_margin: float = 0.01,
) -> LanguageModel:
    """Learn one dictionary for each language from documents whose language is known.

    A dictionary holds at most `dictionary_bytes`, taken in pieces from about `sample_texts`
    different texts, or all if there are fewer. Texts and pieces are chosen by hash, so neither
    the order of rows nor copies of a text matter. Only the dictionaries reach the driver.
    Rows without language or without letters are left out.
    """
    known = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = docs.groupBy(F.col(language).alias("language")).count().filter("language is not null").collect()
    if not counts:
        return LanguageModel((), (), least_margin)
    order = [row["language"] for row in sorted(counts, key=lambda row: (-row["count"], row["language"]))]
    # Hashes are even over the longs: keep the lowest share that holds the sample, doubled for chance.
    bounds = {row["language"]: int(2**64 * min(1.0, 2 * sample_texts / row["count"])) - 2**63 - 1 for row in counts}
    bound = F.create_map(*(c for name, most in bounds.items() for c in (F.lit(name), F.lit(most).cast("long"))))
    chosen = known.withColumn("hash", F.xxhash64("text")).filter(F.col("hash") <= bound[F.col("language")])
    texts = chosen.groupBy("language", "hash").agg(F.min("text").alias("text"))
    by_hash = Window.partitionBy("language").orderBy("hash")
    texts = texts.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= sample_texts)
    cut = F.regexp_extract_all(letters_only("text"), F.lit(f".{{1,{PIECE_CHARACTERS}}}"), F.lit(0))
    pieces = texts.select("language", F.explode(cut).alias("piece")).withColumn("hash", F.xxhash64("piece"))
    by_hash = Window.partitionBy("language").orderBy("hash", "piece")
    bytes_so_far = F.sum(F.octet_length("piece")).over(by_hash.rowsBetween(Window.unboundedPreceding, 0))
    taken = pieces.withColumn("end", bytes_so_far).filter(F.col("end") - F.octet_length("piece") < dictionary_bytes)
    contents: dict[str, bytes] = dict.fromkeys(order, b"")
    for row in taken.orderBy("language", "hash", "piece").collect():
        contents[row["language"]] += row["piece"].encode()
    learned = [name for name in order if contents[name]]
    return LanguageModel(
        tuple(learned), tuple(contents[name][:dictionary_bytes] for name in learned), least_margin
    )
