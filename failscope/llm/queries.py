"""The training-data operators applied to whole tables of a data folder.

Every function takes (spark, data_dir) and returns one row per document or page, with counts
and checksums by which runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.llm.byte_bpe import ByteBpe, token_count
from failscope.llm.language_id import fit_languages
from failscope.llm.pairwise_quality import fit_quality
from failscope.llm.positional_index import index_documents, search_index
from failscope.llm.ranked_search import index_words, rank_documents
from failscope.llm.repeated_paths import remove_repeated_passages
from failscope.llm.rule_cascade import WEB_TEXT_RULES, first_rejection, plan_cascade
from failscope.llm.secret_links import find_secrets
from failscope.llm.simhash import near_duplicates
from failscope.llm.suffix_sort import remove_repeated_strings
from failscope.llm.token_alignment import TokenAligner, score_links
from failscope.llm.token_planes import read_token_files, write_token_files
from failscope.llm.url_rules import ADVERTISING_RULES, judge_urls, prefix_rule
from failscope.session import work_folder
from failscope.sources.tables import read_table

SITE_RULES = [
    prefix_rule("allow", "org/"),
    prefix_rule("block", "example.org/es/"),
    prefix_rule("block", "example.org/en/1"),
    prefix_rule("allow", "com/fr/"),
    prefix_rule("block", "com/de/"),
]


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(column: Column | str) -> Column:
    return F.sha2(F.col(column).cast("binary") if isinstance(column, str) else column.cast("binary"), 256)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, and the bytes that they decode to."""
    bpe = ByteBpe.from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", bpe.round_trip("text").alias("coded"))
    return coded.select(
        "doc_id",
        token_count("coded.tokens").alias("n_tokens"),
        _digest("coded.tokens").alias("ids_sha256"),
        _digest("coded.decoded").alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens as token files return them."""
    bpe = ByteBpe.from_json(tokenizer_file("byte_bpe_50k.json"))
    path = work_folder(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), bpe, path)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"),
        "start",
        token_count("tokens").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, by windows of ten words.

    `near_items` are the items found with words up to one place off, as after an inserted word.
    """
    path = work_folder(spark, "positional_index")
    index_documents(read_table(spark, data_dir, "documents")).write.option("compression", "zstd").parquet(path)
    found = search_index(spark.read.parquet(path), read_table(spark, data_dir, "benchmark"), window=10, slack=1)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "near_items",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, by site rules first and advertising rules second."""
    judged = judge_urls(read_table(spark, data_dir, "pages"), [*SITE_RULES, *ADVERTISING_RULES])
    own = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return judged.select(
        F.col("id").alias("page_id"),
        "host",
        "path",
        F.when(own, F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(~own, F.col("rule")).alias("pattern_rule"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: plain finds counted, all finds listed."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def listed(secrets: Column) -> Column:
        span = F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(span, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("id").alias("doc_id"),
        *(count(kind) for kind in ("assign", "access", "hex")),
        _digest(listed(plain)).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of passages of twenty words that start earlier too."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), window=20).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", _digest("kept").alias("kept_sha256")
    )


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of a hundred bytes that start earlier too."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents"), window=100).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, distance=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = docs.select("doc_id", first_rejection("text", plan_cascade(docs, WEB_TEXT_RULES), measures).alias("m"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id",
        *(f"m.{name}" for name in measures),
        "m.rejected_by",
    ).select(
        "doc_id",
        *measures,
        failed.alias("base_failed"),
        (~failed & F.col("rejected_by").isNull()).alias("kept"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents.

    `sure` is false where another language would compress the text nearly as well.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = fit_languages(docs.filter(~held_out)).predict("text")
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.coalesce("found.nearest", F.lit("und")).alias("lang_pred"),
        "found.score",
        F.col("found.language").isNotNull().alias("sure"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, by their words."""
    path = work_folder(spark, "word_index")
    index_words(read_table(spark, data_dir, "documents")).write.option("compression", "zstd").parquet(path)
    best = rank_documents(spark.read.parquet(path), read_table(spark, data_dir, "benchmark"), k=20)
    return best.select(F.col("search").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's byte-level tokens and word pieces line up."""
    aligner = TokenAligner.from_files(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    path = work_folder(spark, "token_links")
    aligner.write_links(read_table(spark, data_dir, "documents"), path)
    return score_links(spark, path).select(
        F.col("id").alias("doc_id"),
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )
