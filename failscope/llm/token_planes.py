"""Token id files: blocks of ids, cut into byte planes and compressed plane by plane.

Neighbouring ids share their high bytes, so equal bytes of many ids compress far better side
by side than ids do. The files are a Parquet table, written and committed by Spark, so any
storage that Spark reaches will do. Its rows are chunks of whole documents in order:

    shard, chunk      the writing task and the chunk's number in it
    start, n_ids      ids of the shard before the chunk, and in it
    doc_ids, lengths  the chunk's documents with their numbers of ids
    planes            for each block of BLOCK_IDS ids: its four byte planes, lowest byte first

All columns but the last make up the chunk index, which can be read without the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.llm.byte_bpe import ByteBpe

BLOCK_IDS = 65_536
CHUNK_IDS = 1 << 20
ID_BYTES = 4
FORMAT = pa.schema(
    [
        ("shard", pa.int64()),
        ("chunk", pa.int64()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary())),
    ]
)
FORMAT_SQL = (
    "shard long, chunk long, start long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of 32-bit ids, block after block."""
    compressor = zstandard.ZstdCompressor(level=3)
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4", copy=False).view(np.uint8).reshape(-1, ID_BYTES)
        planes += [compressor.compress(block[:, k].tobytes()) for k in range(ID_BYTES)]
    return planes


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that `to_planes` has cut up."""
    reader = zstandard.ZstdDecompressor()
    blocks = []
    for at in range(0, len(planes), ID_BYTES):
        rows = [np.frombuffer(reader.decompress(plane), np.uint8) for plane in planes[at : at + ID_BYTES]]
        blocks.append(np.stack(rows, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, end: bytes) -> Iterator[pa.RecordBatch]:
    """Chunks of one task's documents, which come as id and text."""
    codec = tokenizer.codec()
    shard, chunk, start = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int | None] = []
    tokens: list[bytes] = []
    size = 0

    def packed() -> pa.RecordBatch:
        lengths = [len(t) // ID_BYTES for t in tokens]
        planes = to_planes(np.frombuffer(b"".join(tokens), "<u4"))
        columns = [[shard], [chunk], [start], [size], [doc_ids], [lengths], [planes]]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, FORMAT)], schema=FORMAT)

    for batch in batches:
        texts = (text or "" for text in batch.column(1).to_pylist())
        for doc_id, ids in zip(batch.column(0).to_pylist(), codec.encode(texts)):
            doc_ids.append(doc_id)
            tokens.append(ids + end)
            size += len(tokens[-1]) // ID_BYTES
            if size >= CHUNK_IDS:
                yield packed()
                chunk, start, doc_ids, tokens, size = chunk + 1, start + size, [], [], 0
    if doc_ids:
        yield packed()


def write_token_files(
    docs: DataFrame, tokenizer: ByteBpe, path: str, end_id: int = 0, id: str = "doc_id", text: str = "text"
) -> None:
    """Encode whole texts and write their ids to `path`, in ascending order of documents.

    Each document ends with `end_id`. Null texts count as empty. Documents with a null id come
    first; rows that repeat an id follow each other in the order of their texts.
    """
    ordered = (
        docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    end = np.array([end_id], "<u4").tobytes()
    chunks = ordered.mapInArrow(lambda batches: _pack(batches, tokenizer, end), FORMAT_SQL)
    chunks.write.option("compression", "none").parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum(row["lengths"], dtype=np.int64)
            ids, starts = from_planes(row["planes"]).tobytes(), ends - row["lengths"]
            tokens = [ids[ID_BYTES * a : ID_BYTES * b] for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.record_batch(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first"], pa.int64()),
                    pa.array(tokens, pa.binary()),
                ],
                names=["id", "start", "tokens"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: (id, start, tokens).

    `start` counts the ids of all documents before this one, `tokens` are packed ids.
    """
    chunks = spark.read.schema(FORMAT_SQL).parquet(path)
    # One row for each file written: small enough for one task, and to send to every task.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    placed = chunks.join(F.broadcast(shards), "shard").select(
        (F.col("base") + F.col("start")).alias("first"), "doc_ids", "lengths", "planes"
    )
    return placed.mapInArrow(_unpack, "id long, start long, tokens binary")
