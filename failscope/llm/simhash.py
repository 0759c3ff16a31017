"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into blocks. Two fingerprints that differ in few bits agree on some
blocks whole, so documents meet in buckets of equal blocks, and the exact bit distance
decides there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failscope.operators.graph import connected_components
from failscope.session import ensure_checkpoint_dir

BITS = 64
TILE = 16_384  # fingerprints that one comparison task holds from either side


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a (signed) 64-bit integer; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t, shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return F.arrow_udf(run, "long")(text)


def near_groups(fingerprints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Positions of fingerprints in groups of two or more that chains of close pairs connect.

    Each fingerprint, once reached, is compared only with those not yet reached. A tight
    group is therefore found in about as many steps as it has members, not pairs.
    """
    groups, rest = [], np.arange(len(fingerprints))
    while len(rest) > 1:
        group, todo, rest = [rest[:1]], [int(rest[0])], rest[1:]
        while todo and len(rest):
            near = np.bitwise_count(fingerprints[rest] ^ fingerprints[todo.pop()]) <= distance
            if near.any():
                group.append(rest[near])
                todo += rest[near].tolist()
                rest = rest[~near]
        if len(group) > 1:
            groups.append(np.concatenate(group))
    return groups


def _block_masks(distance: int, shared: int) -> list[int]:
    """Masks such that fingerprints within `distance` agree on all bits of one mask at least.

    Of distance + shared blocks, differing bits can touch `distance`; the other `shared` are equal.
    """
    blocks = np.array_split(np.arange(BITS), distance + shared)
    return [sum(1 << int(bit) for block in chosen for bit in block) for chosen in combinations(blocks, shared)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, distance: int = 4, shared_blocks: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `distance` bits of each other.

    `prints` holds distinct fingerprints with a representative: (fingerprint, id). A bucket
    yields one link per member, not per pair. A bucket beyond TILE members is cut into tiles,
    and every pair of tiles is compared in a task of its own.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in _block_masks(distance, shared_blocks)])
    keyed = prints.select("fingerprint", "id", F.posexplode(masks).alias("block", "mask")).select(
        "block", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint", "id"
    )
    bucket = ["block", "bits"]
    shared = keyed.groupBy(bucket).agg(F.count("*").alias("members")).filter("members > 1")
    tiled = (
        keyed.join(shared, bucket)
        .withColumn("tiles", F.ceil(F.col("members") / TILE))
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    )
    packed = tiled.groupBy(*bucket, F.least("tile", "other").alias("t"), F.greatest("tile", "other").alias("u")).agg(
        F.collect_list(F.struct("fingerprint", "id")).alias("members")
    )
    link = pa.struct([("a", pa.int64()), ("b", pa.int64())])

    def run(buckets: pa.Array) -> pa.Array:
        offsets = buckets.offsets.to_numpy() - buckets.offsets[0].as_py()
        members = buckets.flatten()
        bits = members.field("fingerprint").to_numpy().view(np.uint64)
        ids = members.field("id").to_numpy()
        highs, lows, ends, total = [], [], [0], 0
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for group in near_groups(bits[start:end], distance):
                own = ids[start:end][group]
                highs.append(own[own != own.min()])
                lows.append(np.full(len(highs[-1]), own.min()))
                total += len(highs[-1])
            ends.append(total)
        flat = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64)) for x in (highs, lows)],
            fields=list(link),
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    links = F.arrow_udf(run, "array<struct<a:long,b:long>>")("members")
    return packed.select(F.inline(links))


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns (id, fingerprint, component) per row of `docs`: the component is the smallest id
    that chains of fingerprints within `distance` bits reach, the document's own included.
    Null texts count as empty; all empty texts share fingerprint 0. Rows with a null id take
    part in no group and get a null component. Rows that repeat an id are all returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id).cast("long").alias("id"), fingerprint(text, shingle_words).alias("fingerprint"))
    prints = prints.checkpoint()
    distinct = prints.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    linked = connected_components(near_links(distinct, distance))
    groups = distinct.join(linked, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    return prints.join(groups, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")
    )
