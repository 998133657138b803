"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Fingerprints are split into blocks. Two that differ in at most ``max_bits`` bits agree on all
but ``max_bits`` blocks, so they meet under at least one choice of agreeing blocks. Inside such
a bucket the distance is verified and only a spanning forest of the links is passed on, so a
large group of copies costs links in proportion to its size, not to its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstat.operators.components import component_labels, spanning_links
from fleetstat.llm.exact_dedup import one_row_each
from fleetstat.session import checkpointed

HASH_SEED = 42
#: Texts hashed before their bit counts are taken; bounds a task's memory for long texts.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed integer.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. Only A-Z are
    lower-cased and only ASCII white space separates words. A text with fewer words than a
    shingle counts as one shingle; a text without words (or null) has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), HASHES_AT_ONCE):
        spans = zip(first[at : at + HASHES_AT_ONCE], last[at : at + HASHES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(first))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_sha256, fingerprint)`` for every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], pa.int64())
            yield pa.record_batch([batch["id"], batch["text_sha256"], prints], ["id", "text_sha256", "fingerprint"])

    sha = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), sha.alias("text_sha256"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, "id long, text_sha256 string, fingerprint long")


def blocks_for(count: int, max_bits: int) -> int:
    """The fewest blocks with which ``count`` unrelated fingerprints meet about once each at most."""
    for blocks in range(max_bits + 1, 2 * max_bits + 4):
        shared = 64 * (blocks - max_bits) / blocks
        if comb(blocks, max_bits) * count / 2 ** (shared + 1) <= 1:
            break
    return blocks


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """A bit mask, as a signed integer, for each choice of blocks on which close fingerprints may agree."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_to(prints: np.ndarray, max_bits: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which of the unsigned fingerprints at given places lie within ``max_bits`` of one."""
    return lambda at, rest: np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits


def near_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the groups of ``classes(fingerprint, id)``; fingerprints are distinct."""
    masks = block_masks(blocks_for(max(1, classes.count()), max_bits), max_bits)
    keys: list[Column] = [
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)
    ]
    buckets = (
        classes.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "id")
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("id").alias("ids"))
        .where(F.size("ids") > 1)
        .select("prints", "ids")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for prints, ids in zip(batch["prints"], batch["ids"]):
                prints, ids = prints.values.to_numpy().view(np.uint64), ids.values.to_numpy()
                for i, j in spanning_links(len(prints), close_to(prints, max_bits)):
                    a.append(ids[i])
                    b.append(ids[j])
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return buckets.mapInArrow(linked, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id, text_sha256)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``max_bits`` bits. Null and blank texts share fingerprint 0 and link like any other. Rows
    with a null id get a fingerprint and the group of that fingerprint, but name no group
    unless all ids of it are null (then null). Repeated rows stay repeated. Other columns are
    ignored; an empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = component_labels(near_links(classes.where("first IS NOT NULL").withColumnRenamed("first", "id"), max_bits))
    groups = checkpointed(
        classes.join(linked, F.col("first") == F.col("node"), "left").select(
            F.col("fingerprint").alias("of"), F.coalesce("component", "first").alias("component_id")
        )
    )
    return prints.join(groups, F.col("fingerprint") == F.col("of")).select(
        "id", "fingerprint", "component_id", "text_sha256"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id; all columns kept.

    Rows without an id only stand for each other if their fingerprints are equal.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    of_group = ["component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("without_id")]
    first = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy(*of_group)
    chosen = first.agg(F.min("text_sha256").alias("text_sha256")).withColumnRenamed("component_id", "id")
    return one_row_each(docs, chosen, id_col, text_col)
