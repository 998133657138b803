"""Near-duplicate vectors by cosine, with randomised-rotation binary codes.

Every vector is rotated at random and reduced to the signs of its coordinates. Bands of sign
bits bring similar vectors together. Inside a bucket the code and a stored correction factor
give an unbiased estimate of each inner product with a confidence bound, and only pairs whose
bound reaches the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.operators.components import component_labels, spanning_links
from fleetstat.session import checkpointed

#: Sign bits of a band, and bands. At cosine 0.98 a sign differs with probability 0.064, so a
#: pair shares no band with probability (1 - 0.936 ** 12) ** 24, below one in a million.
BAND_BITS, BANDS = 12, 24
#: Standard deviations of an estimate's error that its confidence bound allows.
CONFIDENCE = 5.0
#: Vectors of a bucket compared in one piece; larger buckets are split into pairs of blocks.
BLOCK = 512


@cache
def rotations(size: int) -> np.ndarray:
    """Random rotations of ``size`` dimensions, one below the other, with enough rows for all bands."""
    random = np.random.default_rng(size)
    count = -(-BAND_BITS * BANDS // size)
    return np.concatenate([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(count)])


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Band values, packed sign codes and correction factors of vectors of one size."""
    size = vectors.shape[1]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = units @ rotations(size).T
    bits = (turned[:, : BAND_BITS * BANDS] > 0).reshape(len(units), BANDS, BAND_BITS)
    bands = bits @ (1 << np.arange(BAND_BITS))
    first = turned[:, :size]
    return bands, np.packbits(first > 0, axis=1), np.abs(first).sum(axis=1) / np.sqrt(size)


def linked_pairs(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of ``threshold`` or more, as a symmetric matrix."""
    size = vectors.shape[1]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.unpackbits(codes, axis=1, count=size) * 2.0 - 1
    estimate = ((signs / np.sqrt(size) / factors[:, None]) @ rotations(size)[:size]).astype(np.float32) @ units.astype(np.float32).T
    doubt = CONFIDENCE * np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(size - 1, 1))
    possible = estimate + doubt[:, None] + 1e-5 >= threshold
    linked = np.zeros(possible.shape, bool)
    lengths = np.linalg.norm(vectors, axis=1)
    for i in range(len(vectors)):
        after = np.flatnonzero(possible[i, i + 1 :] & possible[i + 1 :, i]) + i + 1
        linked[i, after] = vectors[after] @ vectors[i] / (lengths[after] * lengths[i]) >= threshold
    return linked | linked.T


def near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row.

    Rows are linked if their labels are equal and not null and the cosine of their vectors, in
    double precision, is ``threshold`` or more. ``n_links`` counts a row's direct links,
    ``component_id`` is the smallest id reachable over links, ``kept`` tells whether that is the
    row's own. Vectors that are null, empty, all zero or hold null or non-finite components, and
    vectors of different sizes, link with nothing. Equal vectors are compared once, repeated
    rows count each. Other columns are ignored; an empty table gives an empty result.
    """
    every = checkpointed(
        rows.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"),
        )
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    classes = checkpointed(
        every.where(usable).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                bands, codes, factors = encode(part["vector"].flatten().to_numpy().reshape(-1, size))
                lists = pa.array(list(bands.astype(np.int32)), pa.list_(pa.int32()))
                code = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.record_batch([*part.columns, lists, code, pa.array(factors)], [*part.schema.names, "bands", "code", "factor"])

    kind = classes.schema["label"].dataType.simpleString()
    schema = f"label {kind}, vector array<double>, first long, copies long, bands array<int>, code binary, factor double"
    codes = checkpointed(classes.mapInArrow(coded, schema))
    keyed = codes.select("*", F.size("vector").alias("size"), F.posexplode("bands").alias("band", "value"))
    key = ["label", "size", "band", "value"]
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    crowded = checkpointed(keyed.groupBy(*key).agg(blocks.alias("blocks")).where("blocks > 1"))
    crowded = crowded.withColumnsRenamed({k: f"of_{k}" for k in key})
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    with_all = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, own).alias("a"), F.greatest(b, own).alias("b")))
    alone = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
    member = F.struct("first", "copies", "vector", "bands", "code", "factor", F.coalesce(own, F.lit(0)).alias("block"))
    buckets = (
        keyed.join(crowded, [F.col(k) == F.col(f"of_{k}") for k in key], "left")
        .select(*key, member.alias("member"), F.explode(F.coalesce(with_all, alone)).alias("pair"))
        .groupBy(*key, "pair")
        .agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1)
        .select("band", (F.col("pair.a") != F.col("pair.b")).alias("across"), "members")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int | None, int]] = []
            for band, across, members in zip(batch["band"].to_pylist(), batch["across"].to_pylist(), batch["members"]):
                column = lambda name: members.values.field(name)
                first, copies = column("first").to_numpy(), column("copies").to_numpy()
                vectors = column("vector").flatten().to_numpy().reshape(len(first), -1)
                code = np.frombuffer(b"".join(column("code").to_pylist()), np.uint8).reshape(len(first), -1)
                linked = linked_pairs(vectors, code, column("factor").to_numpy(), threshold)
                if across:
                    block = column("block").to_numpy()
                    linked &= block[:, None] != block
                bands = column("bands").flatten().to_numpy().reshape(len(first), -1)
                for earlier in range(band):  # a pair counts in the first band that it shares
                    linked &= bands[:, None, earlier] != bands[:, earlier]
                sums = linked @ copies
                out += [(a, None, n) for a, n in zip(first.tolist(), sums.tolist()) if n]
                out += [(int(first[i]), int(first[j]), 0) for i, j in spanning_links(len(first), lambda at, rest: linked[at, rest])]
            yield pa.record_batch([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["a", "b", "n"])

    found = checkpointed(buckets.mapInArrow(compared, "a long, b long, n long"))
    links = found.groupBy(F.col("a").alias("linked")).agg(F.sum("n").alias("n"))
    groups = component_labels(found.where("b IS NOT NULL"))
    known = checkpointed(
        codes.select("label", "vector", "first", "copies")
        .join(links, F.col("first") == F.col("linked"), "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            F.col("label").alias("of_label"),
            F.col("vector").alias("of_vector"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    joined = every.join(known, F.expr("label = of_label AND vector = of_vector AND id IS NOT NULL"), "left")
    component = F.coalesce("component", "id")
    return joined.select(
        "id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
