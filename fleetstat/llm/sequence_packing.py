"""Packing of token pieces into fixed windows by non-negative least squares.

All decisions are made on the histogram of piece lengths, which has a bounded number of entries
however many pieces there are. Short pieces count with their own length, longer ones are
rounded up to a multiple of a step. Combinations of up to three lengths that fill a window are
enumerated, their repeat counts are solved against the histogram and rounded down, and what is
left is packed greedily. Spark then numbers the pieces of each bin and looks up their places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstat.llm.byte_encoding import byte_encoder
from fleetstat.llm.chunked_bpe import batches_of
from fleetstat.session import checkpointed

#: Steps that longer pieces are measured in, for one window.
STEPS = 256
#: Steps up to which pieces count with their exact length; rounding longer ones wastes at most a twentieth.
EXACT_STEPS = 20


def token_pieces(
    docs: DataFrame, tokenizer: str, window: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, start, length, doc_tokens, ids)``: each document's ids and ``end_id``, cut every ``window`` ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as empty and gives
    one piece with ``end_id`` alone. ``tokenizer`` is a byte-level BPE file. Null and repeated ids are kept; other columns are ignored.
    """

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = byte_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * window
        for part in parts:
            for ids, texts in batches_of(part["id"].to_pylist(), part["text"].to_pylist()):
                rows = [
                    (doc, at // 4, len(piece := tokens[at : at + step]) // 4, len(tokens) // 4, piece)
                    for doc, text in zip(ids, texts)
                    for tokens in (encoder.encode_with_special(text).tobytes() + end,)
                    for at in range(0, len(tokens), step)
                ]
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["id", "start", "length", "doc_tokens", "ids"]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "id long, start long, length long, doc_tokens long, ids binary")


def counted_length(length: int, window: int) -> int:
    """What a piece of ``length`` tokens counts as."""
    step = -(-window // STEPS)
    return length if length <= EXACT_STEPS * step else min(window, -(-length // step) * step)


def fillings(steps: int) -> list[tuple[int, ...]]:
    """Every combination of one to three lengths that fills ``steps`` exactly."""
    two = [(a, steps - a) for a in range(1, steps // 2 + 1)]
    three = [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    return [(steps,), *two, *three]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|matrix x - target|``, by the active-set method."""
    x = np.zeros(matrix.shape[1])
    active: list[int] = []
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max()))
    for _ in range(6 * len(target)):
        gain = matrix.T @ (target - matrix @ x)
        gain[active] = -np.inf
        if gain.max() <= tolerance:
            break
        active.append(int(gain.argmax()))
        while True:
            used = matrix[:, active]
            best = np.linalg.solve(used.T @ used + 1e-9 * np.eye(len(active)), used.T @ target)
            if best.min() > 0:
                x[active] = best
                break
            now = x[active]
            down = best <= 0
            share = np.min(now[down] / np.maximum(now[down] - best[down], 1e-300))
            x[active] = np.maximum(0, now + share * (best - now))
            active = [a for a in active if x[a] > tolerance]
            kept = x[active]
            x[:] = 0
            x[active] = kept
            if not active:
                break
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[int, Counter]]:
    """``(repeats, lengths in one window)`` that together use each length as often as ``histogram`` says.

    ``histogram[n]`` counts pieces of counted length ``n``; its last entry is for whole windows.
    """
    window = len(histogram) - 1
    step = -(-window // STEPS)
    left = histogram.astype(np.int64)
    plan = []
    ways = fillings(window // step)
    matrix = np.zeros((window // step + 1, len(ways)))
    for column, way in enumerate(ways):
        np.add.at(matrix[:, column], list(way), 1)
    repeats = non_negative_least_squares(matrix, left[::step].astype(float))
    for column in np.argsort(-repeats, kind="stable"):
        way = Counter(step * n for n in ways[column])
        times = min(int(repeats[column]), *(int(left[b]) // n for b, n in way.items()))
        if times > 0:
            plan.append((times, way))
            for b, n in way.items():
                left[b] -= times * n
    while left.any():
        room, way = window, Counter()
        while room and (fits := np.flatnonzero(left[: room + 1])).size:
            b = int(fits[-1])
            way[b] = min(int(left[b]), room // b)
            left[b] -= way[b]
            room -= b * way[b]
        more = min(int(left[b]) // n for b, n in way.items())
        for b, n in way.items():
            left[b] -= more * n
        plan.append((1 + more, way))
    return plan


def pack(pieces: DataFrame, window: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in windows of ``window`` tokens.

    ``pieces`` needs ``id``, ``start`` and ``length`` (1 to ``window``); its other columns are
    kept. Pieces lie in a sequence without gaps, from offset 0. Sequence ids count from 0. Ties
    and repeated rows each get a place of their own; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    step = -(-window // STEPS)
    rounded = F.least(F.lit(window), F.ceil(F.col("length") / step) * step)
    bin_of = F.when(F.col("length") <= EXACT_STEPS * step, F.col("length")).otherwise(rounded).cast("int")
    # Each piece's number is written with it, so a task that runs again ranks equal ids alike.
    numbered = checkpointed(pieces.withColumns({"__bin": bin_of, "__at": F.monotonically_increasing_id()}))
    pieces = numbered.withColumn("__part", F.shiftright("__at", 33))  # the high bits name the partition
    counts = checkpointed(pieces.groupBy("__part", "__bin").agg(F.count("*").alias("__n")))
    histogram = np.zeros(window + 1, np.int64)
    for b, n in counts.groupBy("__bin").agg(F.sum("__n")).collect():  # one row for each counted length
        histogram[b] = n

    places, sequence, used = [], 0, Counter()
    for times, way in plan_windows(histogram):
        slot = 0
        for b, n in sorted(way.items(), reverse=True):
            places.append((b, used[b], used[b] + times * n, sequence, n, slot))
            used[b] += times * n
            slot += n
        sequence += times
    table = spark.createDataFrame(places, "b int, low long, high long, first long, each long, slot long")

    before = Window.partitionBy("__bin").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("__part").alias("p"), F.col("__bin").alias("q"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__from")
    )
    within = F.row_number().over(Window.partitionBy("__part", "__bin").orderBy("__at")) - 1
    ranked = (
        pieces.withColumn("__row", within)
        .join(starts, F.expr("__part = p AND __bin = q"))
        .withColumn("__rank", F.col("__row") + F.col("__from"))
    )
    # The table has a few rows for each counted length, whatever the number of pieces.
    placed = ranked.join(F.broadcast(table), F.expr("__bin = b AND __rank >= low AND __rank < high")).withColumns(
        {
            "sequence_id": F.expr("first + (__rank - low) DIV each"),
            "__slot": F.expr("slot + (__rank - low) % each"),
        }
    )
    ahead = Window.partitionBy("sequence_id").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    kept = [c for c in pieces.columns if not c.startswith("__")]
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).select(
        *kept, "sequence_id", "offset"
    )
