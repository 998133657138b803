"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad. What a line and its two neighbours look like (letter case, symbols, repeated
words and so on) speaks for one or the other, and so does the state of the line before. The forward and
backward passes give each line's probability of being good; weighted by the lines' lengths, these make up the
quality of the document. In training every line carries the label of its document.

Lines are runs of anything but newlines; longer ones than ``LONG_LINE`` bytes are read as several. A null or
empty text is one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.session import checkpointed

LONG_LINE = 1 << 16
#: Bytes of text whose lines are measured at once.
BLOCK = 1 << 20
#: Pull of the weights towards 0.
SHRINKING = 1e-3

SHARES = ("upper case", "digits", "white space", "punctuation", "symbols")
FEATURES = (*SHARES, *(f"some {s}" for s in SHARES), "words repeated at once", "words seen before in the line", "bytes a word", "length", "ends a sentence")

# What each byte counts as: 1 to 5 are SHARES, 0 is everything else. Bytes of other alphabets are letters.
KIND = np.zeros(256, np.uint8)
KIND[33:127] = 5
for kind, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\v\f\r", b".,;:!?'\"()-"), 1):
    KIND[list(members)] = kind
KIND[list(b"abcdefghijklmnopqrstuvwxyz")] = 0

#: Powers of an odd number, modulo 2^64, for hashes of words.
POWERS = np.multiply.accumulate(np.full(LONG_LINE + 1, 0x9E3779B97F4A7C15, np.uint64))


def blocks(texts: list[str]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """The texts' lines in blocks of whole lines: the bytes, where each text's part ends, and its place."""
    parts, ends, places, size = [], [], [], 0
    for place, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        if len(data) > LONG_LINE:
            data = b"\n".join(line[i : i + LONG_LINE] for line in data.split(b"\n") for i in range(0, len(line), LONG_LINE))
        at = 0
        while at <= len(data):
            stop = len(data) if len(data) - at <= BLOCK else data.rindex(b"\n", at, at + BLOCK)
            parts.append(data[at:stop])
            size += stop - at + 1
            ends.append(size)
            places.append(place)
            at = stop + 1
            if size >= BLOCK:
                yield b"\n".join([*parts, b""]), ends, places
                parts, ends, places, size = [], [], [], 0
    if parts:
        yield b"\n".join([*parts, b""]), ends, places


def measured(block: bytes, ends: list[int], places: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every line in a block: the place of its text, its length and its features."""
    data = np.frombuffer(block, np.uint8)
    stops = np.flatnonzero(data == 10)
    starts = np.append(0, stops[:-1] + 1)
    text = np.array(places)[np.searchsorted(ends, stops, "right")]
    length = stops - starts
    kind = KIND[data]
    per_line = lambda flags: np.add.reduceat(flags, starts, dtype=np.int64)
    of = np.maximum(length, 1)
    shares = np.stack([per_line(kind == k) / of for k in range(1, len(SHARES) + 1)], 1)

    # Words are compared by a rolling hash of their bytes.
    inside = np.flatnonzero((kind != 3) & (data != 10))
    begins = np.flatnonzero(np.diff(inside, prepend=-2) != 1)
    sizes = np.diff(np.append(begins, len(inside)))
    line = np.searchsorted(stops, inside[begins])
    words = np.bincount(line, minlength=len(stops))
    again = seen = np.zeros(len(stops))
    if len(begins):
        within = np.arange(len(inside)) - np.repeat(begins, sizes)
        key = np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * POWERS[within], begins)
        again = np.bincount(line[1:], (key[1:] == key[:-1]) & (line[1:] == line[:-1]), len(stops))
        code = np.sort((line.astype(np.uint64) << np.uint64(40)) | (key >> np.uint64(24)))
        seen = np.bincount((code[1:] >> np.uint64(40)).astype(np.int64), code[1:] == code[:-1], len(stops))
    count = np.maximum(words, 1)
    closing = np.isin(data[np.maximum(stops - 1, 0)], list(b".!?\"')")) & (length > 0)
    features = np.column_stack([
        shares, np.minimum(shares * 20, 1), again / count, seen / count,
        np.log1p(length / count) / 4, np.log1p(length) / 8, closing,
    ])
    return text, length, features.astype(np.float32)


class Lines:
    """Lines of many texts, with those of the same number in their text side by side.

    Texts with more lines come first, so every step of the chains works on one slice of all arrays.
    """

    def __init__(self, text: np.ndarray, features: np.ndarray, texts: int):
        counts = np.bincount(text, minlength=texts)
        self.rank = np.empty(texts, np.int64)
        self.rank[np.argsort(-counts, kind="stable")] = np.arange(texts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.order = np.lexsort((self.rank[text], number))
        self.steps = np.append(0, np.cumsum(np.bincount(number)))
        # Each line beside the ones before and behind it; zeros where there is none.
        first, last = number == 0, number == np.repeat(counts, counts) - 1
        before = np.where(first[:, None], 0, np.roll(features, 1, 0))
        behind = np.where(last[:, None], 0, np.roll(features, -1, 0))
        self.features = np.column_stack([features, before, behind, np.ones(len(text), np.float32)])[self.order]

    def marginals(self, weights: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and how often each pair of states is expected.

        ``weights`` speak for good, ``moves`` are the logarithms of the pair weights; state 1 is good.
        """
        odds = np.clip(self.features @ weights, -30, 30)
        seen = np.column_stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))])
        moves, ahead, back = np.exp(moves), seen.copy(), np.ones_like(seen)
        slices = [slice(a, b) for a, b in zip(self.steps, self.steps[1:])]
        for was, now in zip(slices, slices[1:]):
            reached = ahead[was][: now.stop - now.start] @ moves * seen[now]
            ahead[now] = reached / reached.sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for was, now in reversed(list(zip(slices, slices[1:]))):
            coming = seen[now] * back[now]
            size = now.stop - now.start
            left = coming @ moves.T
            both = ahead[was][:size, :, None] * moves * coming[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
            back[was][:size] = left / left.sum(1, keepdims=True)
        good = ahead * back
        return good[:, 1] / good.sum(1), pairs


class QualityModel:
    """Weights of the line features and of the pairs of neighbouring states.

    ``curve`` turns the share of a text that lies in good lines into the probability that the text is good.
    """

    def __init__(self, weights: np.ndarray, moves: np.ndarray, curve: tuple[float, float] = (0.0, 0.0)):
        self.weights, self.moves, self.curve = weights, moves, curve

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of each text to be good."""
        return 1 / (1 + np.exp(-(self.curve[0] * self.good_share(texts) + self.curve[1])))

    def good_share(self, texts: list[str]) -> np.ndarray:
        """The share of each text, by length, that lies in good lines."""
        parts = [measured(*block) for block in blocks(texts)]
        return self.share(*(np.concatenate(column) for column in zip(*parts)))

    def share(self, text: np.ndarray, length: np.ndarray, features: np.ndarray) -> np.ndarray:
        """``good_share`` of texts whose lines are measured."""
        lines = Lines(text, features, text[-1] + 1)
        good = np.empty(len(text))
        good[lines.order] = lines.marginals(self.weights, self.moves)[0]
        length = np.maximum(length, 1e-9)  # a text of empty lines still has a quality
        return np.bincount(text, good * length) / np.bincount(text, length)


def fit(text: np.ndarray, length: np.ndarray, features: np.ndarray, good: np.ndarray, passes: int = 200) -> QualityModel:
    """The most likely weights if every line is as good as its text; the likelihood has a single peak."""
    lines = Lines(text, features, len(good))
    labels = good[text][lines.order]
    weights, moves = np.zeros(lines.features.shape[1]), np.zeros((2, 2))
    squares = np.zeros(len(weights) + 4)
    found = np.zeros((2, 2))
    for a, b, c in zip(lines.steps, lines.steps[1:], lines.steps[2:]):
        np.add.at(found, (labels[a : a + c - b], labels[b:c]), 1)
    for _ in range(passes):
        chance, pairs = lines.marginals(weights, moves)
        slope = np.append((chance - labels) @ lines.features, pairs - found) / len(labels)
        slope += SHRINKING * np.append(weights, moves)
        squares += slope**2
        step = 0.5 * slope / np.sqrt(squares + 1e-12)
        weights, moves = weights - step[:-4], moves - step[-4:].reshape(2, 2)
    model = QualityModel(weights, moves)
    model.curve = logistic_curve(model.share(text, length, features), good)
    return model


def logistic_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through ``labels``, by Newton's method."""
    columns, found = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-columns @ found))
        slope = columns.T @ (chance - labels) + 0.1 * found
        found -= np.linalg.solve((columns * (chance * (1 - chance))[:, None]).T @ columns + 0.1 * np.eye(2), slope)
    return float(found[0]), float(found[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_rows: int = 20_000, max_lines: int = 300_000) -> QualityModel:
    """Fits the lines' states to a bounded sample of labelled documents.

    The sample takes whole documents in the order of a hash of their ids, until it holds ``max_rows`` of them
    or ``max_lines`` lines. Rows with a null id or label are ignored; an id labelled twice counts as good only if
    all labels say so. Without labelled rows every text scores one half.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = known.groupBy(F.col(id_col).alias("id")).agg((F.min(label_col) > 0).cast("int").alias("label"))
    chosen = checkpointed(chosen.orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            text, length, features = (np.concatenate(c) for c in zip(*(measured(*b) for b in blocks(batch["text"].to_pylist()))))
            sizes = np.bincount(text, minlength=batch.num_rows)
            packed = [part.tobytes() for part in np.split(np.column_stack([length.astype(np.float32), features]), np.cumsum(sizes)[:-1])]
            yield pa.record_batch([batch["place"], batch["label"], pa.array(sizes), pa.array(packed, pa.binary())], ["place", "label", "lines", "features"])

    joined = texts.join(F.broadcast(chosen), "id")  # max_rows bounds the broadcast
    coded = checkpointed(joined.select(F.xxhash64("id").alias("place"), "label", "text").mapInArrow(lines_of, "place long, label int, lines long, features binary"))
    total = np.cumsum([r["lines"] for r in coded.select("place", "lines").orderBy("place", "lines").collect()])
    rows = coded.orderBy("place", "lines", "features").limit(int(np.searchsorted(total, max_lines, "right"))).collect()
    if not rows:
        return QualityModel(np.zeros(3 * len(FEATURES) + 1), np.zeros((2, 2)))
    lines = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(-1, len(FEATURES) + 1)
    text = np.repeat(np.arange(len(rows)), [r["lines"] for r in rows])
    return fit(text, lines[:, 0], lines[:, 1:], np.array([r["label"] for r in rows]))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the quality of each whole text, from 0 to 1.

    All columns and rows are kept; a column already called ``score_col`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()) if len(texts) else [], dtype=float)

    return docs.withColumn(score_col, scored(F.coalesce(F.col(text_col), F.lit(""))))
