"""Language-model scores by prediction by partial matching over bytes.

The model holds how often each byte followed each context of up to ``ORDER`` bytes in the
training texts. A byte that a context never saw is predicted by the next shorter context, after
paying for the escape and leaving out the bytes the longer context has ruled out.

The probability of a byte depends on its context alone. So Spark deals out the counts by the end
of the context, computes the probability of each byte in each context that the texts use, and
joins them to the texts. The model grows with the corpus and no task or driver holds it whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstat.llm.counting import FLUSH_KEYS, most_frequent
from fleetstat.session import checkpointed

#: Bytes of the longest context.
ORDER = 5
#: Ends every text, and fills the context at its start.
END = b"\n"
#: Bytes of text handled at once; bounds a task's memory.
BATCH_BYTES = 4_000_000
#: Contexts shorter than this many bytes are known to all tasks: with their next byte, 2**24 at most.
SHARED = 3
#: Bytes-in-context handled at once.
BATCH_CODES = 500_000


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def mask(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def contexts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with its ``ORDER`` bytes of context as one number, and where each text starts.

    The byte itself is the lowest. A text is its words joined by spaces, and its end.
    """
    parts = [END * ORDER + b" ".join(words) + END for words in texts]
    flat = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    codes = flat[ORDER:].copy()
    for back in range(1, ORDER + 1):
        codes |= flat[ORDER - back : len(flat) - back] << np.uint64(8 * back)
    lengths = np.array([len(p) for p in parts])
    starts = np.cumsum(lengths) - lengths
    scored = np.ones(len(codes), bool)
    for back in range(1, ORDER + 1):
        scored[starts[1:] - back] = False
    return codes[scored], starts - ORDER * np.arange(len(parts))


def batched(batches: Iterator[pa.RecordBatch], column: str = "id") -> Iterator[tuple[list, list[list[bytes]]]]:
    """A column's values and the texts' words of consecutive rows, of bounded size."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch[column].to_pylist(), batch["text"].to_pylist()):
            ids.append(key)
            texts.append(words_of(text))
            size += len(text) + 1
            if size > BATCH_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


class PpmModel:
    """Byte counts in context, for context lengths from 0."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, lengths: int = ORDER + 1, shorter: PpmModel | None = None):
        """``codes`` are bytes with their contexts, as ``contexts`` gives them, each once.

        What ``shorter`` knows of short contexts is taken over from it; then ``codes`` need to be
        complete only for the longer contexts that are asked for.
        """
        self.symbols = list(shorter.symbols) if shorter else []
        self.contexts = list(shorter.contexts) if shorter else []
        for order in range(len(self.symbols), lengths):
            found, of = np.unique(codes & mask(order + 1), return_inverse=True)
            n = np.bincount(of, counts, len(found))
            keys, of = np.unique(found >> np.uint64(8), return_inverse=True)
            ruled_out = np.zeros(len(keys))
            if order:
                known, below = self.symbols[-1]
                ruled_out = np.bincount(of, below[np.searchsorted(known, found & mask(order))], len(keys))
            self.symbols.append((found, n))
            self.contexts.append((keys, np.bincount(of, n, len(keys)), np.bincount(of, minlength=len(keys)).astype(float), ruled_out))

    @staticmethod
    def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
        if not len(keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each byte in its context."""
        total, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
        gone, gone_kinds = np.zeros(len(codes)), np.zeros(len(codes))
        for order in reversed(range(len(self.contexts))):
            keys, sums, kinds, ruled_out = self.contexts[order]
            at, known = self.find(keys, (codes & mask(order + 1)) >> np.uint64(8))
            known &= open_
            if not known.any():
                continue
            at = at[known]
            left, left_kinds = sums[at] - gone[known], kinds[at] - gone_kinds[known]
            found, counts = self.symbols[order]
            place, seen = self.find(found, codes[known] & mask(order + 1))
            mass = np.where(seen, counts[place], left_kinds)
            # Where the longer context has ruled out every byte of this one, escaping is certain.
            total[known] += np.log10(np.where(mass > 0, mass / np.maximum(left + left_kinds, 1), 1))
            gone[known], gone_kinds[known] = ruled_out[at], kinds[at]
            open_[np.flatnonzero(known)[seen]] = False
        total[open_] -= np.log10(np.maximum(256 - gone_kinds[open_], 1))
        return total


def count_codes(texts: DataFrame) -> DataFrame:
    """``(code, n, uses)``: how often each byte follows each context in ``texts(learned, text)``.

    ``n`` counts the texts with ``learned`` only, ``uses`` all of them.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
        codes, n, uses = start
        as_rows = lambda codes, *counts: pa.record_batch([pa.array(x.astype(np.int64)) for x in (codes, *counts)], ["code", "n", "uses"])
        for learned, words in batched(batches, "learned"):
            found, starts = contexts(words)
            of, new = pd.factorize(found)
            weights = np.repeat(np.array(learned, float), np.diff(np.append(starts, len(found))))
            n = np.concatenate([n, np.bincount(of, weights, len(new))])
            uses = np.concatenate([uses, np.bincount(of, minlength=len(new))])
            of, codes = pd.factorize(np.concatenate([codes, new]))
            n, uses = np.bincount(of, n, len(codes)), np.bincount(of, uses, len(codes))
            if len(codes) > FLUSH_KEYS:
                yield as_rows(codes, n, uses)
                codes, n, uses = start
        yield as_rows(codes, n, uses)

    return texts.mapInArrow(counted, "code long, n long, uses long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.Table]:
    """Batches sorted by ``column`` in parts of about ``size`` rows; rows with equal values stay together."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= size:
            part = pa.Table.from_batches(waiting)
            values = part[column].to_numpy()
            end = int(np.searchsorted(values, values[-1]))
            if end:
                yield part.slice(0, end)
            waiting, rows = part.slice(end).to_batches(), 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def log_probabilities(counts: DataFrame) -> DataFrame:
    """``(code, log, uses)`` for the rows of ``counts(code, n, uses)`` with uses.

    ``n`` is how often the training texts have the code; ``log`` its log10 probability. A task
    handles all codes whose contexts end in the same bytes.
    """
    ending = int(mask(SHARED))
    short = counts.where("n > 0").groupBy(F.col("code").bitwiseAND(F.lit(ending)).alias("code")).agg(F.sum("n").alias("n")).toArrow()
    shared = PpmModel(short["code"].to_numpy().view(np.uint64), short["n"].to_numpy().astype(float), SHARED)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "ending", BATCH_CODES):
            code, n, uses = (part[name].to_numpy() for name in ("code", "n", "uses"))
            codes, learned, used = code.view(np.uint64), n > 0, uses > 0
            model = PpmModel(codes[learned], n[learned].astype(float), shorter=shared)
            yield pa.record_batch([pa.array(x) for x in (code[used], model.log10(codes[used]), uses[used])], ["code", "log", "uses"])

    dealt = counts.withColumn("ending", F.shiftright("code", 8).bitwiseAND(F.lit(ending)))
    return dealt.repartition("ending").sortWithinPartitions("ending").mapInArrow(scored, "code long, log double, uses long")


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all rows of ``texts(id, text)``; the end of a text counts as the word ``END``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for _, texts in batched(batches):
            for words in texts:
                found.update(words)
            found[END] += len(texts)
            if len(found) > FLUSH_KEYS:
                yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found = Counter()
        yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(
    docs: DataFrame,
    learned: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_words: int = 200_000,
    common_codes: int = 2_000_000,
) -> DataFrame:
    """Scores all rows of ``docs`` by models learned from all rows for which ``learned`` holds.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``. ``score`` is the log10
    probability of the text under prediction by partial matching; ``base_score`` that of its
    words, each by its own smoothed frequency. Both read a text as words with A-Z in lower case,
    and its end. ``common_words`` and ``common_codes`` (bytes in context) bound the tables of
    frequent ones that are sent to the executors; all others are joined, so the scores don't
    depend on either.

    A null text counts as empty: it has one token, its end. Repeated rows and null ids are kept;
    other columns are ignored. Without texts to learn from all bytes are equally likely.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text)
    codes = checkpointed(count_codes(docs.select(F.coalesce(learned, F.lit(False)).alias("learned"), text)))
    logs = checkpointed(log_probabilities(codes))
    frequent = most_frequent(logs, common_codes, by="uses").orderBy("code").toArrow()
    # The last entry is no code; it keeps the table from being empty.
    table = np.append(frequent["code"].to_numpy().view(np.uint64), mask(8))
    table_logs = np.append(frequent["log"].to_numpy(), 0.0)

    counts = checkpointed(count_words(docs.where(learned).select(F.lit(0).alias("id"), text)))
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = most_frequent(counts, common_words).toArrow()
    known = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_logs = {word: math.log10(n + 0.5) for word, n in known.items()}
        for ids, texts in batched(batches):
            codes, starts = contexts(texts)
            of, distinct = pd.factorize(codes)
            at, there = PpmModel.find(table, distinct)
            scores = np.add.reduceat(np.where(there, table_logs[at], 0.0)[of], starts)
            others = np.flatnonzero(~there[of])
            bounds = np.searchsorted(others, np.append(starts, len(codes))).astype(np.int32)
            rare_codes = pa.ListArray.from_arrays(pa.array(bounds), pa.array(codes[others].view(np.int64)))
            out = []
            for words in texts:
                found = [word_logs.get(w) for w in (*words, END)]
                rare = [w for w, x in zip((*words, END), found) if x is None]
                out.append((len(found), len(found) - len(rare), math.fsum(x for x in found if x is not None), rare))
            kinds_ = pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds_)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(scores), rare_codes, *columns], names)

    names = ["id", "common_score", "rare_codes", "n_tokens", "n_common", "common_log", "rare"]
    schema = "id long, common_score double, rare_codes array<long>, n_tokens long, n_common long, common_log double, rare array<binary>"
    found = checkpointed(rows.mapInArrow(scored, schema)).withColumn("row", F.monotonically_increasing_id())
    rare = (
        found.select("row", F.explode("rare").alias("of"))
        .join(counts, F.col("of") == F.col("word"), "left")
        .groupBy(F.col("row").alias("at"))
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"))
    )
    rare_codes = (
        found.select("row", F.explode("rare_codes").alias("of"))
        .join(logs, F.col("of") == F.col("code"))
        .groupBy(F.col("row").alias("in"))
        .agg(F.sum("log").alias("rare_score"))
    )
    base = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * math.log10(tokens + 0.5 * (kinds + 1))
    joined = found.join(rare, F.col("row") == F.col("at"), "left").join(rare_codes, F.col("row") == F.col("in"), "left")
    return joined.select(
        "id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
