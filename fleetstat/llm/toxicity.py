"""Toxicity classifier that is trained not to react to the mere mention of a group.

A logistic regression over how often the words of a text and their beginnings occur. Labelled sentences that
name a group are repeated with another group's name in its place, and the training penalises
any change of their score, so a neutral mention of a group doesn't count as toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.session import checkpointed

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
#: Lengths of word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Terms that name groups of people; terms of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"),
    ("muslime", "juden", "christen"),
    ("femmes", "hommes"),
    ("musulmans", "juifs", "chrétiens"),
    ("mujeres", "hombres"),
    ("musulmanes", "judíos", "cristianos"),
)
#: Pull of the weights towards 0; keeps features of a few long texts from deciding.
SHRINKING = 3e-4
#: Worker memo of words already turned into features.
MEMO_WORDS = 500_000


#: A feature vector: places of features in the model and how often each occurs.
Counts = tuple[list[int], list[int]]


def features(words: Iterable[str]) -> Counter:
    """How often the words and, marked by ``*``, their beginnings occur."""
    found: Counter = Counter()
    for word, times in Counter(words).items():
        found[word] += times
        for length in BEGINNINGS:
            if len(word) > length:
                found[f"{word[:length]}*"] += times
    return found


def swapped(text: str, terms: tuple[tuple[str, ...], ...]) -> list[str] | None:
    """The words of a text with each identity term replaced by the next of its line; None without any."""
    following = {term: line[(i + 1) % len(line)] for line in terms for i, term in enumerate(line)}
    words = WORD.findall(text.lower())
    return None if following.keys().isdisjoint(words) else [following.get(w, w) for w in words]


class ToxicityModel:
    """Feature weights; the score of a text is the probability that it is toxic.

    A feature that occurs ``n`` times counts ``1 + log(n)`` times its weight.
    """

    def __init__(self, names: list[str], weights: np.ndarray, bias: float):
        self.weights, self.bias = dict(zip(names, weights.tolist())), bias

    def score(self, words: Iterable[str], memo: dict[str, tuple[str, ...]]) -> float:
        found: dict[str, int] = {}
        for word, times in Counter(words).items():
            known = memo.get(word)
            if known is None:
                known = memo[word] = tuple(f for f in features([word]) if f in self.weights)
            for feature in known:
                found[feature] = found.get(feature, 0) + times
        # Sorted, so that equal texts get equal scores in every process.
        total = self.bias + sum(self.weights[f] * (1 + math.log(found[f])) for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(rows: list[Counts], labels: np.ndarray, pairs: list[tuple[Counts, Counts]], size: int, penalty: float, passes: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss, squared weights and squared score changes of ``pairs``."""

    def flat(vectors: list[Counts]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.fromiter((a for places, _ in vectors for a in places), np.int64)
        times = np.fromiter((n for _, counts in vectors for n in counts), float)
        return np.repeat(np.arange(len(vectors)), [len(places) for places, _ in vectors]), at, 1 + np.log(times)

    row, column, value = flat(rows)
    first, first_column, first_value = flat([a for a, _ in pairs])
    second, second_column, second_value = flat([b for _, b in pairs])
    totals = lambda of, at, values, w, n: np.bincount(of, w[at] * values, n)
    weights, bias, squares = np.zeros(size), float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))), np.zeros(size + 1)
    for _ in range(passes):
        error = 1 / (1 + np.exp(-np.clip(totals(row, column, value, weights, len(rows)) + bias, -500, 500))) - labels
        slope = np.bincount(column, error[row] * value, size) / len(rows) + SHRINKING * weights
        if pairs:
            change = totals(first, first_column, first_value, weights, len(pairs)) - totals(second, second_column, second_value, weights, len(pairs))
            slope += penalty / len(pairs) * (np.bincount(first_column, change[first] * first_value, size) - np.bincount(second_column, change[second] * second_value, size))
        whole = np.append(slope, error.mean())
        squares += whole**2
        step = 0.3 * whole / np.sqrt(squares + 1e-12)
        weights, bias = weights - step[:-1], bias - step[-1]
    return weights, bias


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_features: int = 2_048,
    penalty: float = 1.0,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fits the classifier to a bounded sample of labelled rows.

    ``max_rows`` bounds the sample (labelled ids in hash order, so it doesn't depend on their
    order in the table), ``max_features`` the model. Rows with a null id or label are ignored;
    an id labelled twice counts as toxic if any label says so. Without labelled rows every
    text scores one half.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = checkpointed(texts.join(F.broadcast(checkpointed(chosen)), "id"))  # max_rows bounds the broadcast

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                found[label > 0].update(features(WORD.findall(text.lower())).keys())
        for label, counts in enumerate(found):
            columns = [pa.array(counts.keys(), pa.string()), pa.array([n * (1 - label) for n in counts.values()], pa.int64()), pa.array([n * label for n in counts.values()], pa.int64())]
            yield pa.record_batch(columns, ["feature", "clean", "toxic"])

    sizes = dict(sample.groupBy((F.col("label") > 0).cast("int")).count().collect())
    if not sizes:
        return ToxicityModel([], np.zeros(0), 0.0)
    share = sizes.get(1, 0) / sum(sizes.values())
    expected = (F.col("clean") + F.col("toxic")) * share
    counts = sample.select("text", "label").mapInArrow(counted, "feature string, clean long, toxic long")
    best = (
        counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .orderBy(F.desc(F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)), "feature")
        .limit(max_features)
    )
    terms = {t for line in identity_terms for t in line}
    names = sorted({r["feature"] for r in best.collect()} | features(terms).keys())
    place = {name: i for i, name in enumerate(names)}

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of(words: list[str]) -> Counts:
            known = sorted((place[f], n) for f, n in features(words).items() if f in place)
            return [at for at, _ in known], [n for _, n in known]

        for batch in batches:
            rows = []
            for doc, text, label in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["label"].to_pylist()):
                rows.append((doc, "row", float(label > 0), *of(WORD.findall(text.lower())), None, None))
                for sentence in SENTENCE.findall(text):
                    if (other := swapped(sentence, identity_terms)) is not None:
                        rows.append((doc, "pair", 0.0, *of(WORD.findall(sentence.lower())), *of(other)))
            kinds = [pa.int64(), pa.string(), pa.float64(), *[pa.list_(pa.int32())] * 4]
            yield pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], fields)

    fields = ["id", "kind", "label", "at", "times", "other", "other_times"]
    schema = "id long, kind string, label double, at array<int>, times array<int>, other array<int>, other_times array<int>"
    # Bounded by max_rows; one row for each text and for each sentence that names a group.
    coded = sample.select(F.col("id").cast("long").alias("id"), "text", "label").mapInArrow(encoded, schema).collect()
    coded.sort(key=lambda r: (r["id"], r["kind"], r["at"], r["times"]))
    rows = [r for r in coded if r["kind"] == "row"]
    pairs = [((r["at"], r["times"]), (r["other"], r["other_times"])) for r in coded if r["kind"] == "pair"]
    weights, bias = fit([(r["at"], r["times"]) for r in rows], np.array([r["label"] for r in rows]), pairs, len(names), penalty)
    return ToxicityModel(names, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``, the probability that the whole text is toxic.

    A null text scores like an empty one. All columns and rows are kept; a column that is
    already called ``toxicity`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, tuple[str, ...]] = {}
        for texts in parts:
            if len(memo) > MEMO_WORDS:
                memo.clear()
            yield texts.map(lambda text: model.score(WORD.findall(text.lower()), memo))

    return docs.withColumn("toxicity", scored(F.coalesce(F.col(text_col), F.lit(""))))
