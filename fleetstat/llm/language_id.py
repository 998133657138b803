"""Language identification: known words first, shorter and shorter character n-grams after.

Each word adds its log frequency in every language. A word that no training text holds takes the mean of
its longest n-grams that some training word holds. The most frequent words are looked up where the texts
are read, all others by joins with the full count tables, so the size of the corpus changes no prediction.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstat.llm.counting import FLUSH_KEYS, most_frequent
from fleetstat.session import new_work_dir

WORD = regex.compile(r"\p{L}+")
LONGEST_GRAM = 5
#: Added to every count, so that a language without a word isn't ruled out by it.
SMOOTHING = 0.5
#: Predicted where a text has no letter.
UNDETERMINED = "und"


def grams(word: str) -> list[str]:
    """All character n-grams of a word; those of two or more include its end marks."""
    marked = f"<{word}>"
    return [*word, *(marked[i : i + length] for length in range(2, LONGEST_GRAM + 1) for i in range(len(marked) - length + 1))]


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, term, n)`` from ``docs(text, lang)``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                found.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            if sum(map(len, found.values())) > FLUSH_KEYS:
                yield from rows_of(found)
                found = {}
        yield from rows_of(found)

    partial = docs.select("text", "lang").mapInArrow(counted, "lang string, term string, n long")
    return partial.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def count_grams(words: DataFrame) -> DataFrame:
    """``(lang, term, n)``: in how many distinct words of a language an n-gram stands, repeats counted."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for word, lang in zip(batch["term"].to_pylist(), batch["lang"].to_pylist()):
                found.setdefault(lang, Counter()).update(grams(word))
            if sum(map(len, found.values())) > FLUSH_KEYS:
                yield from rows_of(found)
                found = {}
        yield from rows_of(found)

    partial = words.select("term", "lang").mapInArrow(counted, "lang string, term string, n long")
    return partial.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def rows_of(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, counts in found.items():
        columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        yield pa.record_batch(columns, ["lang", "term", "n"])


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, written to the shared work folder and read back."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def log_frequencies(counts: DataFrame, langs: list[str], kind: Column) -> DataFrame:
    """``(term, n, kind, logs)``: the log of each term's share in the counts of its kind, by language."""
    each = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"l{i}") for i, lang in enumerate(langs)]
    terms = staged(counts.groupBy("term").agg(F.sum("n").alias("n"), *each).withColumn("kind", kind), "language-terms")
    smooth = [F.col(f"l{i}") + SMOOTHING for i in range(len(langs))]
    totals = terms.groupBy("kind").agg(F.array(*map(F.sum, smooth)).alias("totals"))
    logs = F.array(*(F.log(s / F.col("totals")[i]) for i, s in enumerate(smooth)))
    return terms.join(F.broadcast(totals), "kind").select("term", "n", "kind", logs.alias("logs"))


def with_term(rows: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """``rows`` joined with ``terms`` by ``term``.

    The terms with the highest ``n``, at most ``limit``, are broadcast, so that rows with a frequent one
    don't meet in one task.
    """
    usual = F.broadcast(most_frequent(terms, limit))
    others = rows.join(usual.select("term"), "term", "left_anti")
    return rows.join(usual, "term").unionByName(others.join(terms, "term"))


@dataclass
class LanguageModel:
    """Log frequencies of all words and n-grams in each language, ``(term, n, kind, logs)``.

    ``max_words`` and ``max_grams`` say how many are sent to every executor. They change no result.
    """

    langs: list[str]
    words: DataFrame | None = None
    pieces: DataFrame | None = None
    max_words: int = 0
    max_grams: int = 0


def train(docs: DataFrame, max_words: int = 200_000, max_grams: int = 200_000) -> LanguageModel:
    """A model from all rows of ``docs(text, lang)`` that have both."""
    words = staged(count_words(docs.where("text IS NOT NULL AND lang IS NOT NULL")), "language-words")
    langs = sorted(row[0] for row in words.select("lang").distinct().collect())
    if not langs:
        return LanguageModel([])
    pieces = log_frequencies(count_grams(words), langs, F.length("term"))
    return LanguageModel(langs, log_frequencies(words, langs, F.lit(0)), pieces, max_words, max_grams)


def word_logs(asked: DataFrame, model: LanguageModel) -> DataFrame:
    """``(term, n, logs)`` for the distinct words of ``asked(term, n)`` that the model can tell anything about."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["term"].to_pylist()
            pieces = [*map(grams, words)]
            at = np.repeat(np.arange(len(words)), [len(p) for p in pieces])
            terms = pa.array([g for p in pieces for g in p], pa.string())
            yield pa.record_batch([*(batch[c].take(pa.array(at)) for c in ("term", "n")), terms], ["word", "asked", "term"])

    found = staged(asked.join(model.words.select("term", "logs"), "term", "left"), "language-asked")
    pieces = found.where("logs IS NULL").select("term", "n").mapInArrow(spelled, "word string, asked long, term string")
    pieces = staged(pieces, "language-grams")
    mean = F.array(*(F.avg(F.col("logs")[i]) for i in range(len(model.langs))))
    by_length = with_term(pieces, model.pieces, model.max_grams).groupBy("word", "asked", "kind").agg(mean.alias("logs"))
    guessed = by_length.groupBy(F.col("word").alias("term"), F.col("asked").alias("n")).agg(F.max_by("logs", "kind").alias("logs"))
    return staged(found.where("logs IS NOT NULL").unionByName(guessed), "language-words")


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row; the score is the language's share of the likelihood.

    A null text, one without a letter, or a model without languages gives ``und`` and score 0.
    Equal languages are decided by name. Repeated rows and null ids are kept; other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if not model.langs:
        return rows.select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    usual = most_frequent(model.words, model.max_words).select("term", "logs").toArrow().combine_chunks()
    terms = usual["term"].to_pylist()
    table = np.array([*usual["logs"].to_pylist(), [0.0] * len(model.langs)])  # the last row is for all other words

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(terms)}
        for batch in batches:
            sums, rest = [], []
            for text in batch["text"].to_pylist():
                words = WORD.findall(text.lower()) if text else []
                at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                sums.append(table.take(at, axis=0).sum(axis=0) if words else None)
                rest.append([*Counter(compress(words, (at < 0).tolist())).items()])
            yield pa.record_batch([batch["id"], pa.array(sums, kinds[0]), pa.array(rest, kinds[1])], ["id", "sums", "rest"])

    kinds = pa.list_(pa.float64()), pa.list_(pa.struct([("term", pa.string()), ("times", pa.int64())]))
    texts = rows.mapInArrow(read, "id long, sums array<double>, rest array<struct<term: string, times: long>>")
    texts = staged(texts.withColumn("row", F.monotonically_increasing_id()), "language-texts")
    rest = texts.select("row", F.inline("rest"))
    logs = word_logs(rest.groupBy("term").agg(F.count("*").alias("n")), model)
    added = F.array(*(F.sum(F.col("logs")[i] * F.col("times")) for i in range(len(model.langs))))
    more = with_term(rest, logs, model.max_words).groupBy("row").agg(added.alias("more"))
    # Rounded, so that the order of adding up decides no tie.
    total = F.transform("sums", lambda x, i: F.round(x + F.coalesce(F.col("more")[i], F.lit(0.0)), 9))
    best = F.array_max("total")
    share = 1 / F.aggregate("total", F.lit(0.0), lambda acc, x: acc + F.exp(x - best))
    lang = F.array(*map(F.lit, model.langs))[(F.array_position("total", best) - 1).cast("int")]
    return texts.join(more, "row", "left").select("id", total.alias("total")).select(
        "id", F.when(F.col("total").isNull(), UNDETERMINED).otherwise(lang).alias("lang_pred"), F.coalesce(share, F.lit(0.0)).alias("score")
    )
