"""Alignment of a text's tokens under two tokenizers.

Both tokenizers encode the whole text. Where a token of each ends at the same byte and the next ones both
start with a space, the text is cut into windows, mostly single words. Windows repeat all over a corpus, so a
worker aligns each pair of id sequences once and remembers it. Inside a window, every common end of
two tokens closes a group, and tokens whose bytes overlap are linked.

The first tokenizer is a byte-level one (``tokenizers`` file) that gets the text behind a space; the second a
``sentencepiece`` model, which adds that space itself. A text that is null or empty, or that the second
tokenizer doesn't give back byte for byte, has no tokens.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.llm.byte_encoding import byte_encoder
from fleetstat.llm.counting import most_frequent
from fleetstat.session import new_work_dir

#: Linked id pairs sent to every executor; all others are joined.
FREQUENT_PAIRS = 500_000
#: Windows that one worker process remembers before it starts afresh.
MEMO_WINDOWS = 500_000
#: Parts of texts whose ids it remembers.
MEMO_PARTS = 500_000
#: Texts aligned before their results are passed on.
SLICE = 500


class SpacedPieces(dict):
    """A ``sentencepiece`` model for texts that have their leading space already.

    No token of such a model goes on behind a space that follows another character, so merges never cross that
    place: the ids of a text are those of its parts, which are remembered.
    """

    PART = re.compile(r" +[^ ]+(?: +\Z)?|\A +\Z")

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.splits = not any("▁" in name.lstrip("▁") for name in names)

    def __missing__(self, part: str) -> bytes:
        self[part] = ids = array("I", self.model.encode(part[1:])).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit numbers."""
        if len(self) > MEMO_PARTS:
            self.clear()
        parts = self.PART.findall(text) if self.splits and "▁" not in text else [text]
        return np.frombuffer(b"".join(map(self.__getitem__, parts)), "<u4")


class Aligner:
    """Aligns texts, remembering the windows it has met."""

    def __init__(self, first: str, second: str):
        self.coders = byte_encoder(first), SpacedPieces(second)
        self.sizes = [[len(b) for b in c.bytes] for c in self.coders]
        self.names = [list(map(str, range(len(c.bytes)))) for c in self.coders]
        self.lengths = [np.array(s) for s in self.sizes]
        self.spaced = [np.array([b[:1] == b" " for b in c.bytes]) for c in self.coders]
        self.forget()

    def forget(self) -> None:
        self.places: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []

    def window(self, key: tuple[bytes, bytes]) -> int:
        """The number of a window, aligned when it is new."""
        first, second = (memoryview(ids).cast("I").tolist() for ids in key)
        sizes, other_sizes = self.sizes
        names, other_names = self.names
        links, text = [], []
        more, other_more = iter(first), iter(second)
        token, other = next(more), next(other_more)
        own, others = names[token], other_names[other]
        ahead = sizes[token] - other_sizes[other]
        while True:
            links.append(token << 32 | other)
            if ahead < 0:
                token = next(more)
                own += "," + names[token]
                ahead += sizes[token]
            elif ahead > 0:
                other = next(other_more)
                others += "," + other_names[other]
                ahead -= other_sizes[other]
            else:
                text.append(own + "|" + others)
                token = next(more, None)
                if token is None:
                    break
                other = next(other_more)
                own, others = names[token], other_names[other]
                ahead = sizes[token] - other_sizes[other]
        self.groups.append(";".join(text))
        self.links.append(array("q", links).tobytes())
        self.places[key] = number = len(self.places)
        return number

    def align(self, text: str | None) -> tuple:
        """Token counts, groups, and the linked id pairs with how often each is linked."""
        text = f" {text}" if text else ""
        tokens = [c.encode(text) for c in self.coders]
        # The first tokenizer covers every byte; the second one may read other characters as spaces.
        if not text or b"".join(map(self.coders[1].bytes.__getitem__, tokens[1].tolist())) != text.encode():
            return 0, 0, 0, 0, "", [], [], []
        ids = [t.tobytes() for t in tokens]
        ends = [np.cumsum(size[t]) for size, t in zip(self.lengths, tokens)]
        # Both arrays of ends rise, so each end is looked up in the other's.
        place = np.searchsorted(ends[0], ends[1])
        shared = np.flatnonzero(ends[0][place] == ends[1])
        common, after = ends[1][shared], (place[shared], shared)
        spaced = [s[t] for s, t in zip(self.spaced, tokens)]
        cut = np.ones(len(common), bool)
        cut[:-1] = spaced[0][after[0][:-1] + 1] & spaced[1][after[1][:-1] + 1]
        a, b = ([0, *((x[cut] + 1) * 4).tolist()] for x in after)
        get, windows = self.places.get, []
        for start, stop, other_start, other_stop in zip(a, a[1:], b, b[1:]):
            key = ids[0][start:stop], ids[1][other_start:other_stop]
            number = get(key)
            windows.append(self.window(key) if number is None else number)
        groups = ";".join(map(self.groups.__getitem__, windows))
        links = np.frombuffer(b"".join(map(self.links.__getitem__, windows)), np.int64)
        pairs, times = np.unique(links, return_counts=True)
        return len(tokens[0]), len(tokens[1]), len(common), len(links), groups, pairs >> 32, pairs & 0xFFFFFFFF, times


_aligners: dict[tuple[str, str], Aligner] = {}
FIELDS = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"]
TYPES = [pa.int64(), *[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int32())] * 2, pa.list_(pa.int64())]
SCHEMA = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<long>"


def alignments(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its tokens' groups, and its linked id pairs.

    ``first`` and ``second`` are the tokenizer files. ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of the first and of the
    second tokenizer, group by group. ``a``, ``b`` and ``times`` hold the distinct linked pairs and how many
    links each has. Rows with the same id, or none, stay apart; other columns are ignored.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligners.get((first, second)) or _aligners.setdefault((first, second), Aligner(first, second))
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                if len(aligner.places) > MEMO_WINDOWS:
                    aligner.forget()
                rows = map(aligner.align, part["text"].to_pylist())
                yield pa.record_batch([part["id"], *(pa.array(c, t) for c, t in zip(zip(*rows), TYPES[1:]))], FIELDS)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(aligned, SCHEMA)


def link_scores(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` rows with how usual their links are in the corpus, in place of the pairs themselves.

    A pair counts once for each document that links it. ``count_sum`` adds up the counts of all links of a row,
    ``n_best`` counts the links whose pair is the most usual one of its first id, ties included.
    The most frequent pairs go to every executor, ``frequent`` at most; the rest are joined.
    """
    spark = aligned.sparkSession
    path = new_work_dir(spark, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("row", F.inline(F.arrays_zip("a", "b", "times")))
    counts_path = new_work_dir(spark, "token-link-counts")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n"))
    counts.write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    judged = counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    usual = most_frequent(counts, frequent).select("a", "b")
    near = judged.join(F.broadcast(usual), ["a", "b"], "left_semi")
    far = judged.join(F.broadcast(usual), ["a", "b"], "left_anti")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))

    sums = summed(links.join(F.broadcast(near), ["a", "b"])).unionByName(
        summed(links.join(F.broadcast(usual), ["a", "b"], "left_anti").join(far, ["a", "b"]))
    )
    total = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("a", "b", "times").join(total, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
