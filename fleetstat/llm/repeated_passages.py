"""Removal of passages that stand more than once in a corpus, by suffix sorting.

Every string of the given length holds an anchor: its run of bytes with the smallest hash. Equal
strings have equal anchors at the same place, so only the surroundings of anchors that occur
more than once can repeat. Surroundings that are equal as a whole are settled by counting. The
others are dealt out by their anchor and the bytes all strings of a small range of starts have
in common; there a suffix array finds which of the strings repeat. Around an anchor with very many
differing surroundings, each string is counted by its hash instead, so that no task holds more
than a bounded number of surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetstat.llm.suffix_sorting import suffix_array
from fleetstat.operators.dimensions import broadcast_if_small
from fleetstat.session import checkpointed

#: Ranges of starts into which the strings around one anchor are dealt.
RANGES = 4
#: Differing surroundings of one anchor that are sorted in one task; with more, strings are counted.
CROWD = 10_000
#: Bytes of text handled at once; bounds a task's memory.
BATCH_BYTES = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_size(length: int) -> int:
    """Bytes of an anchor for strings of ``length`` bytes: a power of two, a third of it at most."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def anchors(flat: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: ``(text, first start, last start, anchor, hash)``.

    ``flat`` holds the bytes of texts that begin at ``starts``; strings don't cross texts.
    """
    none = np.zeros(0, np.int64)
    if len(flat) < length:
        return none, none, none, none, none
    gram = gram_size(length)
    hashes, span, factor = flat.astype(np.uint64) + np.uint64(1), 1, 0x100000001B3
    while span < gram:
        hashes = hashes[span:] + hashes[:-span] * np.uint64(factor)
        span, factor = span * 2, factor * factor % 2**64
    hashes *= MIX
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    # High bits hold the hash and low bits the place, so that a minimum tells both.
    low = np.uint64(0xFFFFFFFF)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[span:], least[:-span]), span * 2
    if span < width:
        least = np.minimum(least[width - span :], least[: len(least) - (width - span)])
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(flat))))
    whole = text[: len(least)] == text[length - 1 :]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1])))
    first = np.flatnonzero(new & whole)
    # A run ends where the next begins, or with the last string of its text.
    bounds = np.append(np.flatnonzero(new), len(least))
    after = bounds[np.searchsorted(bounds, first, "right")]
    last_start = np.append(starts[1:], len(flat))[text[first]] - length
    at = (least[first] & low).astype(np.int64)
    return text[first], first, np.minimum(after - 1, last_start), at, hashes[at].view(np.int64)


def byte_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], bytes, np.ndarray]]:
    """Rows of ``text`` and other columns, with the texts' bytes joined and where each starts."""
    rows, texts, size = [], [], 0

    def joined() -> tuple[list[dict], bytes, np.ndarray]:
        lengths = np.array([len(t) for t in texts], np.int64)
        return rows, b"".join(texts), np.cumsum(lengths) - lengths

    for batch in batches:
        others = batch.select([n for n in batch.schema.names if n != "text"]).to_pylist()
        for row, text in zip(others, batch["text"].cast(pa.binary())):
            rows.append(row)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > BATCH_BYTES:
                yield joined()
                rows, texts, size = [], [], 0
    if rows:
        yield joined()


def located(rows: DataFrame, length: int) -> DataFrame:
    """``(key, around, id, hash, first, last, at)``: each anchor of ``rows(id, hash, text)`` and what surrounds it."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for docs, data, starts in byte_batches(batches):
            text, first, last, at, keys = anchors(np.frombuffer(data, np.uint8), starts, length)
            around = np.array([xxh64_intdigest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
            ids = np.array([d["id"] for d in docs], np.int64)[text]
            hashes = np.array([d["hash"] for d in docs], np.int64)[text]
            base = starts[text]
            places = [(x - base).astype(np.int32) for x in (first, last, at)]
            yield pa.record_batch([pa.array(x) for x in (keys, around.view(np.int64), ids, hashes, *places)], names)

    names = ["key", "around", "id", "hash", "first", "last", "at"]
    return rows.mapInArrow(found, "key long, around long, id long, hash long, first int, last int, at int")


def sorted_parts(texts: DataFrame, length: int) -> DataFrame:
    """Rows for suffix sorting, from ``texts(id, hash, text, places)``.

    Strings whose start has a distance of a given range from their anchor all hold the same
    core. ``key`` and ``core`` name anchor, range and core; ``left`` and ``right`` are the bytes
    around the core, ``start`` and ``starts`` the first string and how many there are.
    """
    width = -(-(length - gram_size(length) + 1) // RANGES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for docs, data, bases in byte_batches(batches):
            out = []
            for doc, base in zip(docs, bases.tolist()):
                for place in doc["places"]:
                    first, last, at = place["first"], place["last"], place["at"]
                    for part in range((at - last) // width, (at - first) // width + 1):
                        core, end = at - part * width, at - (part + 1) * width + 1 + length
                        start, stop = max(first, core - width + 1), min(last, core)
                        name = xxh64_intdigest(data[base + core : base + end], part)
                        left, right = data[base + start : base + core], data[base + end : base + stop + length]
                        name -= (name >> 63) << 64
                        out.append((place["key"], name, doc["id"], doc["hash"], place["single"], start, stop - start + 1, left, right))
            yield pa.record_batch([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names)

    names = ["key", "core", "id", "hash", "single", "start", "starts", "left", "right"]
    kinds = [pa.int64()] * 4 + [pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    schema = "key long, core long, id long, hash long, single boolean, start int, starts int, left binary, right binary"
    return texts.mapInArrow(cut, schema)


def repeated_starts(parts: list[tuple[bytes, bytes, int]], length: int) -> list[list[int]]:
    """For each distinct ``(left, right, starts)`` around one core, the starts whose string another one equals.

    ``length`` counts symbols, where the core is a single one.
    """
    symbols: list[int] = []
    owner: dict[int, tuple[int, int]] = {}
    for number, (left, right, starts) in enumerate(parts):
        owner.update((len(symbols) + i, (number, i)) for i in range(starts))
        symbols += [*left, 256, *right, 257]
    order = [at for at in suffix_array(np.array([*symbols, -1])) if at in owner]
    found: list[list[int]] = [[] for _ in parts]
    before = same = None
    for at in order:
        string = symbols[at : at + length]
        if string == before:
            for place in {same, at} - {None}:
                number, start = owner[place]
                found[number].append(start)
            same = None
        else:
            before, same = string, at
    return found


def sorted_repeats(parts: DataFrame, length: int) -> DataFrame:
    """``(id, hash, first, last)``: runs of repeated strings in the parts marked ``single``."""
    width = -(-(length - gram_size(length) + 1) // RANGES)
    member = F.struct("id", "hash", "single", "start", "starts", "left", "right")
    groups = parts.groupBy("key", "core").agg(F.collect_list(member).alias("members"), F.max("single").alias("open"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for members in batch["members"]:
                columns = [members.values.field(n).to_pylist() for n in ("left", "right", "starts")]
                kinds: dict[tuple[bytes, bytes, int], list[int]] = {}
                for i, kind in enumerate(zip(*columns)):
                    kinds.setdefault(kind, []).append(i)
                repeated = repeated_starts(list(kinds), width) if len(kinds) > 1 else [[]]
                rows = members.values.to_pylist()
                for (kind, of), starts in zip(kinds.items(), repeated):
                    if len(of) > 1:
                        starts = range(kind[2])
                    runs: list[list[int]] = []
                    for start in sorted(starts):
                        if runs and start == runs[-1][1] + 1:
                            runs[-1][1] = start
                        else:
                            runs.append([start, start])
                    for row in (rows[i] for i in of if rows[i]["single"]):
                        out += [(row["id"], row["hash"], row["start"] + a, row["start"] + b) for a, b in runs]
            kinds_ = pa.int64(), pa.int64(), pa.int32(), pa.int32()
            yield pa.record_batch([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds_)], names)

    names = ["id", "hash", "first", "last"]
    open_groups = groups.where("open AND size(members) > 1").select("members")
    return open_groups.mapInArrow(compared, "id long, hash long, first int, last int")


def counted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """``(id, hash, first, last)``: repeated strings at the places marked ``single`` of ``texts(id, hash, text, places)``.

    Finds what ``sorted_repeats`` finds, from a count of every string, without gathering them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for docs, data, bases in byte_batches(batches):
            for doc, base in zip(docs, bases.tolist()):
                starts = [(at, p["single"]) for p in doc["places"] for at in range(p["first"], p["last"] + 1)]
                strings = [xxh3_128_digest(data[base + at : base + at + length]) for at, _ in starts]
                same = [pa.array([doc[n]] * len(starts), pa.int64()) for n in ("id", "hash")]
                columns = [pa.array(strings, pa.binary()), *same, pa.array([at for at, _ in starts], pa.int32()), pa.array([one for _, one in starts], pa.bool_())]
                yield pa.record_batch(columns, ["string", "id", "hash", "first", "single"])

    strings = texts.mapInArrow(cut, "string binary, id long, hash long, first int, single boolean")
    repeated = strings.groupBy(F.col("string").alias("of")).agg(F.count("*").alias("n")).where("n > 1").select("of")
    found = strings.where("single").join(broadcast_if_small(checkpointed(repeated)), F.col("string") == F.col("of"))
    return found.select("id", "hash", "first", F.col("first").alias("last"))


def merged(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """The byte spans that strings of ``length`` cover, from runs of their starts."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        if spans and first <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], last + length)
        else:
            spans.append((first, last + length))
    return spans


def repeated_spans(rows: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """``(id, hash, spans)`` for the texts of ``rows(id, hash, text)`` with repeated strings.

    Strings around an anchor with more than ``crowd`` differing surroundings are counted, others sorted.
    """
    found = located(rows, length)
    keys = found.groupBy("key").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
    keys = checkpointed(keys.where("n > 1").select(F.col("key").alias("of"), (F.col("a") != F.col("b")).alias("differs")))
    again = checkpointed(found.join(keys, F.col("key") == F.col("of")).drop("of"))

    place = F.xxhash64("id", "hash", "first")
    differing = again.where("differs").withColumn("place", place)
    around = differing.groupBy("key", "around").agg(F.count("*").alias("n"), F.min("place").alias("sample"))
    around = checkpointed(around).withColumnsRenamed({"key": "k", "around": "r"})
    known = checkpointed(
        differing.join(around, F.expr("key = k AND around = r")).select(
            "key", "id", "hash", "first", "last", "at", (F.col("n") == 1).alias("single"), (F.col("place") == F.col("sample")).alias("chosen")
        )
    )
    # Of surroundings that repeat as a whole, one sample is there for the others to meet.
    chosen = known.where("chosen")

    def texts_around(places: DataFrame) -> DataFrame:
        needed = places.groupBy(F.col("id").alias("i"), F.col("hash").alias("h")).agg(
            F.collect_set(F.struct("key", "first", "last", "at", "single")).alias("places")
        )
        return rows.join(broadcast_if_small(checkpointed(needed)), F.expr("id = i AND hash = h")).drop("i", "h")

    crowded = checkpointed(around.groupBy("k").agg(F.count("*").alias("kinds")).where(F.col("kinds") > crowd).select("k"))
    by_comparing = []
    if not crowded.isEmpty():
        crowded = broadcast_if_small(crowded)
        by_comparing.append(counted_repeats(texts_around(chosen.join(crowded, F.expr("key = k"), "left_semi")), length))
        chosen = chosen.join(crowded, F.expr("key = k"), "left_anti")
    by_comparing.append(sorted_repeats(sorted_parts(texts_around(chosen), length), length))

    run = ["id", "hash", "first", "last"]
    covered = again.where("NOT differs").select(run).union(known.where("NOT single").select(run))
    for found in by_comparing:
        covered = covered.union(found)
    runs = covered.groupBy("id", "hash").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"start": a, "end": b} for a, b in merged(r, length)] for r in batch["runs"].to_pylist()]
            yield pa.record_batch([batch["id"], batch["hash"], pa.array(spans, kind)], ["id", "hash", "spans"])

    return runs.mapInArrow(joined, "id long, hash long, spans array<struct<start: int, end: int>>")


def remove_repeated(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """``docs`` with ``removed_spans`` and ``kept_bytes``: what is left of each text.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, the same text included. Texts are compared as UTF-8 bytes, as they are in the input;
    ``removed_spans`` holds the start and end of each removed run. A null text counts as empty.
    Repeated rows count as separate texts, so long ones are removed in full. All rows and
    columns are kept; columns already called ``removed_spans`` or ``kept_bytes`` are replaced.
    ``crowd`` bounds the differing surroundings of one anchor that a task sorts; it doesn't change
    the result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(0))
    rows = docs.select(number.alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    spans = broadcast_if_small(checkpointed(repeated_spans(rows, length, crowd)).withColumnsRenamed({"id": "__id", "hash": "__hash", "spans": "__spans"}))
    docs = docs.drop("removed_spans", "kept_bytes")
    joined = docs.join(spans, (number == F.col("__id")) & (F.xxhash64(text) == F.col("__hash")), "left")
    none = F.array().cast("array<struct<start: int, end: int>>")
    data = text.cast("binary")
    removed = F.coalesce("__spans", none)
    # The runs between removed spans: from each span's end (or the beginning) to the next start.
    ends = F.concat(F.array(F.lit(0)), F.col("removed_spans.end"))
    begins = F.concat(F.col("removed_spans.start"), F.array(F.octet_length(data)))
    pieces = F.transform(F.arrays_zip(ends.alias("a"), begins.alias("b")), lambda p: F.substring(data, p["a"] + 1, p["b"] - p["a"]))
    kept = F.aggregate(pieces, F.lit(b"").cast("binary"), lambda all_, piece: F.concat(all_, piece))
    return joined.withColumn("removed_spans", removed).withColumn("kept_bytes", kept).drop("__id", "__hash", "__spans")


@F.pandas_udf(StringType())
def whole_characters(data: pd.Series) -> pd.Series:
    """UTF-8 bytes as text, without the parts of characters that a removed span cut through."""
    return data.map(lambda b: bytes(b).decode("utf-8", "ignore"))
