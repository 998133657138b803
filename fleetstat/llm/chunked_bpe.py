"""Byte-pair encoding and decoding that reuses content-defined chunks.

A rolling hash cuts texts where their content says so, so equal passages give equal chunks
wherever they stand. A worker encodes each distinct chunk once and reuses its ids in every
document. Where two chunks meet, the pieces around the cut are encoded anew, over a growing
span, until they agree with the pieces that the next chunk already has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.llm.tokenizing import PIECE, PieceMemo, piece_memo

#: Characters in the rolling hash, and the mean distance of cuts (a power of two).
WINDOW, MEAN_CHUNK = 16, 512
#: Chunks remembered by one worker process before its store starts afresh.
MEMO_CHUNKS = 40_000
#: Documents and characters encoded together; bounds a task's memory.
BATCH_DOCS, BATCH_CHARS = 500, 4_000_000

#: First two pieces, ids from the second piece to the last but one, last piece.
Chunk = tuple[str, str, bytes, str]


def cut(text: str) -> list[str]:
    """The chunks of a text; they depend only on the characters around each cut."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolled, span, factor = codes, 1, 2654435761
    while span < WINDOW and len(rolled) > span:
        rolled = rolled[span:] + rolled[:-span] * np.uint32(factor)
        factor, span = factor * factor % 2**32, span * 2
    if span < WINDOW:
        return [text] if text else []
    ends = (np.flatnonzero(rolled >> np.uint32(32 - MEAN_CHUNK.bit_length() + 1) == 0) + WINDOW).tolist()
    edges = [0, *ends] if ends and ends[-1] == len(text) else [0, *ends, len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


class ChunkStore:
    """Encoded chunks of one worker process."""

    def __init__(self, memo: PieceMemo):
        self.memo, self.chunks = memo, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.chunks) > MEMO_CHUNKS:
            self.chunks.clear()
        cuts = [[] if self.memo.added.search(t) else cut(t) for t in texts]
        new = {c: PIECE.findall(c) for c in set().union(*cuts) if c not in self.chunks}
        self.memo.learn(set().union(*new.values()))
        get = self.memo.__getitem__
        for chunk, pieces in new.items():
            if len(pieces) > 3:
                self.chunks[chunk] = pieces[0], pieces[1], b"".join(map(get, pieces[1:-1])), pieces[-1]
            else:
                self.chunks[chunk] = None
        return [self.join(c) if c else self.memo.whole(t) for t, c in zip(texts, cuts)]

    def pieces(self, text: str) -> tuple[list[bytes], str]:
        """The ids of all pieces but the last, and the last, which what follows may extend."""
        *done, last = PIECE.findall(text)
        self.memo.learn(set(done))
        return [self.memo[p] for p in done], last

    def join(self, chunks: list[str]) -> bytes:
        """Ids of the chunks' text, repaired where they meet."""
        found, open_piece = [], ""
        for chunk in chunks:
            known: Chunk | None = self.chunks[chunk]
            if known:
                first, second, ids, last = known
                *joint, end = PIECE.findall(open_piece + first + second)
                if end == second:  # from here on the chunk's own pieces hold
                    self.memo.learn(set(joint))
                    found += [*(self.memo[p] for p in joint), ids]
                    open_piece = last
                    continue
            more, open_piece = self.pieces(open_piece + chunk)
            found += more
        self.memo.learn({open_piece})
        return b"".join([*found, self.memo[open_piece]])


_stores: dict[str, ChunkStore] = {}


def batches_of(ids: list, texts: list[str]) -> Iterator[tuple[list, list[str]]]:
    """Consecutive parts of bounded size."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and (i - start >= BATCH_DOCS or chars + len(text) > BATCH_CHARS):
            yield ids[start:i], texts[start:i]
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield ids[start:], texts[start:]


def encode_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids array<int>, decoded)`` for every row.

    ``tokenizer`` is a tokenizer file that every executor can read. The ids equal those of the
    tokenizer for the whole text, without special tokens added; ``decoded`` is its decoding of
    them, special tokens included. Only tokenizers that never merge across white space fit. A null text counts as empty (no ids, empty decoding).
    Rows with null or repeated ids are encoded like any other; other columns are ignored.
    """

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = piece_memo(tokenizer)
        store = _stores.setdefault(tokenizer, ChunkStore(memo))
        for part in parts:
            for ids, texts in batches_of(part["id"].to_pylist(), part["text"].to_pylist()):
                tokens = [np.frombuffer(b, "<i4") for b in store.encode(texts)]
                decoded = memo.tokenizer.decode_batch([t.tolist() for t in tokens], skip_special_tokens=False)
                ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
                yield pa.record_batch([pa.array(ids, pa.int64()), lists, pa.array(decoded)], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, "id long, ids array<int>, decoded string")
