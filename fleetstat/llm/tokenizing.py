"""Exact encoding through a memo of the pieces between white space.

Byte-pair merges never cross white space, so a text's ids are the ids of its pieces in order.
A worker process keeps the ids of pieces it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np

#: Unicode white space as the tokenizer's own patterns read it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of other characters with the one space before it, or white space by itself.
PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Pieces remembered by one worker process before its memo starts afresh.
MEMO_PIECES = 1_000_000


class PieceMemo(dict):
    """Piece of text -> its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        with open(path, encoding="utf-8") as file:
            added = [t["content"] for t in json.load(file)["added_tokens"]]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def learn(self, pieces: set[str]) -> None:
        """Encodes the pieces not met before, in one batch."""
        if len(self) > MEMO_PIECES:
            self.clear()
        new = [p for p in pieces if p not in self]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[piece] = array("I", found.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        split = [PIECE.findall(t) for t in texts]
        self.learn(set().union(*split))
        get = self.__getitem__
        # Special tokens written out in a text may touch white space; such texts go in whole.
        return [
            self.whole(t) if self.added.search(t) else b"".join(map(get, pieces)) for t, pieces in zip(texts, split)
        ]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_memos: dict[str, PieceMemo] = {}


def piece_memo(path: str) -> PieceMemo:
    """This process's memo for the tokenizer file at ``path``."""
    if path not in _memos:
        _memos[path] = PieceMemo(path)
    return _memos[path]
