"""Fast exact encoding with byte-level BPE files of the ``tokenizers`` library."""

from __future__ import annotations

import json

import numpy as np

#: The pattern by which these tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_characters() -> dict[str, int]:
    """The byte that each character of a token stands for.

    Printable bytes stand for themselves; the others follow in order from character 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Encodes whole texts to the ids that the library itself gives.

    ``bytes`` holds the bytes of each id. Only files with the plain byte-level split, no normalizer and
    special tokens that match exactly are taken.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        if any(t[flag] for t in parts["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path} has special tokens that don't match exactly")
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        byte_of = byte_of_characters()
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.bytes = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit numbers; special tokens written out in it are plain text."""
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def encode_with_special(self, text: str) -> np.ndarray:
        """Like ``encode``, but special tokens written out in a text get their own ids."""
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype("<u4", copy=False)


_encoders: dict[str, ByteEncoder] = {}


def byte_encoder(path: str) -> ByteEncoder:
    """This process's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = ByteEncoder(path)
    return _encoders[path]
