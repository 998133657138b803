"""Alignment of two tokenizers against a pairwise comparison of all tokens, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from fleetstat.llm import tokenizer_alignment
from fleetstat.llm.byte_encoding import ByteEncoder, byte_of_characters
from fleetstat.llm.queries import aligned_tokens

TEXTS = [
    "The quick brown fox", "", None, " ", "  two  spaces ", "tabs\tand\nlines\n\n", "<|endoftext|> is plain, <s> too</s>", "naïve Straße 日本語 😀",
    "a lower one eighth block ▁ reads as a space", "The quick brown fox", "x" * 500, "1234567 89 3.14", " lead", "é combined é", "\x00 nul",
]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    return TEXTS + ["".join(pick.choice(["the ", "token", "izer", " ", "ß", ".\n", "un", "like", "ly "]) for _ in range(60)) for _ in range(30)]


def brute_force(texts):
    """Rows of the query, from every pair of tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(files()[0])
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    byte_of = byte_of_characters()
    rows, counts = [], Counter()
    for text in texts:
        a = plain.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in plain.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows.append(None)
            continue
        a_ends, b_ends = (np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_bytes, b_bytes))
        links = [
            (x, y) for x, e, t in zip(a, a_ends, a_bytes) for y, f, u in zip(b, b_ends, b_bytes) if max(e - len(t), f - len(u)) < min(e, f)
        ]
        groups, last = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if last < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))))
            last = end
        rows.append((len(a), len(b), groups, links))
        counts.update(set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (0, 0, 0, 0, 0, 0, "") if row is None else
        (row[0], row[1], len(row[2]), len(row[3]), sum(counts[p] == best[p[0]] for p in row[3]), sum(counts[p] for p in row[3]),
         hashlib.sha256(";".join(row[2]).encode()).hexdigest())
        for row in rows
    ]


def test_alignment_equals_brute_force(spark, tmp_path, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, groups string, a int").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in aligned_tokens(spark, str(tmp_path)).collect())
    want = brute_force(texts)
    assert got == [(i, *row) for i, row in enumerate(want)]
    assert sum(row[0] == 0 for row in want) == 3  # null, empty, and the block that reads as a space


def test_rare_pairs_are_joined(spark, texts):
    docs = spark.createDataFrame([(i % 20, t) for i, t in enumerate(texts)] + [(None, "The quick brown fox")], "doc_id long, text string")
    aligned = tokenizer_alignment.alignments(docs, *files())
    results = [sorted(tokenizer_alignment.link_scores(aligned, frequent).collect(), key=str) for frequent in (10_000, 40, 0)]
    assert results[0] == results[1] == results[2] and len(results[0]) == len(texts) + 1


def test_windows_are_learned_anew_when_forgotten(texts):
    aligner = tokenizer_alignment.Aligner(*files())
    first = [aligner.align(t)[:5] for t in texts]
    aligner.forget()
    assert [aligner.align(t)[:5] for t in reversed(texts)] == first[::-1]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenizer_alignment.link_scores(tokenizer_alignment.alignments(docs, *files())).count() == 0


def test_only_plain_byte_level_files_are_taken():
    with pytest.raises(ValueError, match="byte-level"):
        ByteEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
