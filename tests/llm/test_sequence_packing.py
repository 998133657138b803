"""Ids and padding of packed sequences, on texts and lengths made up for the tests."""

import os
import random

import numpy as np
import pytest

from fleetstat.llm import sequence_packing
from fleetstat.llm.byte_encoding import ByteEncoder


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    pick = random.Random(6)
    texts = [None, "", " ", "<|endoftext|> x<|endoftext|>\n\n y", "don't  stop\t\n now ", "日本語😀é" * 50]
    texts += ["".join(chr(pick.choice([32, 10, 48, 65, 97, 233, 0x3000, 0x1F600, pick.randrange(32, 0xD7FF)])) for _ in range(pick.randrange(80))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in sequence_packing.token_pieces(docs, tokenizer_path(), 64, 1).orderBy("id", "start").collect():
        ids = found.setdefault(r["id"], [])
        assert r["start"] == len(ids) and r["length"] == len(r["ids"]) // 4
        ids += np.frombuffer(r["ids"], "<u4").tolist()
    library = Tokenizer.from_file(tokenizer_path())
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    library.encode_special_tokens = True
    encoder = ByteEncoder(tokenizer_path())
    assert all(encoder.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids for t in texts if t)


@pytest.mark.parametrize("shortest, longest", [(1, 3), (9, 9), (161, 161), (1, 2048), (500, 700)])
def test_little_padding_at_any_length(shortest, longest):
    lengths = np.random.default_rng(8).integers(shortest, longest + 1, 20_000)
    counted = [sequence_packing.counted_length(int(n), 2048) for n in lengths]
    assert all(c >= n for c, n in zip(counted, lengths))
    histogram = np.bincount(counted, minlength=2049)
    plan = sequence_packing.plan_windows(histogram)
    used = np.zeros(2049, int)
    for times, way in plan:
        assert sum(n * length for length, n in way.items()) <= 2048
        for length, n in way.items():
            used[length] += times * n
    assert (used == histogram).all()
    fullest = 2048 // longest * longest / 2048 if shortest == longest else 1
    # Three lengths of 500 to 700 leave part of most windows free, however they are chosen.
    assert lengths.sum() / (2048 * sum(times for times, _ in plan)) > (0.85 if shortest == 500 else 0.95 * fullest)
