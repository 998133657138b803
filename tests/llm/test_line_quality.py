"""Line-wise document quality, on texts made up for the tests."""

import itertools
import random

import numpy as np

from fleetstat.llm import line_quality
from fleetstat.llm.line_quality import FEATURES, Lines, blocks, measured


def test_marginals_equal_enumeration():
    """Probabilities over every assignment of states, for chains of different lengths."""
    random = np.random.default_rng(3)
    sizes = [3, 1, 5, 2, 5]
    text = np.repeat(np.arange(5), sizes)
    features = random.normal(size=(len(text), 2))
    weights, moves = random.normal(size=7), random.normal(size=(2, 2))
    lines = Lines(text, features, 5)
    got, pairs = np.empty(len(text)), np.zeros((2, 2))
    got[lines.order], got_pairs = lines.marginals(weights, moves)
    for place in range(5):
        own = np.vstack([np.zeros(2), features[text == place], np.zeros(2)])
        speak = [own[i] @ weights[:2] + own[i - 1] @ weights[2:4] + own[i + 1] @ weights[4:6] + weights[6] for i in range(1, len(own) - 1)]
        total, good = 0, np.zeros(len(speak))
        own_pairs = np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=len(speak)):
            p = np.exp(sum(s * x for s, x in zip(states, speak)) + sum(moves[a, b] for a, b in itertools.pairwise(states)))
            total += p
            good += p * np.array(states)
            for a, b in itertools.pairwise(states):
                own_pairs[a, b] += p
        assert np.allclose(got[text == place], good / total)
        pairs += own_pairs / total
    assert np.allclose(got_pairs, pairs)


def test_line_measures():
    texts = ["Big big big cat.\n\nA1 $$ é", "", "x" * 70_000 + "\nend"]
    text, length, features = (np.concatenate(c) for c in zip(*(measured(*b) for b in blocks(texts))))
    assert text.tolist() == [0, 0, 0, 1, 2, 2, 2] and length.tolist() == [16, 0, 8, 0, 65536, 4464, 3]
    first = dict(zip(FEATURES, features[0]))
    assert np.isclose(first["upper case"], 1 / 16) and np.isclose(first["white space"], 3 / 16)
    assert first["words repeated at once"] == 0.25 == first["words seen before in the line"] and first["ends a sentence"] == 1
    third = dict(zip(FEATURES, features[2]))
    assert (third["digits"], third["symbols"], third["words repeated at once"]) == (1 / 8, 2 / 8, 0)


def test_long_texts_are_measured_in_blocks(monkeypatch):
    texts = ["\n".join(f"Line {i} of text {t}." for i in range(40 * t)) for t in range(6)]
    whole = [np.concatenate(c) for c in zip(*(measured(*b) for b in blocks(texts)))]
    monkeypatch.setattr(line_quality, "BLOCK", 300)
    parts = [np.concatenate(c) for c in zip(*(measured(*b) for b in blocks(texts)))]
    assert all((a == b).all() for a, b in zip(whole, parts))


def made_up(seed, bad):
    """Invented prose; bad texts hold lines of shouting between ordinary ones."""
    pick = random.Random(seed)
    words = lambda n: " ".join(pick.choice(["river", "stone", "walks", "over", "the", "quiet"]) for _ in range(n))
    lines = [words(8).capitalize() + "." for _ in range(pick.randrange(1, 6))]
    if bad:
        lines[1:1] = [words(9).upper() + "!!! $$$" for _ in range(6)]
    return "\n".join(lines)


def test_learned_quality_on_held_out_texts(spark):
    rows = [(i, made_up(i, i % 4 == 0), "x", 0.5) for i in range(400)] + [(900, None, "x", 0.5), (None, "No id.", "x", 0.5), (901, "", "x", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, quality_score double").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(5, 1), (7, None), (None, 0)], "doc_id long, quality int")
    model = line_quality.train(docs, labels)
    scored = line_quality.score(docs, model)
    assert scored.columns == docs.columns
    got = {r["doc_id"]: r["quality_score"] for r in scored.collect()}
    assert len(got) == 403 and all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]
    assert all((got[i] >= 0.5) == (i % 4 != 0) for i in range(200, 400))
    few = line_quality.train(docs, labels, max_lines=150)
    assert sum((s >= 0.5) == (i % 4 != 0) for i, s in zip(range(400), few.score([r[1] for r in rows[:400]]))) > 380


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "Some text.")], "doc_id long, text string")
    model = line_quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["quality_score"] for r in line_quality.score(docs, model).collect()] == [0.5]
    assert line_quality.score(docs.limit(0), model).count() == 0
