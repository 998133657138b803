"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

import os
import random

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, kept_bytes int, removed_spans int"


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice("river stone walk quiet light garden early paper window train".split()) + str(pick.randrange(400)) for _ in range(words))


def test_every_stage_does_its_part(spark, scratch):
    insult = "you are a worthless grubnik and everyone hates you"  # an invented insult
    texts = {i: prose(i) for i in range(120)} | {i: f"{prose(i, 20)} {insult} {prose(-i, 20)}" for i in range(200, 260)}
    texts |= {300: prose(5), 301: None, 302: "", 303: prose(7) + " extra"}
    notice = "The same long notice stands in both of these texts, word for word. " * 4
    texts |= {310: f"{prose(310)} {notice}", 311: f"{prose(311)} {notice}"}
    rows = [(i, t, "en", "made up", len(t or ""), "own", i, 7) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    labels = [(i, 1, int(i >= 200)) for i in texts if i < 110 or 200 <= i < 250]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))

    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).cache()
        seen[name] = docs
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
            assert all((r["toxicity"], r["kept_bytes"], r["removed_spans"]) == ("own", r["doc_id"], 7) for r in docs.collect())
    kept = {name: {r["doc_id"] for r in df.select("doc_id").collect()} for name, df in seen.items()}
    clean = {i for i in texts if not 200 <= i < 260}
    assert kept["toxicity"] == clean
    assert kept["exact_dedup"] == clean - {5, 301}  # of equal texts the largest id stays
    assert kept["exact_dedup"] - kept["near_dedup"] <= {303, 7} and len(kept["near_dedup"]) >= len(clean) - 3
    left = {r["doc_id"]: r["text"] for r in seen["repeated_passages"].collect()}
    assert kept["repeated_passages"] == kept["near_dedup"]
    assert "same long notice" not in left[310] + left[311] and left[310].startswith(prose(310)[:300]) and left[1] == texts[1]
    pieces = seen["packing"].collect()
    assert kept["packing"] == kept["near_dedup"] and all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in pieces)
