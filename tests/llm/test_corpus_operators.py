"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetstat.llm import (
    chunked_bpe,
    exact_dedup,
    language_id,
    page_text,
    ppm_scoring,
    repeated_passages,
    sequence_packing,
    simhash_dedup,
    toxicity,
    vector_dedup,
)
from fleetstat.llm.suffix_sorting import suffix_array

#: The columns after ``text`` are there to clash with names that operators use themselves.
DOCS = "doc_id long, text string, id string, hash string, n long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa été Straße".split()


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None) for i, t in texts], DOCS)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


ODD = [(0, None), (1, ""), (2, "  "), (3, prose(1, 60)), (4, prose(1, 60)), (4, prose(1, 60)), (None, "no id"),
       (5, prose(2, 3000)), (6, "one"), (7, prose(1, 59) + " other"), (8, "<|endoftext|>  two  \n\n spaces\tté"), (9, "a" * 3000)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def components(ids, near):
    parent = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if near(a, b):
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = {k: new if v == old else v for k, v in parent.items()}
    return parent


def test_exact_duplicates(spark):
    rows = {(r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_classes(docs(spark, ODD), keep="largest").collect()}
    assert {(0, 1, 2, False), (1, 1, 2, True), (3, 4, 3, False), (4, 4, 3, True), (None, None, 1, True)} <= rows
    left = exact_dedup.drop_exact_duplicates(docs(spark, ODD))
    assert left.columns == ["doc_id", "text", "id", "hash", "n"]
    assert sorted(r["doc_id"] for r in left.where("doc_id IS NOT NULL").collect()) == [0, 2, 3, 5, 6, 7, 8, 9]


def test_texts_with_colliding_hashes_stay_apart(spark):
    table = docs(spark, [(1, "a"), (2, "b"), (3, "a"), (4, "c"), (5, "b")])
    found = exact_dedup.duplicate_classes(table, hash_of=lambda text: F.lit(b"same"))
    assert sorted((r["id"], r["keep_id"]) for r in found.collect()) == [(1, 1), (2, 2), (3, 1), (4, 4), (5, 2)]


def test_near_duplicates_equal_brute_force(spark):
    rows = [(i, t) for i, t in ODD if i is not None] + [(20 + i, prose(2, 3000).replace("alpha1 ", "alpha2 ", i)) for i in range(12)]
    prints = {i: simhash_dedup.fingerprint(t, 4) % 2**64 for i, t in rows}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash_dedup.near_duplicate_groups(docs(spark, rows)).collect()
    assert {(r["id"], r["component_id"]) for r in got} == set(want.items()) and len(got) == len(rows)
    assert simhash_dedup.drop_near_duplicates(docs(spark, rows)).count() == len(set(want.values()))


@given(st.lists(st.integers(1, 4), max_size=60))
@settings(max_examples=300, deadline=None)
def test_suffix_array(symbols):
    symbols = [*symbols, 0]
    assert suffix_array(np.array(symbols)) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeated_passages_equal_brute_force(spark):
    pick, length = random.Random(5), 12
    rows = [(i, "".join(pick.choice("abé ") for _ in range(pick.randrange(90)))) for i in range(60)] + ODD[:8]
    data = [(t or "").encode() for _, t in rows]
    seen = {}
    for text in data:
        for at in range(len(text) - length + 1):
            seen[text[at : at + length]] = seen.get(text[at : at + length], 0) + 1
    want = []
    for (key, _), text in zip(rows, data):
        gone = {at + i for at in range(len(text) - length + 1) if seen[text[at : at + length]] > 1 for i in range(length)}
        want.append((str(key), bytes(b for i, b in enumerate(text) if i not in gone)))
    got = repeated_passages.remove_repeated(docs(spark, rows), length).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept_bytes"])) for r in got) == sorted(want)


def test_no_task_gathers_a_crowded_passage(spark, monkeypatch):
    """One passage in every text, each time with other text around it; some of that repeats too."""
    shared, length, sizes = "The same notice stands here.", 36, []
    rows = [(i, f"{prose(i, 6)} {shared} {prose(i // 2 if i % 5 == 0 else i, 6)}") for i in range(60)]
    rows += [(60 + i, f"{i} tail {shared} and on it goes {i}") for i in range(8)]
    whole = repeated_passages.sorted_repeats

    def watched(parts, length):
        sizes.append(parts.groupBy("key", "core").count().agg(F.max("count")).first()[0] or 0)
        return whole(parts, length)

    monkeypatch.setattr(repeated_passages, "sorted_repeats", watched)
    found = [
        {r["doc_id"]: (r["removed_spans"], bytes(r["kept_bytes"])) for r in repeated_passages.remove_repeated(docs(spark, rows), length, crowd=crowd).collect()}
        for crowd in (1000, 10, 0)
    ]
    assert found[0] == found[1] == found[2] and any(spans for spans, _ in found[0].values())
    assert sizes[0] > 10 >= sizes[1] and sizes[2] == 0


def test_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        whole = Tokenizer.from_file(tokenizer(name))
        for row in chunked_bpe.encode_decode(docs(spark, ODD[4:]), tokenizer(name)).collect():
            text = next(t for i, t in ODD[4:] if i == row["id"])
            assert row["ids"] == whole.encode(text, add_special_tokens=False).ids
            assert row["decoded"] == whole.decode(row["ids"], skip_special_tokens=False)


def test_packing_places_every_token_once(spark):
    pieces = sequence_packing.token_pieces(docs(spark, ODD), tokenizer("byte_bpe_50k.json"), 256, 1)
    rows = sequence_packing.pack(pieces, 256).collect()
    ends, tokens = {}, 0
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
        tokens += row["length"]
    assert max(ends.values()) <= 256 and tokens == sum(r["doc_tokens"] for r in rows if r["start"] == 0)


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((6, 24))
    vectors = [(centres[i % 6] + 0.09 * random_.standard_normal(24)).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(90, vectors[3], 1), (91, [2 * x for x in vectors[3]], 1)]
    odd = [(92, None, 1), (93, [0.0] * 24, 1), (94, [float("nan")] * 24, 1), (95, vectors[3], None), (96, [], 1), (97, [None] * 24, 1)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: l for i, _, l in rows}
    near = lambda a, b: a != b and label[a] == label[b] and float(units[a] @ units[b]) >= 0.98
    want = components(units, near)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert got == {i: (sum(near(i, j) for j in units), want[i]) for i in units} | {i: (0, i) for i, _, _ in odd}
    assert sum(n for n, _ in got.values()) > 50


def test_page_text_without_the_template(spark):
    def page(i, tail="</article><footer>&copy; site</footer></body></html>"):
        return (f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li>Home</ul></nav><!-- x -->"
                f"<div class='ad'>Buy {i}</div><article><h1>Title {i}</h1><p>R&amp;D  is\n <b>{i}<br>fine.<p>Follow us</p>"
                f"<section class='comments'>nice {i}</section>{tail}")

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(6)] + [(6, None, None), (7, "odd", page(7, ""))]
    got = {r["id"]: r["text"] for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nR&D is {i} fine." for i in range(6)} | {6: "", 7: "Title 7\nR&D is 7 fine.\nFollow us"}


def test_page_text_inside_elements_with_an_asides_name(spark):
    """Made-up pages whose body, wrapper or article has a name that also marks asides."""
    frames = {
        "body": "<body class='has-sidebar'><article>{}</article>{}</body>",
        "article": "<body><article class='post social-share'>{}</article>{}</body>",
        "wrapper": "<body><div class='with-sidebar'><article>{}</article>{}</div></body>",
        "main": "<body><main id='search-page'>{}</main>{}</body>",
        "plain": "<body><div class='widget'><p>{}</div>{}</body>",
    }
    aside = "<div class='related'>More</div>"
    rows = [(i, f"http://{name}.example/{i}", frame.format(f"<p>{prose(i, 9)}<div class='comments'>nice</div>", aside)) for name, frame in frames.items() for i in range(3)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["url"]: r["text"] for r in got} == {url: prose(i, 9) for i, url, _ in rows}


def test_page_text_of_near_copies_does_not_depend_on_their_number(spark):
    """Made-up hosts of 2 to 7 pages: the same article under other titles, or other articles with one notice."""
    copy = lambda i: (f"Title {i}", prose(1, 40), prose(2, 9), prose(2, 9))
    other = lambda i: (f"Title {i}", prose(i, 40), "Follow us")
    rows = [(i, f"http://{kind}{n}.example/{i}", parts(i)) for kind, parts in (("copy", copy), ("other", other)) for n in (2, 4, 5, 7) for i in range(n)]
    pages = [(i, url, "<body><article><p>" + "<p>".join(parts) + "</article></body>") for i, url, parts in rows]
    got = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["url"]: r["text"] for r in got} == {url: "\n".join(p for p in parts if p != "Follow us") for _, url, parts in rows}


def test_page_text_keeps_the_article_beside_a_deviating_page(spark):
    """Made-up hosts of 2 to 20 pages with an unnamed menu, a heading on every page, and one error page."""
    article = lambda i: f"<h1>Title {i}</h1><p title='a > b'>{prose(i, 30)}</p><h2>Conclusion</h2><p>{prose(i + 50, 20)}</p><p>Follow us</p>"
    rows = [(i, f"http://h{n}.example/{i}", f"<!DOCTYPE html><body><div>Home Contact Shop</div><div><section>{article(i)}</section></div></body>") for n in (2, 6, 20) for i in range(n)]
    errors = [(99, f"http://h{n}.example/lost", "<body><p>Not found</p></body>") for n in (2, 6, 20)]
    got = page_text.extract(spark.createDataFrame(rows + errors, "page_id long, url string, html string")).collect()
    want = {url: f"Title {i}\n{prose(i, 30)}\nConclusion\n{prose(i + 50, 20)}" for i, url, _ in rows}
    assert {r["url"]: r["text"] for r in got} == want | {url: "Not found" for _, url, _ in errors}


def test_languages_of_unseen_words(spark):
    rows = [(f"the {w}ing and {w}ly", "en") for w in ("walk", "talk", "deep", "slow")] * 3 + [(f"die {w}ung und {w}keit", "de") for w in ("heiz", "eitel", "les", "wend")] * 3
    model = language_id.train(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    got = {r["id"]: r["lang_pred"] for r in language_id.predict(docs(spark, [(1, "jumping"), (2, "Rechnung"), (3, "12 !"), (4, None), (5, "² ½ Ⅷ")]), model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def likeliest_language(text, training):
    """Plain version of the prediction: ``(language, share of the likelihood)``."""
    langs = sorted({lang for _, lang in training})
    words = {lang: Counter(w for t, own in training if own == lang for w in re.findall(r"[^\W\d_]+", t.lower())) for lang in langs}
    pieces = {lang: Counter(g for w in words[lang] for g in language_id.grams(w)) for lang in langs}

    def log(term, counts, same):
        every = {t for c in counts.values() for t in c if same(t)}
        return np.array([np.log((c[term] + 0.5) / sum(c[t] + 0.5 for t in every)) for c in counts.values()])

    total = np.zeros(len(langs))
    for word in re.findall(r"[^\W\d_]+", (text or "").lower()):
        if any(word in c for c in words.values()):
            total += log(word, words, lambda t: True)
            continue
        for k in range(5, 0, -1):
            if found := [g for g in language_id.grams(word) if len(g) == k and any(g in c for c in pieces.values())]:
                total += np.mean([log(g, pieces, lambda t: len(t) == k) for g in found], axis=0)
                break
    return langs[int(total.argmax())], 1 / np.exp(total - total.max()).sum()


def test_languages_equal_brute_force_for_any_size_of_the_local_tables(spark):
    training = [("the cat sat on the mat", "en"), ("die Katze saß auf der Matte", "de"), ("le chat était assis", "fr"), ("the dog", "en")]
    texts = [(1, "the cats sat"), (2, "die katzen saßen"), (3, "chats assis chats"), (4, "zzz ж"), (5, "cat Katze chat"), (6, "a"), (None, "dog"), (6, "a")]
    rows = spark.createDataFrame(training, "text string, lang string")
    for limit in (0, 3, 1000):
        got = language_id.predict(docs(spark, texts), language_id.train(rows, limit, limit)).collect()
        want = [(i, *likeliest_language(t, training)) for i, t in texts]
        key = lambda r: (r[0] or 0, r[1])
        assert [(r[0], r[1], round(r[2], 6)) for r in sorted(got, key=key)] == [(i, lang, round(p, 6)) for i, lang, p in sorted(want, key=key)]


def test_toxicity_ignores_which_group_is_named(spark):
    """Invented labels in which one group is named more often in toxic texts."""
    rows = [(i, f"{'women' if i % 4 else 'men'} are awful {prose(i, 5)}" if i % 2 else f"{'men' if i % 4 else 'women'} came by {prose(i, 5)}", i % 2) for i in range(200)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    model = toxicity.train(docs(spark, [r[:2] for r in rows]), labels, penalty=20.0)
    score = lambda text: model.score(set(toxicity.WORD.findall(text)), {})
    assert score("awful") > 0.5 > score("came by")
    assert abs(score("women came by") - score("men came by")) < 0.05
    assert toxicity.score(docs(spark, ODD), model).count() == len(ODD)


def test_toxicity_counts_repeated_words(spark):
    """Invented labels: a word that clean texts hold once stands several times in toxic ones."""
    rows = [(i, f"{'grobian ' * (4 if i % 2 else 1)}{prose(i, 5)}", i % 2) for i in range(200)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    model = toxicity.train(docs(spark, [r[:2] for r in rows]), labels)
    found = toxicity.score(docs(spark, [(i, "grobian " * (4 if i % 2 else 1) + prose(i, 5)) for i in range(500, 520)]), model).collect()
    assert all((r["toxicity"] > 0.5) == r["doc_id"] % 2 for r in found)


def test_model_probabilities_sum_to_one():
    codes, _ = ppm_scoring.contexts([ppm_scoring.words_of(t or "") for _, t in ODD[:8]])
    found, counts = np.unique(codes, return_counts=True)
    model = ppm_scoring.PpmModel(found, counts.astype(float))
    for code in (*found[::40], np.uint64(0)):
        every = (code & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert np.isclose((10 ** model.log10(every)).sum(), 1)


def test_language_model_scores(spark):
    training = [(100 + i, prose(i, 80)) for i in range(20)]
    got = {r["id"]: r for r in ppm_scoring.score(docs(spark, [(1, prose(3, 80)), (2, prose(3, 80)[::-1]), (3, None), *training]), F.col("doc_id") >= 100, common_words=20).collect()}
    assert got[1]["score"] > got[2]["score"] and got[1]["n_known"] == 81 and got[3]["n_tokens"] == 1
    counts = {}
    for _, text in training:
        for word in [*text.encode().lower().split(), b"end"]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = sum(np.log10((counts[w] + 0.5) / total) for w in [*prose(3, 80).encode().lower().split(), b"end"])
    assert np.isclose(got[1]["base_score"], want)


def test_language_model_scores_equal_one_whole_model(spark):
    training, odd = [prose(i, 80) for i in range(20)], [(1, prose(3, 80)), (2, prose(90, 50)[::-1]), (3, None), (4, ""), (4, "\u00df" * 300), (5, prose(91, 2000))]
    found, counts = np.unique(ppm_scoring.contexts([ppm_scoring.words_of(t) for t in training])[0], return_counts=True)
    model = ppm_scoring.PpmModel(found, counts.astype(float))
    rows = [*odd, *enumerate(training, 100)]
    want = sorted((i, float(model.log10(ppm_scoring.contexts([ppm_scoring.words_of(t or "")])[0]).sum())) for i, t in rows)
    for common in (0, 100, 10**6):
        scored = ppm_scoring.score(docs(spark, rows), F.col("doc_id") >= 100, common_codes=common)
        got = sorted((r["id"], r["score"]) for r in scored.collect())
        assert [i for i, _ in got] == [i for i, _ in want] and np.allclose([x for _, x in got], [x for _, x in want])


def test_empty_tables(spark):
    none = docs(spark, [])
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash_dedup.near_duplicate_groups(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0
    assert chunked_bpe.encode_decode(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert sequence_packing.pack(sequence_packing.token_pieces(none, tokenizer("byte_bpe_50k.json"), 64, 1), 64).count() == 0
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert page_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert language_id.predict(none, language_id.train(spark.createDataFrame([], "text string, lang string"))).count() == 0
    assert toxicity.score(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    assert ppm_scoring.score(none, F.lit(True)).count() == 0
