"""Fingerprints, classifiers and search on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlane.llm import imatch, language_id, topk_search, toxicity

WORDS = {"xx": ["kala", "kolu", "makki", "tuko"], "yy": ["zred", "zwint", "prez", "strin"]}


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages; "vilo" is an invented insult, toxic only beside "grona"."""
    draw, rows = random.Random(4), []
    for k in range(400):
        lang = ("xx", "yy")[k % 2]
        words = [draw.choice(WORDS[lang]) + draw.choice(["", "a", "en"]) for _ in range(draw.randint(5, 40))]
        both = k % 5 == 0
        words += ["vilo", "grona"] if both else [["vilo"], ["grona"], []][k % 3]
        draw.shuffle(words)
        rows.append((k, " ".join(words), lang, int(both), "clash"))
    rows += [(1000, None, "xx", 0, None), (1001, "", "yy", None, ""), (1002, "12 !!", None, 0, ""), (1003, "kala " * 30000, "xx", 0, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score string")


def test_languages(docs):
    model = language_id.fit_language_model(docs, F.col("doc_id") % 3 != 1)
    found = {r.doc_id: r for r in language_id.predict_language(docs, model).collect()}
    assert [found[k].lang_pred for k in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003].lang_pred == "xx"
    own = [r for r in docs.where("doc_id < 1000 and doc_id % 3 = 1").collect()]
    assert np.mean([found[r.doc_id].lang_pred == r.lang for r in own]) > 0.97
    share, _ = model.chances(["kala kolu makki tuko kolu " * 4 + "zred zwint prez strin prez " * 4])
    assert abs(share[0, 0] - 0.5) < 0.1


def test_number_signs_are_no_words():
    assert language_id.WORD.findall("² ½ ① 12 _ Ⅷ") == []
    assert language_id.WORD.findall("à la carte², 中文") == ["à", "la", "carte", "中文"]


def test_rare_languages_are_learnt_beside_copies(spark):
    """Made-up words: one text has thousands of copies, and one language few texts."""
    draw = random.Random(6)
    text = lambda lang: " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "a", "en"]) for _ in range(30))
    rows = [(text("xx"), "xx") for _ in range(3000)] + [(text("xx"), "xx")] * 3000 + [(text("yy"), "yy") for _ in range(3)]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.fit_language_model(table, F.lit(True), sample=40)
    assert model.languages == ["xx", "yy"]
    share, _ = model.chances([text("xx"), text("yy")])
    assert share.argmax(axis=1).tolist() == [0, 1]


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(1)
    score, change, start = draw.random((7, 2)), draw.random((2, 2)), draw.random(2)
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    ahead, back = language_id.forward_backward(score, first, start, change)
    chance = ahead * back
    chance /= chance.sum(axis=1, keepdims=True)
    want = np.zeros((7, 2))
    for path in np.ndindex(*[2] * 7):
        weight = 1.0
        for k, label in enumerate(path):
            weight *= score[k, label] * (start[label] if first[k] else change[path[k - 1], label])
        for k, label in enumerate(path):
            want[k, label] += weight
    assert np.allclose(chance, want / want.sum(axis=1, keepdims=True))


def test_toxicity_learns_a_pair_of_terms(docs):
    labels = docs.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.drop("toxic"), labels, F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    own = [r for r in docs.where("doc_id < 1000 and doc_id % 4 = 2").collect()]
    assert np.mean([found[r.doc_id].predicted == r.toxic for r in own]) > 0.9
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == docs.count()
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_fingerprints(docs):
    lexicon = imatch.build_lexicon(docs, rarest=0.001, commonest=0.9)
    rows = imatch.edit_robustness(docs, lexicon).orderBy(F.desc("doc_id")).collect()
    texts = [r.text or "" for r in docs.orderBy(F.desc("doc_id")).collect()]
    for k, row in enumerate(rows):
        text, other = texts[k], texts[(k + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == lexicon.fingerprint(text) and row.edited_fingerprint == lexicon.fingerprint(edited)
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1


def test_copies_keep_their_terms_in_the_lexicon(spark):
    """Made-up words: a third of the documents are copies of one text, half of them with a word changed."""
    draw = random.Random(8)
    pick = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    copied = pick(600)
    rows = [(k, " ".join(pick(60))) for k in range(200)]
    rows += [(1000 + k, " ".join([*copied[:300], f"typo{k}" if k % 2 else copied[300], *copied[301:]])) for k in range(100)]
    lexicon = imatch.build_lexicon(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(set(copied) & lexicon.subsets.keys()) > 0.9 * len(set(copied))


def test_top_k(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (900, 8))
    vectors[100:300] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5020, [1, 2]), (None, [1] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = topk_search.top_k(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    ids = [k for k, v in rows if k is not None and v is not None]
    full = np.array([v + [0] * (8 - len(v)) for k, v in rows if k is not None and v is not None])
    want = []
    for at, query in enumerate(ids):
        if query % 20 == 0:
            scores = full @ full[at]
            best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:7]
            want += [(query, rank + 1, ids[k], scores[k]) for rank, k in enumerate(best)]
    assert [tuple(r) for r in found] == want


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert language_id.predict_language(none, language_id.fit_language_model(none, F.lit(True))).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none.drop("toxic"), none, F.lit(True))).count() == 0
    assert imatch.edit_robustness(none, imatch.build_lexicon(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<long>")
    assert topk_search.top_k(vectors, F.lit(True)).count() == 0
