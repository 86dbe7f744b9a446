"""Word languages by forward-backward. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from termweight.llm.text import text_blocks
from termweight.llm.word_languages import Chains, predict_languages, train_language_model

SYLLABLES = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["eau", "oi", "que", "é"]}


def text(lang, words, rng):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    emission, jump = rng.random((5, 3)), rng.random((3, 3))
    result = Chains(np.array([0, 2]), np.array([2, 5])).forward_backward(emission, jump)[2]
    for start, end in ((0, 2), (2, 5)):
        total = np.zeros((end - start, 3))
        for path in itertools.product(range(3), repeat=end - start):
            chance = np.prod([emission[start + t, k] for t, k in enumerate(path)])
            chance *= np.prod([jump[a, b] for a, b in zip(path, path[1:])])
            for t, k in enumerate(path):
                total[t, k] += chance
        np.testing.assert_allclose(result[start:end], total / total.sum(axis=1, keepdims=True))


def test_documents_and_switched_words_are_labelled(spark):
    rng = random.Random(1)
    rows = [(i, text(lang, 60, rng), lang) for i, lang in enumerate(sorted(SYLLABLES) * 40)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 ?!", "cc"), (903, "ka", None), (None, rows[0][1], "aa"),
           (904, text("bb", 30000, rng), None), rows[1]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 4 > 0"))
    result = predict_languages(docs, model).collect()
    assert len(result) == len(rows) + len(odd)
    found = {r.doc_id: r for r in result}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert [found[i].lang_pred for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in result)

    switched = text("aa", 12, rng) + " " + text("cc", 12, rng)
    _, block = next(text_blocks(pa.array([switched])))
    labels = [model.languages[k] for k in model.label(block)[0].argmax(axis=1)]
    assert sum(a == b for a, b in zip(labels, ["aa"] * 12 + ["cc"] * 12)) >= 22


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "ka to")], "doc_id long, text string").selectExpr("*", "string(null) as lang")
    model = train_language_model(docs)
    assert [r.lang_pred for r in predict_languages(docs, model).collect()] == ["und"]
    assert predict_languages(docs.limit(0), model).count() == 0


def test_short_texts_teach_too(spark):
    rng = random.Random(5)
    rows = [(i, text(lang, 6, rng), lang) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs, train_language_model(docs.where("doc_id % 4 > 0"))).collect()}
    assert sum(found[i] == lang for i, _, lang in rows) >= 0.98 * len(rows)
