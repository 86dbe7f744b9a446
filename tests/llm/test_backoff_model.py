"""Backoff scores against a dictionary model. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from termweight.llm import backoff_model
from termweight.llm.backoff_model import SPARE_COUNT, TOP_DISCOUNTED, good_turing, score_texts

START, END = "<s>", "</s>"


def tokens(text):
    return (text or "").lower().split() + [END]


class DictionaryModel:
    """The same model written out over Python dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            words = tokens(text)
            self.words.update(words)
            self.pairs.update(zip([START] + words, words))
        self.total, self.context = sum(self.words.values()), Counter(self.words)
        self.context[START] = len(texts)
        low = lambda counts: [sum(c == r for c in counts.values()) for r in range(1, TOP_DISCOUNTED + 2)]
        self.factors = [good_turing(low(self.words)), good_turing(low(self.pairs))]

    def kept(self, level, count):
        return count * self.factors[level][min(count, TOP_DISCOUNTED + 1)]

    def word(self, word):
        if word in self.words:
            return self.kept(0, self.words[word]) / (self.total + SPARE_COUNT)
        return 1 - sum(self.word(w) for w in self.words)

    def chance(self, before, word):
        if self.pairs[before, word]:
            return self.kept(1, self.pairs[before, word]) / (self.context[before] + SPARE_COUNT)
        if not self.context[before]:
            return self.word(word)
        seen = [w for b, w in self.pairs if b == before and self.pairs[b, w]]
        rest = 1 - sum(self.chance(before, w) for w in seen)
        return rest / (1 - sum(self.word(w) for w in seen)) * self.word(word)


def test_scores_equal_a_dictionary_model_that_sums_to_one(spark, monkeypatch):
    monkeypatch.setattr(backoff_model, "BLOCK_BYTES", 600)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)] + ["Été", "X"]
    texts = [" ".join(rng.choice(words[:rng.randint(2, 32)]) for _ in range(rng.randint(1, 25))) for _ in range(80)]
    texts += [None, "", "never seen before", "X x", texts[0]]
    rows = [(i, t, i % 4 == 0, 1.0) for i, t in enumerate(texts)] + [(None, "w1 new", True, 1.0)]
    model = DictionaryModel([t for _, t, held, _ in rows if not held])
    for before in [START, "w1", "x", "unknown"]:
        assert sum(model.chance(before, w) for w in [*model.words, "unknown"]) == pytest.approx(1)
    result = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score double")).collect()
    assert len(result) == len(rows)
    by_id = {r.doc_id: r for r in result}
    for i, text, held, _ in rows:
        own, r = tokens(text), by_id[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held, len(own), sum(w in model.words for w in own), model.total)
        assert r.score == pytest.approx(sum(math.log10(model.chance(b, w)) for b, w in zip([START] + own, own)))
        assert r.base_score == pytest.approx(sum(
            math.log10((model.words[w] + 0.1) / (model.total + 0.1 * (len(model.words) + 1))) for w in own))


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
