"""Ranked search against a plain computation over all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from termweight.llm import lexical_search as module
from termweight.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(TERM.findall(lowered))


def expected(docs, queries, k):
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    n_docs, occurrences = len(held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    result = []
    asked = {}
    for item, text in set(queries):
        if item is not None:
            asked[item] = asked.get(item, Counter()) + terms(text)
    for item, query in asked.items():
        scores = []
        for i, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // occurrences
            scores.append((-sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t, times in query.items() if counts[t]), i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(result)


@pytest.mark.parametrize("query_cells", [500_000, 40])
def test_results_equal_brute_force_with_ties_common_words_and_odd_rows(spark, monkeypatch, query_cells):
    monkeypatch.setattr(module, "QUERY_CELLS", query_cells)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["École", "été", "漢字", "X1y", "don't"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))) for i in range(3000)]
    docs += [(5000 + i, "w7 w8 rare") for i in range(40)]
    docs += [(6001, None), (6002, ""), (6003, " .,! "), (None, "w1 w2"), (6004, "w0 " * 5000 + "rare"), (7, "w1"), (7, "w1")]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)]
    queries += [(100, "rare W7, w8 w8"), (101, None), (102, ""), (103, "unseen"), (None, "w1"), (104, "w0 W0"),
                (105, "w3"), (105, "w3"), (105, "w4 w0")]
    found = ranked_search(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, term string").repartition(3),
                          spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int"), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs.limit(0), queries).count() == 0
    assert ranked_search(docs, queries.limit(0)).count() == 0
