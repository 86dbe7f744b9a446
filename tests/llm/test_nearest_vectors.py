"""Nearest vectors against all inner products. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from termweight.llm import nearest_vectors as module
from termweight.llm.nearest_vectors import VantageTree, nearest_vectors


def expected(vectors, queries, k):
    result = []
    for q, x in queries:
        scores = sorted((-float(np.dot(x, y)), i) for i, y in vectors if i != q and len(x) == len(y))
        result += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return result


def test_results_equal_brute_force_with_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_VECTORS", 300)
    monkeypatch.setattr(module, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    good = [(i, [float(v) for v in rng.integers(-3, 4, 6)]) for i in range(900)]
    good = [(i, v) for i, v in good if any(v)] + [(i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(1000, 1600)]
    odd = [(2000, None), (2020, [0.0] * 6), (2040, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2060, [float("nan")] * 6),
           (2080, [float("inf")] * 6), (None, [1.0] * 6), (2100, []), (2120, [1.0, 1.0]), (2121, [2.0, 1.0]), good[0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in good + odd], "vec_id long, embedding array<float>, shard int")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=7)
    usable = good + [(2120, [1.0, 1.0]), (2121, [2.0, 1.0])]
    assert sorted(map(tuple, found.collect())) == sorted(expected(usable, [v for v in usable if v[0] % 20 == 0], 7))
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("slack, recall", [(1.0, 1.0), (1.5, 0.9)])
def test_slack_trades_recall(slack, recall):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8)) * 5
    vectors = centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 8))
    ids = np.arange(6000)
    tree = VantageTree(vectors, ids, float(np.linalg.norm(vectors, axis=1).max()) * (1 + 1e-12))
    _, found = tree.search(vectors[:200], ids[:200], 10, slack)
    products = vectors[:200] @ vectors.T
    products[np.arange(200), np.arange(200)] = -np.inf
    best = np.argsort(-products, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, best)]) >= recall
