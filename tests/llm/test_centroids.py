"""Vector clusters against plain integer arithmetic. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from termweight.llm.centroids import cluster_vectors, dot_products, to_planes

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, clusters, rounds):
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    first = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [list(v) for _, v in first]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(place(v)[1], []).append(v)
        for n, held in members.items():
            centroids[n] = [sum(column) // len(held) for column in zip(*held)]
    placed = [(i, *place(v)) for i, v in rows]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, sum(e for _, e, m in placed if m == n), sum(e for _, e, _ in placed), digest[n]) for i, d, n in placed)


@pytest.mark.parametrize("spread", [0.3, 900.0, 0.0])
def test_clusters_equal_plain_arithmetic_with_ties_and_unusable_vectors(spark, spread):
    rng = np.random.default_rng(5)
    good = [(i, [float(np.float32(x)) for x in rng.normal(0, spread, 64)]) for i in range(250)]
    good += [(1000 + i, good[i][1]) for i in range(20)] + [(3, good[3][1])]
    bad = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [1.0] * 63 + [None]), (2004, [math.nan] * 64),
           (2005, [math.inf] * 64), (None, [0.5] * 64), (2006, [1e9] * 64)]
    vectors = spark.createDataFrame([(*r, "clash") for r in good + bad], SCHEMA).repartition(4)
    found = cluster_vectors(vectors, clusters=12, rounds=3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == expected(good, 12, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    two = spark.createDataFrame([(1, [0.0] * 64, ""), (2, [1.0] * 64, "")], SCHEMA)
    assert {(r["distance"], r["inertia"]) for r in cluster_vectors(two).collect()} == {(0, 0)}
    assert cluster_vectors(two.limit(0)).count() == 0


def test_bit_planes_give_exact_dot_products():
    values = np.random.default_rng(2).integers(-5000, 5000, (30, 64))
    planes = to_planes(values, 14)
    assert (dot_products(planes, planes) == values @ values.T).all()
