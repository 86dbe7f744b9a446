"""Approximate similarity and near-duplicate searches against brute force."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from termweight.operators import set_similarity
from termweight.plans import corpus_queries as cq


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _vectors(spark, tables):
    vecs = {}
    for r in cq.plain_scores(spark, tables).collect():
        if r.score:
            vecs.setdefault((r.corpus, r.doc_id), {})[r.term] = r.score
    return vecs


def _cosine(a, b):
    dot = sum(w * b[t] for t, w in a.items() if t in b)
    return dot / math.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values()))


def _check_approx(rows, exact, vecs):
    per_doc = {}
    for r in rows:
        assert r.doc_id != r.other_doc_id and r.cosine > 0
        true = _cosine(vecs[r.corpus, r.doc_id], vecs[r.corpus, r.other_doc_id])
        assert math.isclose(r.cosine, true, rel_tol=1e-9)
        per_doc.setdefault((r.corpus, r.doc_id), []).append(r.other_doc_id)
    assert all(len(v) <= 5 for v in per_doc.values())
    found = {(r.corpus, r.doc_id, r.other_doc_id) for r in rows}
    wanted = {(r.corpus, r.doc_id, r.other_doc_id) for r in exact}
    return len(found & wanted) / max(1, len(wanted))


@pytest.mark.parametrize("least", [0.5, 0.7, 0.8, 1.0])
def test_similar_sets_equal_all_pairs(spark, least):
    """Made-up sets of a few words, with copies and one-word documents."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(14)]
    sets = {f"d{i:03}": frozenset(rng.sample(words, rng.randint(1, 11))) for i in range(160)}
    rows = [("c", doc, word) for doc, own in sets.items() for word in own]
    links, members = set_similarity.similar_sets(spark.createDataFrame(rows, "corpus string, doc_id string, term string"), least)
    first = {own: min(d for d, o in sets.items() if o == own) for own in sets.values()}
    assert {(r.doc_id, r.rep) for r in members.collect()} == {(doc, first[own]) for doc, own in sets.items()}
    expected = {(a, b) for x, a in first.items() for y, b in first.items() if a < b and len(x & y) >= least * len(x | y) - 1e-9}
    assert sorted((r.a, r.b) for r in links.collect()) == sorted(expected)


def test_a_common_word_makes_no_candidates(spark):
    rows = [("c", f"d{i}", word) for i in range(2000) for word in ("the", f"a{i}", f"b{i}", f"c{i}")]
    sets = spark.createDataFrame(rows, "corpus string, doc_id string, term string")
    assert set_similarity.rare_term_candidates(sets, 0.7).count() == 0


def test_packed_sets_list_rare_terms_first(spark):
    rows = [("c", doc, word) for doc, words in {"a": "the own", "b": "the pair", "c": "the pair"}.items() for word in words.split()]
    packed = set_similarity.packed_sets(spark.createDataFrame(rows, "corpus string, doc_id string, term string"))
    own, pair, the = spark.sql("select xxhash64('own'), xxhash64('pair'), xxhash64('the')").first()
    assert {r.doc_id: (r.terms, r.lone) for r in packed.collect()} == {"a": ([own, the], 1), "b": ([pair, the], 0), "c": ([pair, the], 0)}


def test_candidates_are_compared_in_blocks_of_any_size(spark):
    sets = {f"d{i:02}": {f"t{(i * 7 + j) % 40}" for j in range(12 + i % 5)} for i in range(20)}
    packed = set_similarity.packed_sets(spark.createDataFrame(
        [("c", doc, term) for doc, terms in sets.items() for term in terms], "corpus string, doc_id string, term string"))
    pairs = [("c", a, b) for a in sets for b in sets if a < b]
    expected = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for _, a, b in pairs}
    candidates = spark.createDataFrame(pairs, "corpus string, a string, b string")
    for block_terms in (1 << 22, 60):
        compared = set_similarity.exact_jaccard(candidates, packed, block_terms)
        # Whole sets are joined to the documents of a pair of blocks, not to every candidate.
        assert "array_intersect" not in compared._jdf.queryExecution().toString()
        assert {(r.a, r.b): r.jaccard for r in compared.collect()} == expected
