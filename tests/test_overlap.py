"""Shared vocabulary counted in blocks equals counting term by term."""

from __future__ import annotations

from itertools import combinations

from termweight.operators.overlap import shared_terms


def test_pairs_are_found_across_blocks_and_slices(spark):
    held = {f"c{i:02}": {f"t{t}" for t in range(40) if t % (i % 7 + 2) == 0} for i in range(15)} | {"alone": {"z"}}
    vocab = spark.createDataFrame([(c, t) for c, terms in held.items() for t in terms], "corpus string, term string")
    sizes = spark.createDataFrame([(c, len(terms)) for c, terms in held.items()], "corpus string, terms bigint")
    expected = {(a, b): len(held[a] & held[b]) for a, b in combinations(sorted(held), 2) if held[a] & held[b]}
    for block, part in ((4, 6), (512, 1 << 14)):
        found = shared_terms(vocab, sizes, block, part).collect()
        assert {(r.corpus_a, r.corpus_b): r.shared for r in found} == expected and len(found) == len(expected)


def test_no_corpora_give_no_pairs(spark):
    vocab = spark.createDataFrame([], "corpus string, term string")
    assert shared_terms(vocab, spark.createDataFrame([], "corpus string, terms bigint")).collect() == []
