"""Near-duplicate groups against brute force over full shingle sets. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from termweight.llm.near_duplicates import estimate_resemblance, merge_registers, near_duplicate_components, registers
from termweight.llm.text import mix
from termweight.operators.components import connected_components

SPACES = " \t\n\x0b\x0c\r"


def shingle_set(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in SPACES:
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute_force(rows: list[tuple]) -> dict:
    """Smallest reachable id of every document by comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited_copies(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(3000)] + ["Été", "ÀB", "x,y"]
    rows, base = [], None
    for i in range(220):
        if i % 11 == 0:
            base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 160))]
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words).upper() if i % 5 == 0 else " ".join(words)))
    return rows + [(500, None), (501, ""), (502, " \n"), (503, "one two"), (504, "ONE  two"), (505, "two one"),
                   (506, "a" * 5000), (507, "é" * 5000)]


def grouped(spark, rows):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows],
                                 "doc_id long, text string, n_shingles int, component string")
    return near_duplicate_components(docs)


def test_groups_equal_brute_force(spark):
    rows = edited_copies()
    result = grouped(spark, rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(rows)
    assert len(result) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)


def test_repeated_rows_and_null_ids_stay(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (None, "z")]
    result = sorted(grouped(spark, rows).collect(), key=str)
    assert len(result) == 5
    assert {(r.doc_id, r.component_id, r.kept) for r in result} == {
        (1, 1, True), (2, 1, False), (None, 1, False), (None, None, True)}


def test_empty_table(spark):
    assert grouped(spark, []).collect() == []


def test_registers_merge_and_estimate():
    values = mix(np.arange(4000, dtype=np.uint64))
    a, b = values[:3000], values[1000:]
    one, two = registers(a, np.array([0])), registers(b, np.array([0]))
    assert (merge_registers(one, two) == registers(values, np.array([0]))).all()
    estimate = estimate_resemblance(one, two, np.array([3000.0]), np.array([3000.0]))
    assert abs(estimate[0] - 0.5) < 0.15


def test_a_long_chain_is_one_component(spark):
    links = spark.range(500).selectExpr("id as a", "id + 1 as b")
    found = connected_components(links, "a", "b").collect()
    assert len(found) == 500 and {r.component for r in found} == {0}


def test_loose_and_close_edits_of_one_text_equal_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(rng.choice("abcdefgh") if rng.random() < i % 12 / 100 else w for w in base))
            for i in range(300)]
    result = grouped(spark, rows).collect()
    expected = brute_force(rows)
    assert len({component for _, component in expected.values()}) > 10
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == expected
