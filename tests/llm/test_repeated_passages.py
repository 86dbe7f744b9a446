"""Repeated byte strings against a dictionary of all windows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from termweight.llm.repeated_passages import repeated_passages


def brute_force(rows, length):
    """Removal by counting every window of every text."""
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[p:p + length] for _, d in data for p in range(len(d) - length + 1))
    result = []
    for i, d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if seen[d[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(c for c, g in zip(d, gone) if not g)
        runs = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        result.append((i, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def mosaic(seed):
    """Texts that share passages with different surroundings, small edits and periodic stretches."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(10, 90))) for _ in range(12)]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(rng.randint(1, 6)):
            text = rng.choice(passages) if rng.random() < 0.6 else " ".join(word() for _ in range(40))
            if rng.random() < 0.4 and text:
                cut = rng.randrange(len(text))
                text = text[:cut] + rng.choice(["X", "", "yy"]) + text[cut + 1:]
            parts.append(text)
        rows.append((i, rng.choice(["", " ", "\n"]).join(parts)))
    return rows + [(200, None), (201, ""), (202, "z" * 450), (203, "ab" * 300), (204, "é" * 150), (205, "short"),
                   (205, "short"), (None, rows[0][1]), (1, rows[1][1])]


@pytest.mark.parametrize("local_phrases", [20_000, 2])
def test_removed_bytes_equal_brute_force(spark, local_phrases):
    rows = mosaic(4)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    result = repeated_passages(docs, 200, local_phrases).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in result),
                  key=str) == brute_force(rows, 200)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
