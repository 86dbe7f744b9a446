"""Toxicity scores and maximal segments. All texts and insults are made up for the tests."""

from __future__ import annotations

import random

import pytest

from termweight.llm.toxicity import maximal_segments, score_toxicity

BAD = ["grumbok", "snarfel", "blivvet"]


def recursive_segments(scores, shift=0):
    """Maximal segments by definition: the best segment, then the same left and right of it."""
    best = max(((sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
               key=lambda s: (s[0], -(s[2] - s[1])), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    total, i, j = best
    return (recursive_segments(scores[:i], shift) + [(shift + i, shift + j, total)]
            + recursive_segments(scores[j:], shift + j))


def test_segments_equal_their_definition():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-1, 1]) * rng.random() for _ in range(rng.randint(0, 14))]
        found = [(a, b, round(s, 9)) for a, b, s in maximal_segments(scores)]
        assert found == [(a, b, round(s, 9)) for a, b, s in recursive_segments(scores)]


def texts(count, seed, every=4, bad=BAD, uses=4):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "la", "du") for b in ("ban", "cor", "dil", "fen", "gup")]
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        toxic = i % every == 0
        for _ in range(uses * toxic):
            text[rng.randrange(len(text))] = rng.choice(bad) + rng.choice(["", "s", "ish"])
        yield i, " ".join(text), int(toxic)


def test_held_out_documents_get_their_label(spark):
    rows = list(texts(600, 1))
    docs = spark.createDataFrame([(i, t, 5.0) for i, t, _ in rows], "doc_id long, text string, evidence double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], "doc_id long, toxic int")
    result = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    held = [(i, y) for i, _, y in rows if i % 5 == 0]
    assert sum(result[i].predicted == y for i, y in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in result.values())
    text = rows[0][1]
    assert any(bad in text[p.start:p.end] for p in result[0].passages for bad in BAD)


@pytest.mark.parametrize("count, every", [(400, 7), (800, 24), (2000, 24)])
def test_toxic_texts_are_found_with_few_labels_and_where_they_are_rare(spark, count, every):
    bad = BAD + ["drizzok", "plonkard", "wuzzle", "gromfit", "skelvin", "trobbet", "quaggle"]
    rows = list(texts(count, 3, every, bad, 3)) + [(count + i, t, y) for i, t, y in texts(400, 4, 4, bad, 3)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:count]], "doc_id long, toxic int")
    found = {r.doc_id for r in score_toxicity(docs, labels).where("predicted = 1").collect()}
    toxic = {i for i, _, y in rows[count:] if y}
    assert len(found & toxic) >= 0.9 * len(toxic)
    assert len({i for i, _, y in rows[count:] if not y} & found) <= 3


def test_harmless_words_are_not_blamed_for_their_beginning(spark):
    rows = [(i, t + (" worthless pathetic" * 2 if y else " worth path")) for i, t, y in texts(400, 5, 4, BAD, 0)]
    rows += [(1000, "the path is worth " * 5), (1001, "so worthless and pathetic " * 5), (1002, "so pathetically " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    result = {r.doc_id: r for r in score_toxicity(docs, labels).where("doc_id >= 1000").collect()}
    assert [result[i].predicted for i in (1000, 1001, 1002)] == [0, 1, 1]
    assert not result[1000].passages


def test_odd_rows_are_scored(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "x " * 50000), (3, "123 ?!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    result = score_toxicity(docs, none).collect()
    assert len(result) == 5 and all(0 <= r.score <= 1 for r in result)
    assert score_toxicity(docs.limit(0), none).count() == 0
