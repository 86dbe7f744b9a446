"""File versions, score changes, phrases and misspellings against plain computations. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

from termweight.operators import phrases, spelling, versions

EVENTS = "event_id long, corpus string, file_name string, action string, event_time timestamp, arrival_time timestamp, text string"


def lines_of(text):
    parts = (text or "").split("\n")
    return parts[:-1] if parts[-1] == "" else parts


def test_versions_count_lines_as_a_line_by_line_comparison_does(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(300):
        text = rng.choice([None, "", "\n", "\n\n", "a\n" * 3]) if i % 5 == 0 else "\n".join(rng.choices("abcd", k=rng.randint(1, 6)))
        text = text if i % 3 or text is None else text + "\n"
        when = start + dt.timedelta(hours=rng.randint(0, 60))
        rows.append((i, "c", f"f{i % 7}", "delete" if rng.random() < 0.2 else "upsert", when, start, text))
    expected = []
    for name in {r[2] for r in rows}:
        latest = {}
        for r in sorted(r for r in rows if r[2] == name):
            latest[r[4]] = r
        before, version, steps = [], 0, [latest[t] for t in sorted(latest)]
        for n, r in enumerate(steps):
            now = lines_of(r[6]) if r[3] == "upsert" else []
            if r[3] == "upsert":
                version += 1
                added, removed = Counter(now) - Counter(before), Counter(before) - Counter(now)
                expected.append(("c", name, version, r[0], r[4], steps[n + 1][4] if n + 1 < len(steps) else None,
                                 added.total(), removed.total()))
            before = now
    found = versions.version_history(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


def read_line(tokens, known):
    terms, at = [], 0
    while at < len(tokens):
        both = tuple(tokens[at:at + 2])
        terms.append(" ".join(both) if both in known else tokens[at])
        at += 2 if both in known else 1
    return terms


def test_phrases_are_joined_as_a_reader_from_left_to_right_does(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["la la la", "new york", "york city", "new york city", "a", "b", "c d"]) for _ in range(rng.randint(0, 9)))
             for _ in range(200)] + ["", "  ", "\ttabs  and\tspaces "]
    pairs = Counter(p for t in texts for p in zip(t.split(), t.split()[1:]))
    words = Counter(w for t in texts for w in t.split())
    known = {p for p, n in pairs.items() if (n - 5) * words.total() > 10 * words[p[0]] * words[p[1]]}
    known |= {("la", "la"), ("new", "york"), ("york", "city")}
    lines = spark.createDataFrame([("c", i, f"d{i}", 0, t) for i, t in enumerate(texts)],
                                  "corpus string, file_id long, doc_id string, line_offset long, line string")
    tokens = phrases.neighbours(lines)
    table = spark.createDataFrame([("c", *p) for p in known], "corpus string, term string, following string")
    expected = Counter((f"d{i}", term) for i, t in enumerate(texts) for term in read_line(t.split(), known))
    assert Counter((r.doc_id, r.term) for r in phrases.phrase_tokens(tokens, table).collect()) == expected


def test_tokens_are_not_sent_to_find_their_phrases(spark):
    lines = spark.createDataFrame([("c", 1, "d", 0, "new york")], "corpus string, file_id long, doc_id string, line_offset long, line string")
    table = spark.createDataFrame([("c", "new", "york")], "corpus string, term string, following string")
    plan = phrases.phrase_tokens(phrases.neighbours(lines), table)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and not re.search(r"hashpartitioning\([^)]*term#", plan)


def test_only_pairs_beyond_chance_are_phrases(spark):
    texts = ["salt lake"] * 9 + [f"w{i} w{i + 1}" for i in range(150)] + ["big cat"] * 5
    lines = spark.createDataFrame([("c", i, "d", 0, t) for i, t in enumerate(texts)],
                                  "corpus string, file_id long, doc_id string, line_offset long, line string")
    assert [tuple(r) for r in phrases.fixed_phrases(phrases.neighbours(lines)).collect()] == [("c", "salt", "lake")]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def test_corrections_equal_a_comparison_of_all_terms(spark):
    rng = random.Random(3)
    common = ["harbour", "lantern", "élanvital", "abcde", "abcdf", "x" * 33, "y" * 34, "long" * 20, "q" * 3000]
    vocab = {t: 40 + 10 * (i % 2) for i, t in enumerate(common)} | {"lost": 90, "tiny": 1, "lanterns": 5}
    for word in common:
        for _ in range(12):
            i = rng.randrange(len(word))
            slip = rng.choice([word[:i] + word[i + 1:], word[:i] + "z" + word[i:], word[:i] + "é" + word[i + 1:],
                               word[:i] + word[i + 1:i + 2] + word[i] + word[i + 2:], word[:i] + "zz" + word[i + 1:]])
            vocab.setdefault(slip, rng.randint(1, 5))
    expected = set()
    for term, n in vocab.items():
        near = [(-m, t.encode(), t) for t, m in vocab.items()
                if m >= 10 * n and min(len(t), len(term)) >= 5 and one_edit(term, t)]
        if near:
            expected.add((term, min(near)[2], n, -min(near)[0]))
    found = spelling.corrections(spark.createDataFrame(list(vocab.items()), "term string, doc_freq long"))
    assert len(expected) > 50 and {tuple(r) for r in found.collect()} == expected
