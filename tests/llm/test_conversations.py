"""Snapshot collapse against a plain prefix test. All chat turns are made up for the tests."""

from __future__ import annotations

import random

from termweight.llm import conversations
from termweight.llm.conversations import format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, part int"


def rendered(turns):
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def test_only_maximal_conversations_stay(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TURN_BLOCK", 3)
    monkeypatch.setattr(conversations, "PART_TURNS", 4)
    rng = random.Random(5)
    logs = {}
    for i in range(120):
        if logs and rng.random() < 0.6:
            base = logs[rng.choice(list(logs))]
            logs[i] = base[:rng.randint(1, len(base))] + [("user", str(rng.randint(0, 2)))] * rng.randint(0, 2)
        else:
            logs[i] = [(rng.choice(["user", "assistant"]), str(rng.randint(0, 3))) for _ in range(rng.randint(1, 9))]
    rows = [(c, t, r, x, "p", 1) for c, turns in logs.items() for t, (r, x) in enumerate(turns)]
    expected = {}
    for c, turns in logs.items():
        longer = any(len(o) > len(turns) and o[:len(turns)] == turns for o in logs.values())
        first = min(k for k, o in logs.items() if o == turns) == c
        if first and not longer:
            expected[c] = rendered(turns)
    parts = {}
    for r in format_conversations(spark.createDataFrame(rows + rows[:5], SCHEMA)).collect():
        parts.setdefault(r.conv_id, {})[r.part] = r.text
    assert {c: "".join(p[k] for k in sorted(p)) for c, p in parts.items()} == expected


def test_nulls_have_defined_places(spark):
    rows = [(1, None, "assistant", "last", "", 0), (1, 0, None, None, "", 0), (None, 0, "user", "lost", "", 0)]
    result = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.text for r in result] == [rendered([("user", ""), ("assistant", "last")])]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
