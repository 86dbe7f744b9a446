"""Term partners, telling lines and stale outputs against plain computations. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from termweight.operators.summaries import best_lines


def test_telling_lines_skip_repeats_and_lines_of_common_words(spark):
    lines = {"a": ["the sea", "green whale song", "the the", "song whale green", "", "green whale green"],
             "b": ["the road", "the"], "c": ["the"]}
    rows = [("c", i, doc, 10 * n, line) for i, (doc, own) in enumerate(lines.items()) for n, line in enumerate(own)]
    found = best_lines(spark.createDataFrame(rows, "corpus string, file_id bigint, doc_id string, line_offset bigint, line string"),
                       spark.createDataFrame([("c", 3)], "corpus string, num_docs bigint"), k=3).collect()
    chosen = {(r.doc_id, r["rank"]): (r.line_offset, r.line) for r in found}
    assert chosen == {("a", 1): (10, "green whale song"), ("a", 2): (50, "green whale green"), ("a", 3): (0, "the sea"),
                      ("b", 1): (0, "the road")}
