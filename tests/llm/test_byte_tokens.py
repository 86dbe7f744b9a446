"""Byte-level encoding against the tokenizer library. All texts are made up for the tests."""

from __future__ import annotations

import base64
import random
from pathlib import Path

import numpy as np
import pytest
from tiktoken import Encoding

from termweight.llm.byte_tokens import PerfectHash, decode_ids, encode_texts
from termweight.llm.queries import tokenizer_file
from termweight.llm.text import mix

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [*"abcdefgst'  \n\t é漢1٣²,.'rvelmd'", "'re", "'ll", "'ve", "<|endoftext|>", "\x1c", "\x85", "\xa0", "́", "𝒳", "😀"]


@pytest.fixture(scope="module")
def library():
    pairs = (line.split() for line in Path(tokenizer_file()).read_text().splitlines())
    return Encoding("test", pat_str=PATTERN, special_tokens={}, mergeable_ranks={base64.b64decode(p): int(r) for p, r in pairs})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(5000)]
    texts += [None, "", "'", " ", "a" * 5000, "ab" * 70_000, " " * 3000 + "x", "it's they'll ''s 's", "word " * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(docs, tokenizer_file()), tokenizer_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text), text[:80]
        assert bytes(row["bytes"]) == text.encode()


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    assert [len(r["ids"]) for r in encode_texts(docs, tokenizer_file()).collect()] == [2, 2, 1]
    assert decode_ids(encode_texts(docs.limit(0), tokenizer_file()), tokenizer_file()).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 7, 5000])
def test_a_perfect_hash_gives_every_key_its_own_place(size):
    keys = mix(np.arange(size, dtype=np.uint64))
    places = PerfectHash(keys)
    assert sorted(places.find(keys).tolist()) == list(range(size))
    assert (places.find(mix(np.arange(size, size + 1000, dtype=np.uint64))) == -1).all()
