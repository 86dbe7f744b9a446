"""Tokenizer rules on hand-made cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweight.functions import tokens as tok
from termweight.sources import corpus as src

from corpus_rows import corpus_tables

CLEAN_CASES = [
    ("Don't", ["dont"]), ("(Hello),", ["hello"]), ("a@b.com", ["a@bcom"]),
    ("said:", ["said:"]), ("j&", ["j&"]), ("x2]", ["x2]"]), ("b-52", ["b-52"]), ("a/b", ["a/b"]),
    ("...", []), ("[Chorus]", []), ("[chorus", []), ("#tag", []), ("-", []),
    ("1965", []), ("10th", []), ("9:30", []), ("3.14", []),
    ("50%", ["50%"]), ("-a-b", ["-a-b"]), ("[a-b", ["[a-b"]),
    ("élan", []), ("日本語", []), ("été", ["été"]), ("rosé", ["rosé"]),
    ("a\x0bb", ["a\x0bb"]),
]


def _terms(spark, text: str, tokenizer: str) -> list[str]:
    listing, lines = corpus_tables(spark, {"d": text})
    rows = src.document_tokens(listing, lines, tokenizer).collect()
    return sorted(r.term for r in rows)


@pytest.mark.parametrize("text,expected", CLEAN_CASES)
def test_clean_tokenizer(spark, text, expected):
    assert _terms(spark, text, "clean") == sorted(expected)


WS_CASES = [
    ("a b\n", ["a", "b"], ["a", "b"]),
    (" a b", ["a", "b"], ["", "a", "b"]),
    ("", [], [""]),
    (" \n", [], []),
    ("a\x0bb", ["a", "b"], ["a", "b"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("\nx", ["x"], ["", "x"]),
    ("\n\n", [], []),
    ("x\x01 y", ["x\x01", "y"], ["x", "y"]),
    ("\x01", ["\x01"], [""]),
]


@pytest.mark.parametrize("text,whitespace,split", WS_CASES)
def test_whitespace_and_split(spark, text, whitespace, split):
    assert _terms(spark, text, "whitespace") == sorted(whitespace)
    assert _terms(spark, text, "split") == sorted(split)


def test_split_empty_token_from_whole_text(spark):
    texts = ["", " a", "a", " ", "\tb c", "\n\n"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(tok.text_needs_empty_token(F.col("text"))).collect()]
    assert got == [True, True, False, False, True, False]


def test_tokens_counted_across_lines(spark):
    text = "the cat\nthe  dog\tthe\n\n[Chorus]\n"
    listing, lines = corpus_tables(spark, {"d": text})
    counts = Counter(r.term for r in src.document_tokens(listing, lines, "whitespace").collect())
    assert counts == Counter({"the": 3, "cat": 1, "dog": 1, "[Chorus]": 1})
