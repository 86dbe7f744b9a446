"""The tokenizers against an independent Python implementation on random texts."""

from __future__ import annotations

import random
from collections import Counter

import regex

from termweight.sources import corpus as src

from corpus_rows import corpus_tables

# Characters chosen to hit every rule: separators of each tokenizer, no-break
# space, controls, strip characters, brackets, digits, '@', non-ASCII letters.
ALPHABET = list("abcXYZ019 \t\x0b\x0c\r@#-:%.,'{}=(!?)\"[]/&_") + ["é", "ß", "日", "\xa0", "\x01", "Σ", "٣"]

WS = regex.compile(r"[^ \t\n\x0b\x0c\r]+")
CLEAN_SEP = regex.compile(r"[^ \t\n\x0c\r]+")
STRIP = regex.compile(r"""[.,'{}=(!?)"]""")
NOISE = regex.compile(r"(?s)\[.*\]|[0-9](?:.*[\p{L}\p{Nd}_])?|[^a-zA-Z0-9]+[a-zA-Z0-9:]*")


def python_terms(text: str, tokenizer: str) -> Counter:
    if tokenizer == "whitespace":
        return Counter(WS.findall(text))
    if tokenizer == "split":
        terms = [t.strip("".join(map(chr, range(0x21)))) for t in WS.findall(text)]
        if text == "" or (text[0] in " \t\n\x0b\x0c\r" and WS.search(text)):
            terms.append("")
        return Counter(terms)
    out = Counter()
    for raw in CLEAN_SEP.findall(text):
        term = STRIP.sub("", raw.lower())
        if term and not NOISE.fullmatch(term):
            out[term] += 1
    return out


def test_random_texts(spark):
    rng = random.Random(20270110)
    docs = {}
    for i in range(300):
        lines = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 25)))
                 for _ in range(rng.randint(0, 4))]
        docs[f"d{i:03d}"] = "\n".join(lines) + ("\n" if lines and rng.random() < 0.5 else "")
    listing, lines = corpus_tables(spark, docs)
    for tokenizer in ("whitespace", "split", "clean"):
        got = {}
        for r in src.document_tokens(listing, lines, tokenizer).collect():
            got.setdefault(r.doc_id, Counter())[r.term] += 1
        for doc_id, text in docs.items():
            assert got.get(doc_id, Counter()) == python_terms(text, tokenizer), (tokenizer, repr(text))
