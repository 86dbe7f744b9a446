"""Scoring profiles: tokenizer, logarithm base, number format and document count.

* ``plain``: whitespace tokens, base 10, 16 fixed decimals; ``num_docs`` counts
  every listed entry of the corpus (directories, hidden and empty files too).
* ``split``: whitespace tokens trimmed, plus a leading empty token for documents
  that are empty or start with whitespace; base 10; shortest number format;
  ``num_docs`` counts the documents only.
* ``clean``: lowercased tokens with punctuation deleted and noise dropped;
  natural logarithm; shortest number format; ``num_docs`` counts every entry.
"""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    tokenizer: str
    log_base: float
    number_format: str
    num_docs_basis: str  # 'entries' or 'documents'


PLAIN = Profile("plain", "whitespace", 10.0, "fixed16", "entries")
SPLIT = Profile("split", "split", 10.0, "shortest", "documents")
CLEAN = Profile("clean", "clean", math.e, "shortest", "entries")

PROFILES = {p.name: p for p in (PLAIN, SPLIT, CLEAN)}


def profile(name: str) -> Profile:
    try:
        return PROFILES[name]
    except KeyError:
        raise ValueError(f"unknown profile {name!r}; expected one of {sorted(PROFILES)}") from None
