"""Packed keys of stored stage files and checks on the ids they carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a stored key cannot carry inside a document id: '@', tab, newline,
# carriage return.
UNSAFE_ID = "[@\\t\\n\\r]"


def is_safe_id(doc_id: Column) -> Column:
    """True when ``doc_id`` can be packed into a ``term@doc`` or ``doc@term`` key."""
    return ~doc_id.rlike(UNSAFE_ID)


def term_doc_key(term: Column, doc_id: Column) -> Column:
    """``term@doc``: the key of the word-count, document-size and corpus-frequency stages."""
    return F.concat(term, F.lit("@"), doc_id)


def doc_term_key(doc_id: Column, term: Column) -> Column:
    """``doc@term``: the key of the score stage."""
    return F.concat(doc_id, F.lit("@"), term)


def byte_order(key: Column) -> Column:
    """Sort key giving ascending UTF-8 byte order of a string."""
    return key.cast("binary")
