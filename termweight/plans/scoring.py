"""End-to-end scoring of corpora given as a listing and a line scan.

``docs → tokens → counts → (doc sizes, vocabulary) → join → scores``.  Each
step is a DataFrame transformation; data crosses tasks only at exchanges:
removing re-delivered lines (on parts of files), counting terms (on ``corpus,
term``, where document frequencies are found too), and joining document sizes.
The counts' exchange is reused by all branches, so the corpus is tokenized once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.operators import weights
from termweight.plans.profiles import Profile
from termweight.sources import corpus as src


def num_docs(listing: DataFrame, basis: str) -> DataFrame:
    """``corpus, num_docs``: every entry, or only the documents, of each corpus."""
    counts = src.entry_counts(listing)
    column = {"entries": "entries", "documents": "documents"}[basis]
    return counts.select("corpus", F.col(column).alias("num_docs"))


def profile_tokens(listing: DataFrame, lines: DataFrame, profile: Profile) -> DataFrame:
    return src.document_tokens(listing, lines, profile.tokenizer)


def profile_counts(listing: DataFrame, lines: DataFrame, profile: Profile) -> DataFrame:
    return src.document_term_counts(listing, lines, profile.tokenizer)


def score_corpora(listing: DataFrame, lines: DataFrame, profile: Profile) -> DataFrame:
    """``corpus, doc_id, term, term_count, doc_size, doc_freq, num_docs, score``.

    Every corpus is scored on its own; documents without tokens give no rows and
    zero scores are kept.
    """
    counts = profile_counts(listing, lines, profile)
    return weights.score_counts(counts, num_docs(listing, profile.num_docs_basis), profile.log_base)
