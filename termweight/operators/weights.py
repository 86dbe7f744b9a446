"""Term weights: frequency in a document times rarity in its corpus.

    tf    = log(term_count / doc_size + 1)
    icf   = log((num_docs + 1) / (doc_freq + 1))
    score = tf * icf

in doubles, with base 10 or e.  A term found in as many documents as the corpus
counts has ``icf = 0``; its rows are kept with score 0.  ``log(x + 1.0)`` is
written out rather than ``log1p``, which rounds differently in the last place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweight.operators import stats

BASES = {"10": 10.0, "e": math.e}


def log(value: Column, base: float) -> Column:
    if base == 10.0:
        return F.log10(value)
    if base == math.e:
        return F.log(value)
    return F.log(F.lit(float(base)), value)


def tf_expr(term_count: Column, doc_size: Column, base: float) -> Column:
    return log(term_count.cast("double") / doc_size.cast("double") + F.lit(1.0), base)


def icf_expr(doc_freq: Column, num_docs: Column, base: float) -> Column:
    return log((num_docs.cast("double") + F.lit(1.0)) / (doc_freq.cast("double") + F.lit(1.0)), base)


def attach_doc_size(counts: DataFrame) -> DataFrame:
    """``counts`` plus ``doc_size``: each document's total on each of its rows."""
    return counts.join(stats.doc_sizes(counts), ["corpus", "doc_id"], "inner")


def attach_doc_frequency(freqs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Adds ``doc_freq, num_docs`` to each cell: a many-to-one inner join on the term."""
    return freqs.join(vocab, ["corpus", "term"], "inner")


def tf_weights(freqs: DataFrame, base: float = 10.0) -> DataFrame:
    """``freqs`` plus ``tf_ratio = term_count / doc_size`` and ``tf = log(tf_ratio + 1)``."""
    ratio = F.col("term_count").cast("double") / F.col("doc_size").cast("double")
    return freqs.withColumn("tf_ratio", ratio).withColumn("tf", log(F.col("tf_ratio") + F.lit(1.0), base))


def icf_weights(vocab: DataFrame, base: float = 10.0) -> DataFrame:
    """``vocab`` plus ``icf = log((num_docs + 1) / (doc_freq + 1))``."""
    return vocab.withColumn("icf", icf_expr(F.col("doc_freq"), F.col("num_docs"), base))


SCORE_COLUMNS = ["corpus", "doc_id", "term", "term_count", "doc_size", "doc_freq", "num_docs", "score"]


def score_counts(counts: DataFrame, num_docs: DataFrame, base: float = 10.0) -> DataFrame:
    """The score table from term counts and per-corpus document counts.

    ``counts``: ``corpus, doc_id, term, term_count``; ``num_docs``: ``corpus,
    num_docs``.  Returns ``corpus, doc_id, term, term_count, doc_size, doc_freq,
    num_docs, score``, one row per cell.
    """
    # Counts come dealt by corpus and term, so a term's cells are in one task already and are
    # counted there, without a second copy of them to join.
    holders = F.count(F.lit(1)).over(Window.partitionBy("corpus", "term"))
    cells = (counts.withColumn("doc_freq", holders).join(num_docs, "corpus", "inner")
             .join(stats.doc_sizes(counts), ["corpus", "doc_id"], "inner"))
    score = (tf_expr(F.col("term_count"), F.col("doc_size"), base)
             * icf_expr(F.col("doc_freq"), F.col("num_docs"), base))
    return cells.select(*SCORE_COLUMNS[:-1], score.alias("score"))


def score_tokens(tokens: DataFrame, num_docs: DataFrame, base: float = 10.0) -> DataFrame:
    """The score table straight from token occurrences (``corpus, doc_id, term``)."""
    return score_counts(stats.term_counts(tokens), num_docs, base)
