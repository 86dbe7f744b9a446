"""Corpus statistics: term counts, document sizes, vocabularies and postings.

Every table carries a leading ``corpus`` column and every grouping includes it,
so any number of corpora is processed in one job with nothing shared between
them.

``counts`` (``corpus, doc_id, term, term_count``) is the sparse document-term
matrix; the other statistics are aggregates of it.  They are computed as
aggregates (partial per task, final after one exchange) and joined back, so that
adaptive execution can split a skewed join partition of a huge document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_counts(tokens: DataFrame) -> DataFrame:
    """``corpus, doc_id, term, term_count``: occurrences per document and term."""
    return tokens.groupBy("corpus", "doc_id", "term").agg(F.count(F.lit(1)).alias("term_count"))


def doc_sizes(counts: DataFrame) -> DataFrame:
    """``corpus, doc_id, doc_size``: tokens per document; none for documents without tokens."""
    return counts.groupBy("corpus", "doc_id").agg(F.sum("term_count").alias("doc_size"))


def doc_frequencies(counts: DataFrame, num_docs: DataFrame) -> DataFrame:
    """``corpus, term, doc_freq, num_docs``: the vocabulary of each corpus.

    ``counts`` holds one row per (document, term), so the number of documents
    holding a term is a plain row count.  ``num_docs`` (``corpus, num_docs``)
    has one row per corpus and is joined on ``corpus``.
    """
    # Every cell has term_count >= 1, so this counts the cells.  Reading the
    # column keeps the counts subplan identical to the other consumers', so its
    # exchange is reused and the corpus is tokenized once.
    vocab = counts.groupBy("corpus", "term").agg(F.count_if(F.col("term_count") > 0).alias("doc_freq"))
    return vocab.join(num_docs, "corpus", "inner").select("corpus", "term", "doc_freq", "num_docs")


def merge_doc_frequencies(vocabs: DataFrame, shard_sizes: DataFrame) -> DataFrame:
    """``term, doc_freq, num_docs`` of the union of disjoint document shards.

    ``vocabs`` (``corpus, term, doc_freq``) are per-shard vocabularies, the
    shard named by ``corpus``, and ``shard_sizes`` (``corpus, num_docs``) has
    one row per shard.  Document frequencies add up because the shards share no
    document; the document count is summed once per shard, never once per term,
    and enters the result as a scalar subquery.
    """
    total = shard_sizes.agg(F.sum("num_docs")).scalar()
    merged = vocabs.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"))
    return merged.select("term", "doc_freq", total.alias("num_docs"))


def build_postings(counts: DataFrame) -> DataFrame:
    """``corpus, term, doc_freq, doc_ids``: the inverted index of each corpus.

    ``doc_ids`` lists every document holding the term once, in ascending UTF-8
    byte order.  A hot term's list holds all of its documents; nothing is cut.
    """
    return counts.groupBy("corpus", "term").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))


def expand_postings(postings: DataFrame) -> DataFrame:
    """``corpus, doc_id, term, doc_freq``: the postings unnested to one row per cell."""
    return postings.select("corpus", F.explode("doc_ids").alias("doc_id"), "term", "doc_freq")
