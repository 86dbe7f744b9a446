"""Estimates in small memory over the plain profile: document frequencies,
vocabulary sizes, document-size quantiles and frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight import tables
from termweight.functions import tokens as tok
from termweight.operators import sketches
from termweight.plans import profiles, scoring
from termweight.sources import corpus as src

QUANTILES = [0.5, 0.9, 0.99]


def approx_doc_frequencies(spark: SparkSession, tables_dir: str, eps: float = 0.001,
                           delta: float = 0.001) -> DataFrame:
    """``corpus, term, est_doc_freq``: count-min estimates, never below the true frequency.

    Each (document, term) cell is inserted once; an estimate exceeds the true
    document frequency by more than ``eps`` times the corpus's cells with
    probability at most ``delta``.
    """
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    cells = scoring.profile_counts(listing, lines, profiles.PLAIN).select("corpus", "term")
    est = sketches.count_min_estimates(cells, "term", eps, delta)
    return est.select("corpus", "term", F.col("estimate").alias("est_doc_freq"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``corpus, approx_terms``: distinct whitespace terms per corpus and (corpus null) overall.

    Counted with HyperLogLog++ straight from the token stream, so no exact
    distinct is ever shuffled.  Listed corpora without terms give 0.
    """
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    terms = src.document_tokens(listing, lines, "whitespace")
    est = sketches.approx_distinct(terms, "term", rsd)
    per_corpus = est.where(F.col("_all") == 0).select("corpus", "approx_terms")
    overall = est.where(F.col("_all") == 1).select("approx_terms").scalar()
    corpora = listing.select("corpus").distinct()
    listed = (corpora.join(per_corpus, "corpus", "left")
              .select("corpus", F.coalesce("approx_terms", F.lit(0.0)).alias("approx_terms")))
    total = spark.range(1).select(F.lit(None).cast("string").alias("corpus"),
                                  F.coalesce(overall, F.lit(0.0)).alias("approx_terms"))
    return listed.unionByName(total)


def doc_sizes_from_lines(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``corpus, doc_id, doc_size`` of documents with tokens, from per-line token counts.

    A line's tokens are counted where the line is read; only one number per
    document crosses the network, with no per-term exchange.
    """
    per_line = src.document_lines(listing, lines).select(
        "corpus", "doc_id", F.regexp_count(F.col("line"), F.lit(tok.NON_WHITESPACE + "+")).alias("n"))
    sizes = per_line.groupBy("corpus", "doc_id").agg(F.sum("n").cast("bigint").alias("doc_size"))
    return sizes.where(F.col("doc_size") > 0)


def approx_doc_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """``corpus, q, doc_size`` for q in 0.5, 0.9, 0.99 over documents with tokens."""
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    sizes = doc_sizes_from_lines(listing, lines)
    return sketches.approx_quantiles(sizes, "doc_size", QUANTILES, accuracy)


def frequent_terms(spark: SparkSession, tables_dir: str, support: float = 0.05) -> DataFrame:
    """``corpus, term, est_doc_freq``: terms held by at least ``support`` of the documents with tokens.

    One aggregation pass over the (document, term) cells gives document
    frequencies; the threshold is a scalar per corpus, attached by a join on the
    one-row-per-corpus document counts.
    """
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    counts = scoring.profile_counts(listing, lines, profiles.PLAIN)
    vocab = counts.groupBy("corpus", "term").agg(F.count_if(F.col("term_count") > 0).alias("doc_freq"))
    scored_docs = counts.groupBy("corpus").agg(F.count_distinct("doc_id").alias("n"))
    return (vocab.join(scored_docs, "corpus", "inner")
            .where(F.col("doc_freq") >= F.lit(support) * F.col("n"))
            .select("corpus", "term", F.col("doc_freq").alias("est_doc_freq")))
