"""Corpus reports over a listing and line scan (``corpus_files``, ``file_lines``).

Each function takes a session and the folder holding the input tables and
returns a DataFrame.  Unless stated otherwise, documents, whitespace tokens,
counts, sizes, document frequencies and scores are those of the ``plain``
profile (base 10), computed per corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweight import tables
from termweight.functions import keys
from termweight.functions import tokens as tok
from termweight.operators import ordering, reconcile, stats, weights
from termweight.operators.cooccurrence import term_partners
from termweight.operators.overlap import shared_terms
from termweight.operators.spelling import corrections
from termweight.operators.summaries import best_lines
from termweight.plans import profiles, scoring
from termweight.session import written
from termweight.sources import corpus as src


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.listing_and_lines(spark, tables_dir)


def _plain_counts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    return scoring.profile_counts(listing, lines, profiles.PLAIN)


def _plain_vocab(listing: DataFrame, lines: DataFrame) -> DataFrame:
    counts = _plain_counts(listing, lines)
    return stats.doc_frequencies(counts, scoring.num_docs(listing, "entries"))


def plain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-profile score table, computed (not written)."""
    listing, lines = _inputs(spark, tables_dir)
    return scoring.score_corpora(listing, lines, profiles.PLAIN)


# ---------------------------------------------------------------- reading

def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with its whole text (``corpus, file_id, doc_id, text``)."""
    listing, lines = _inputs(spark, tables_dir)
    return src.whole_texts(listing, lines)


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line of each document, tagged with corpus and document."""
    listing, lines = _inputs(spark, tables_dir)
    return src.document_lines(listing, lines).select("corpus", "doc_id", "line_offset", "line")


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: listed entries, documents, and documents whose text has no token.

    ``entries`` is the document count of the plain and clean profiles,
    ``documents`` that of the split profile.
    """
    listing, lines = _inputs(spark, tables_dir)
    empty = (src.line_shapes(listing, lines).groupBy("corpus")
             .agg(F.count_if(~F.col("has_token")).alias("empty_documents")))
    return (src.entry_counts(listing).join(empty, "corpus", "left")
            .select("corpus", "entries", "documents",
                    F.coalesce("empty_documents", F.lit(0)).cast("bigint").alias("empty_documents")))


# ---------------------------------------------------------------- statistics

def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, doc_id, term, term_count`` for every whitespace token."""
    listing, lines = _inputs(spark, tables_dir)
    return _plain_counts(listing, lines)


def doc_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, doc_id, doc_size``: tokens per document that has any."""
    listing, lines = _inputs(spark, tables_dir)
    return stats.doc_sizes(_plain_counts(listing, lines))


def doc_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, term, doc_freq, num_docs``: each corpus's vocabulary."""
    listing, lines = _inputs(spark, tables_dir)
    return _plain_vocab(listing, lines)


def merge_doc_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_freq, num_docs`` of all corpora taken as disjoint shards of one collection."""
    listing, lines = _inputs(spark, tables_dir)
    vocab = _plain_vocab(listing, lines).select("corpus", "term", "doc_freq")
    return stats.merge_doc_frequencies(vocab, scoring.num_docs(listing, "entries"))


def build_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, term, doc_freq, doc_ids``: the inverted index of each corpus."""
    listing, lines = _inputs(spark, tables_dir)
    return stats.build_postings(_plain_counts(listing, lines))


def expand_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, doc_id, term, doc_freq, num_docs``: one row per entry of the inverted index."""
    listing, lines = _inputs(spark, tables_dir)
    num_docs = listing.groupBy("corpus").agg(F.count(F.lit(1)).alias("num_docs"))
    cells = stats.expand_postings(stats.build_postings(_plain_counts(listing, lines)))
    return cells.join(num_docs, "corpus").select("corpus", "doc_id", "term", "doc_freq", "num_docs")


def tf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, doc_id, term, term_count, doc_size, tf_ratio, tf`` in base 10."""
    listing, lines = _inputs(spark, tables_dir)
    freqs = weights.attach_doc_size(_plain_counts(listing, lines))
    return weights.tf_weights(freqs, 10.0).select(
        "corpus", "doc_id", "term", "term_count", "doc_size", "tf_ratio", "tf")


def icf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, term, doc_freq, num_docs, icf`` in base 10."""
    listing, lines = _inputs(spark, tables_dir)
    return weights.icf_weights(_plain_vocab(listing, lines), 10.0)


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: num_docs, documents, scored documents, tokens, terms, cells, zero cells.

    Everything comes from the small per-document and per-term aggregates: the
    cells of a corpus are the sum of its document frequencies, and its zero
    cells those of terms held by every counted document.
    """
    listing, lines = _inputs(spark, tables_dir)
    counts = _plain_counts(listing, lines)
    entries = src.entry_counts(listing)
    per_doc = stats.doc_sizes(counts).groupBy("corpus").agg(
        F.count(F.lit(1)).alias("scored_documents"), F.sum("doc_size").alias("tokens"))
    vocab = stats.doc_frequencies(counts, scoring.num_docs(listing, "entries"))
    per_term = vocab.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("doc_freq").alias("cells"),
        F.sum(F.when(F.col("doc_freq") == F.col("num_docs"), F.col("doc_freq")).otherwise(0))
        .alias("zero_cells"))
    out = entries.join(per_doc, "corpus", "left").join(per_term, "corpus", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "corpus", F.col("entries").alias("num_docs"), "documents",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("scored_documents", "tokens", "terms", "cells", "zero_cells")])


def doc_frequency_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, doc_freq, terms``: how many terms occur in exactly k documents."""
    listing, lines = _inputs(spark, tables_dir)
    return (_plain_vocab(listing, lines).groupBy("corpus", "doc_freq")
            .agg(F.count(F.lit(1)).alias("terms")))


def zero_score_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, term, doc_freq``: terms in as many documents as the corpus counts (score 0)."""
    listing, lines = _inputs(spark, tables_dir)
    return (_plain_vocab(listing, lines).where(F.col("doc_freq") == F.col("num_docs"))
            .select("corpus", "term", "doc_freq"))


def hapax_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, term, doc_id``: terms used exactly once in their whole corpus."""
    listing, lines = _inputs(spark, tables_dir)
    per_term = (_plain_counts(listing, lines).groupBy("corpus", "term")
                .agg(F.sum("term_count").alias("uses"), F.min("doc_id").alias("doc_id")))
    return per_term.where(F.col("uses") == 1).select("corpus", "term", "doc_id")


def corpus_exclusive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, corpus, doc_freq, total``: terms found in exactly one corpus.

    The per-term window sees one row per corpus holding the term, so its groups
    are bounded by the number of corpora.
    """
    listing, lines = _inputs(spark, tables_dir)
    per_corpus = (_plain_counts(listing, lines).groupBy("corpus", "term")
                  .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("term_count").alias("total")))
    holders = F.count(F.lit(1)).over(Window.partitionBy("term"))
    return (per_corpus.withColumn("_holders", holders).where(F.col("_holders") == 1)
            .select("term", "corpus", "doc_freq", F.col("total").cast("bigint").alias("total")))


def vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus_a, corpus_b, shared, union_terms, jaccard`` for corpora sharing terms.

    No counts are needed, so a term leaves each part of a file once, without its document.
    """
    parts = src.document_parts(*_inputs(spark, tables_dir)).where(F.col("corpus").isNotNull())
    terms = tok.terms_of(parts, "line", "whitespace", ["corpus", "file_id", "part"]).distinct()
    vocab = written(terms.select("corpus", "term").distinct(), "corpus_vocabularies")
    sizes = written(vocab.groupBy("corpus").agg(F.count(F.lit(1)).alias("terms")), "vocabulary_sizes")
    shared = shared_terms(vocab, sizes)
    sa = sizes.select(F.col("corpus").alias("corpus_a"), F.col("terms").alias("terms_a"))
    sb = sizes.select(F.col("corpus").alias("corpus_b"), F.col("terms").alias("terms_b"))
    union = F.col("terms_a") + F.col("terms_b") - F.col("shared")
    return (shared.join(sa, "corpus_a").join(sb, "corpus_b").select(
        "corpus_a", "corpus_b", F.col("shared").cast("bigint").alias("shared"),
        union.cast("bigint").alias("union_terms"),
        (F.col("shared") / union).cast("double").alias("jaccard")))


# ---------------------------------------------------------------- rankings

def top_terms_by_doc_frequency(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``corpus, rank, term, doc_freq``: the k most widespread terms of each corpus."""
    listing, lines = _inputs(spark, tables_dir)
    vocab = _plain_vocab(listing, lines)
    ranked = ordering.top_k(vocab, ["corpus"], [F.col("doc_freq").desc(), F.col("term")], k)
    return ranked.select("corpus", "rank", "term", "doc_freq")


def top_terms_per_document(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``corpus, doc_id, rank, term, score``: each document's k highest-scoring terms."""
    scores = plain_scores(spark, tables_dir)
    ranked = ordering.top_k(scores, ["corpus", "doc_id"], [F.col("score").desc(), F.col("term")], k)
    return ranked.select("corpus", "doc_id", "rank", "term", "score")


def corpus_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``corpus, rank, term, weight, doc_freq``: terms with the largest summed score."""
    scores = plain_scores(spark, tables_dir)
    per_term = scores.groupBy("corpus", "term").agg(
        F.sum("score").alias("weight"), F.count(F.lit(1)).alias("doc_freq"))
    ranked = ordering.top_k(per_term, ["corpus"], [F.col("weight").desc(), F.col("term")], k)
    return ranked.select("corpus", "rank", "term", "weight", "doc_freq")


DEFAULT_QUERY = ("zelsel", "holcu", "lorgor", "Sinmar")


def ranked_term_search(spark: SparkSession, tables_dir: str,
                       query: Sequence[str] = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """``corpus, rank, doc_id, relevance, matched``: keyword search over the weights.

    ``relevance`` is the sum of a document's scores for the query terms it
    holds, ``matched`` how many distinct query terms it holds.  The query terms
    form a table of at most ``len(query)`` rows, joined as a broadcast.
    """
    terms = sorted(set(query))
    if not terms:
        raise ValueError("the query needs at least one term")
    wanted = spark.createDataFrame([(t,) for t in terms], "term string")
    hits = plain_scores(spark, tables_dir).join(F.broadcast(wanted), "term", "inner")
    per_doc = hits.groupBy("corpus", "doc_id").agg(
        F.sum("score").alias("relevance"), F.count(F.lit(1)).cast("int").alias("matched"))
    ranked = ordering.top_k(per_doc, ["corpus"], [F.col("relevance").desc(), F.col("doc_id")], k)
    return ranked.select("corpus", "rank", "doc_id", "relevance", "matched")


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, doc_id, terms, scores, norm``: each document as a sparse weighted vector."""
    scores = plain_scores(spark, tables_dir)
    per_doc = scores.groupBy("corpus", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term", "score"))).alias("cells"),
        F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("norm"))
    return per_doc.select("corpus", "doc_id", F.col("cells.term").alias("terms"),
                          F.col("cells.score").alias("scores"), "norm")


# ---------------------------------------------------------------- tokenizer audits

def term_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``token, occurrences, kept``: every normalised token of all corpora and its fate."""
    listing, lines = _inputs(spark, tables_dir)
    doc_lines = src.document_lines(listing, lines)
    raw = doc_lines.select(F.explode(tok.raw_tokens(F.col("line"), tok.CLEAN_SEPARATOR_RUN)).alias("raw"))
    normalized = raw.where(F.col("raw") != "").select(tok.normalize(F.col("raw")).alias("token"))
    return (normalized.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
            .withColumn("kept", tok.is_kept(F.col("token"))))


def compare_tokenizer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose count differs between whitespace tokens (predicted) and clean terms (actual)."""
    listing, lines = _inputs(spark, tables_dir)
    plain = scoring.profile_counts(listing, lines, profiles.PLAIN)
    clean = scoring.profile_counts(listing, lines, profiles.CLEAN)
    return reconcile.diff_results(plain, clean, ["corpus", "doc_id", "term"], "term_count")


def term_cooccurrence(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each term's k partners that share documents with it most often beyond chance."""
    return term_partners(written(_plain_counts(*_inputs(spark, tables_dir)), "partner_counts"), k)


def misspelt_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, correction, doc_freq, correction_doc_freq``: cleaned terms that probably misspell a common one.

    All corpora count as one collection, since the same slip may occur in any of them.
    """
    terms = tok.terms_of(src.document_lines(*_inputs(spark, tables_dir)), "line", "clean", ["file_id"]).distinct()
    vocab = terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    return corrections(written(vocab, "collection_vocabulary"))


def summarize_documents(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """``corpus, doc_id, rank, line_offset, line, similarity``: each document's k most telling lines."""
    listing, lines = _inputs(spark, tables_dir)
    return best_lines(src.document_lines(listing, lines), scoring.num_docs(listing, profiles.PLAIN.num_docs_basis), k)


# ---------------------------------------------------------------- duplicates

def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, doc_id, group_first, group_size`` for documents with byte-identical texts."""
    return duplicate_texts(*_inputs(spark, tables_dir))


def duplicate_texts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``corpus, doc_id, group_first, group_size`` of the documents whose text another one of the corpus has.

    A line's offset is its position in the file, so two texts are identical
    exactly when they hold the same (offset, line) pairs.  Each document gets a
    fingerprint from partial aggregates over its lines (line count, total
    length and two independent 64-bit XOR-folded hashes of its (offset, line)
    pairs), so no text is assembled; documents sharing a fingerprint within a
    corpus form a group.  Empty texts are left out.
    """
    doc_lines = src.document_lines(listing, lines)
    prints = doc_lines.groupBy("corpus", "doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("line")).alias("n_chars"),
        F.bit_xor(F.xxhash64(F.lit("a"), "line_offset", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("b"), "line_offset", "line")).alias("h2"))
    nonempty = prints.where((F.col("n_lines") > 1) | (F.col("n_chars") > 0))
    fp = ["corpus", "n_lines", "n_chars", "h1", "h2"]
    groups = (nonempty.groupBy(*fp).agg(F.min("doc_id").alias("group_first"),
                                        F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return nonempty.join(groups, fp, "inner").select("corpus", "doc_id", "group_first", "group_size")


# ---------------------------------------------------------------- listing checks

def classify_listing(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, corpus, file_name, status`` for every listed entry.

    Status is the first that applies: 'directory', 'other' (neither file nor
    directory), 'hidden' (name starts with '.' or '_'), 'unsafe_name' (name
    holds '@', tab, newline or carriage return), 'empty' (no lines), 'document'.
    """
    with_lines = lines.select("file_id").distinct().withColumn("_has_lines", F.lit(True))
    name = F.col("file_name")
    status = (F.when(F.col("entry_kind") == "dir", "directory")
              .when(F.col("entry_kind") != "file", "other")
              .when(name.startswith(".") | name.startswith("_"), "hidden")
              .when(~keys.is_safe_id(name), "unsafe_name")
              .when(F.col("_has_lines").isNull(), "empty")
              .otherwise("document"))
    return (listing.join(with_lines, "file_id", "left")
            .select("file_id", "corpus", "file_name", status.alias("status")))
