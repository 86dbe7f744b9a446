"""Corpora as a directory listing plus the line scan of their files.

``listing`` has one row per directory entry: ``file_id, corpus, file_name,
entry_kind`` (and optionally ``byte_size, modified_at``).  ``lines`` has one row
per line: ``file_id, line_offset, line``; a line may be delivered more than once
with the same ``(file_id, line_offset)``.

A *document* is a listed regular file whose name starts with neither '.' nor
'_' (hidden entries and markers such as ``_SUCCESS`` are skipped, as Hadoop's
input formats do).  Its id is the file name, its text the lines in offset order
joined by newlines.  The scoring jobs never assemble whole texts: tokens do not
span lines, so they tokenize the line scan directly, and a very large file is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.functions import tokens as tok

# Lines of a file are kept together in parts of about this many characters.
PART_LENGTH = 1 << 20


def is_document(listing: DataFrame) -> Column:
    name = F.col("file_name")
    return ((F.col("entry_kind") == "file") & ~name.startswith(".") & ~name.startswith("_"))


def documents(listing: DataFrame) -> DataFrame:
    """``corpus, file_id, doc_id``: one row per document."""
    return (listing.where(is_document(listing))
            .select("corpus", "file_id", F.col("file_name").alias("doc_id")))


def entry_counts(listing: DataFrame) -> DataFrame:
    """``corpus, entries, documents``: listed entries of any kind, and documents."""
    doc = F.when(is_document(listing), 1)
    return listing.groupBy("corpus").agg(F.count(F.lit(1)).alias("entries"),
                                         F.count(doc).alias("documents"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The line scan with re-delivered copies of a ``(file_id, line_offset)`` removed."""
    return _distinct_by_part(lines).select("file_id", "line_offset", "line")


def _distinct_by_part(lines: DataFrame) -> DataFrame:
    """:func:`distinct_lines` plus ``part``, with each part of a file in one task.

    Neighbouring lines share most of their terms, so terms counted by part before an
    exchange are far fewer than tokens, while a very large file still spreads over many tasks.
    """
    # Copies are whole-row identical, so a distinct over the columns keeps
    # one of each; it runs as a hash aggregate, unlike a keyed dropDuplicates.
    part = F.floor(F.col("line_offset") / PART_LENGTH).alias("part")
    return lines.select("file_id", part, "line_offset", "line").repartition("file_id", "part").distinct()


def document_parts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``corpus, file_id, part, doc_id, line_offset, line``: :func:`document_lines` with each part of a file in one task."""
    return _distinct_by_part(lines).join(documents(listing), "file_id")


def document_lines(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``corpus, file_id, doc_id, line_offset, line`` of every document, each line once.

    Lines of directories, hidden entries and unknown files are dropped.  The
    join is left to the planner: the document list is broadcast when its
    measured size allows, otherwise both sides are shuffled on ``file_id`` and
    adaptive execution splits the partition of a very large file.
    """
    return (distinct_lines(lines).join(documents(listing), "file_id", "inner")
            .select("corpus", "file_id", "doc_id", "line_offset", "line"))


def document_tokens(listing: DataFrame, lines: DataFrame, tokenizer: str) -> DataFrame:
    """``corpus, doc_id, term``: one row per token occurrence under ``tokenizer``."""
    terms = tok.terms_of(document_lines(listing, lines), "line", tokenizer, ["corpus", "doc_id"])
    return terms.unionByName(_empty_tokens(listing, lines)) if tokenizer == "split" else terms


def _empty_tokens(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``corpus, doc_id, term``: the leading empty tokens of the split tokenizer."""
    return (line_shapes(listing, lines)
            .where(tok.needs_empty_token(F.col("text_is_empty"), F.col("starts_with_whitespace"), F.col("has_token")))
            .select("corpus", "doc_id", F.lit("").alias("term")))


def document_term_counts(listing: DataFrame, lines: DataFrame, tokenizer: str) -> DataFrame:
    """``corpus, doc_id, term, term_count``: occurrences per document and term under ``tokenizer``.

    Terms are counted in each part of a file first, so cells and not tokens cross the
    network.  They are dealt by ``corpus, term``, which document frequencies need too.
    """
    keep = ["file_id", "part", "corpus", "doc_id"]
    # Tokens are counted as they stand, so the tokenizer's rules apply once to each distinct one.
    tokens = tok.split_tokens(document_parts(listing, lines), "line", tokenizer, keep)
    counted = tokens.groupBy(*keep, "term").agg(F.count(F.lit(1)).alias("n"))
    counts = tok.cleaned_terms(counted, tokenizer, ["corpus", "doc_id", "n"], count="n").select("corpus", "doc_id", "term", "n")
    if tokenizer == "split":
        counts = counts.unionByName(_empty_tokens(listing, lines).withColumn("n", F.lit(1).cast("bigint")))
    return (counts.repartition("corpus", "term").groupBy("corpus", "doc_id", "term")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("term_count")))


def line_shapes(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per document: whether its text is empty, starts with whitespace, holds a token.

    Computed with partial aggregates over the line scan (the first line by
    offset, a line count, any line with a token), so no document's text is ever
    gathered in one place.  Documents without lines have empty text.
    """
    doc_lines = document_lines(listing, lines)
    # Only numbers are aggregated: the first line's kind travels in the last digit of its offset,
    # so that lines need no sorting.
    kind = F.when(F.col("line") == "", 1).when(F.col("line").rlike(tok.LEADING_WHITESPACE), 2).otherwise(0)
    stats = doc_lines.groupBy("file_id").agg(
        F.min(F.col("line_offset") * 10 + kind).alias("first_line"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("line").rlike(tok.NON_WHITESPACE)).alias("has_token"))
    first = F.pmod("first_line", F.lit(10))
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    return (documents(listing).join(stats, "file_id", "left").select(
        "corpus", "file_id", "doc_id",
        ((n_lines == 0) | ((n_lines == 1) & (first == 1))).alias("text_is_empty"),
        (((first == 1) & (n_lines >= 2)) | (first == 2))
        .alias("starts_with_whitespace"),
        F.coalesce(F.col("has_token"), F.lit(False)).alias("has_token")))


def whole_texts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``corpus, file_id, doc_id, text``: each document's whole text in one row.

    For consumers that need a file as one value.  A row holds the whole file, so
    a file is limited by the largest value a task can hold; the scoring jobs do
    not go through this.
    """
    per_file = (document_lines(listing, lines).groupBy("file_id")
                .agg(F.sort_array(F.collect_list(F.struct("line_offset", "line"))).alias("parts")))
    return (documents(listing).join(per_file, "file_id", "left").select(
        "corpus", "file_id", "doc_id",
        F.coalesce(F.array_join(F.col("parts.line"), "\n"), F.lit(""))
        .alias("text")))
