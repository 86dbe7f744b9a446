"""Scoring jobs that write their results: score tables, stage files, quarantines.

Each job takes a session, the folder of input tables and an output folder
(by default a folder named after the job under the shared checkpoint folder).
Results are written once as Parquet tables partitioned by corpus, with dynamic
partition overwrite so a run replaces exactly the corpora it scores; text
files are then produced from those tables, and the returned DataFrame reads
the written table, so collecting it does not recompute the job.

Stored keys pack ``term@doc`` or ``doc@term``, so documents whose id holds '@',
tab, newline or carriage return are refused by the writers and listed in a
``rejected_ids`` table instead.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight import tables
from termweight.functions import keys, numbers
from termweight.operators import ordering, phrases, stats, weights
from termweight.plans import profiles, scoring
from termweight.plans.corpus_queries import classify_listing
from termweight.session import fresh_workspace, workspace, written
from termweight.sinks import files
from termweight.sinks.text_folders import write_text_folders
from termweight.sources import corpus as src
from termweight.sources import text_files
from termweight.sources.corpus import documents

log = logging.getLogger(__name__)


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return (output_dir or workspace(spark, job)).rstrip("/")


def _this_run(table: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows of corpora in this run's listing (the table may hold other corpora)."""
    return (table.join(listing.select("corpus").distinct(), "corpus", "left_semi")
            .select(*table.columns))


def _doc_ids(listing: DataFrame) -> DataFrame:
    return documents(listing).select("corpus", "doc_id")


def reject_unsafe_ids(cells: DataFrame, path: str, ids: DataFrame | None = None) -> DataFrame:
    """Writes the ``corpus, doc_id`` pairs a stored key cannot carry; returns the safe cells.

    ``ids`` (``corpus, doc_id``), when given, is where the ids are looked up (a
    document list is far smaller than the cells); otherwise the cells are.
    """
    source = cells if ids is None else ids
    unsafe = source.where(~keys.is_safe_id(F.col("doc_id"))).select("corpus", "doc_id").distinct()
    files.write_table(unsafe, path, partition_by=None)
    rejected = cells.sparkSession.read.parquet(path)
    if not rejected.isEmpty():
        log.warning("document ids holding '@', tab, newline or carriage return were not "
                    "written; see %s", path)
    return cells.where(keys.is_safe_id(F.col("doc_id")))


def storable_cells(cells: DataFrame) -> DataFrame:
    """The cells, with their document frequencies, whose document id a stored key can carry."""
    # With both counts in the condition it stays above the join of the frequencies.  Moved below,
    # it would apply to term counts but not to document frequencies, and the corpus would be
    # tokenized for each of them.
    return cells.where(keys.is_safe_id(F.concat("doc_id", *[F.col(c).cast("string") for c in ("term_count", "doc_freq")])))


def word_count_lines(cells: DataFrame) -> DataFrame:
    """``corpus, line, key``: ``term@doc<TAB>term_count``, keyed by ``term@doc``."""
    key = keys.term_doc_key(F.col("term"), F.col("doc_id"))
    return cells.select("corpus", F.concat(key, F.lit("\t"), F.col("term_count").cast("string"))
                        .alias("line"), key.alias("key"))


def doc_size_lines(cells: DataFrame) -> DataFrame:
    """``corpus, doc_id, term, line``: ``term@doc<TAB>term_count/doc_size``."""
    line = F.concat(keys.term_doc_key(F.col("term"), F.col("doc_id")), F.lit("\t"),
                    F.col("term_count").cast("string"), F.lit("/"), F.col("doc_size").cast("string"))
    return cells.select("corpus", "doc_id", "term", line.alias("line"))


def icf_lines(cells: DataFrame) -> DataFrame:
    """``corpus, line``: ``term@doc<TAB>num_docs/doc_freq``."""
    line = F.concat(keys.term_doc_key(F.col("term"), F.col("doc_id")), F.lit("\t"),
                    F.col("num_docs").cast("string"), F.lit("/"), F.col("doc_freq").cast("string"))
    return cells.select("corpus", line.alias("line"))


def score_lines(cells: DataFrame, number_format: str) -> DataFrame:
    """``corpus, line, key``: ``doc@term<TAB>score``, keyed by ``doc@term``."""
    key = keys.doc_term_key(F.col("doc_id"), F.col("term"))
    printed = numbers.with_formatted(cells.select("corpus", key.alias("key"), "score"),
                                     "score", "_printed", number_format)
    return printed.select("corpus", F.concat("key", F.lit("\t"), "_printed").alias("line"), "key")


def write_sorted_scores(cells: DataFrame, path: str, number_format: str, covering: DataFrame) -> None:
    """Writes the :func:`score_lines` of the cells, sorted by their keys, replacing those of ``covering``."""
    files.write_sorted_lines(cells.select("corpus", "doc_id", "term", "score"), path, keys.doc_term_key(F.col("doc_id"), F.col("term")),
                             lambda rows: score_lines(rows, number_format), covering=covering)


def write_doc_grouped_lines(lines: DataFrame, path: str,
                            printed: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Writes ``corpus, doc_id, term, line`` rows with each document's lines contiguous.

    ``printed`` makes the lines of other rows, once these are in order.

    Rows are range-partitioned on (document, term) and sorted by document in
    each task, so a large document may span adjacent part files but its lines
    stay together in their concatenation.
    """
    spark = lines.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_key = keys.byte_order(F.col("doc_id"))
    ordered = (lines.repartitionByRange(n, "corpus", doc_key, keys.byte_order(F.col("term")))
               .withColumn("_doc", doc_key).sortWithinPartitions("corpus", "_doc"))
    ordered = printed(ordered) if printed else ordered
    (ordered.select("corpus", "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("corpus").text(path))


def store_scores(scores: DataFrame, listing: DataFrame, profile: profiles.Profile, out: str,
                 covering: DataFrame | None = None) -> DataFrame:
    """Writes the score table and the sorted score files of the listed corpora; returns the table.

    Scores that an earlier run left for a corpus are replaced, also when the corpus has none
    now.  ``covering`` (``corpus``) lists the corpora to replace if the listing lacks some.
    """
    covering = listing.select("corpus") if covering is None else covering
    table = files.materialize(scores, f"{out}/scores_table", covering=covering)
    safe = reject_unsafe_ids(_this_run(table, listing), f"{out}/rejected_ids", _doc_ids(listing))
    write_sorted_scores(safe, f"{out}/scores", profile.number_format, covering)
    return _this_run(table, listing)


def score_profile_corpora(spark: SparkSession, tables_dir: str, profile: profiles.Profile,
                          output_dir: str | None = None, job: str | None = None) -> DataFrame:
    """Scores every corpus with ``profile``; writes the table and the sorted score files."""
    out = _out(spark, output_dir, job or f"score_{profile.name}_corpora")
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    return store_scores(scoring.score_corpora(listing, lines, profile), listing, profile, out)


def score_folders(spark: SparkSession, folders: Sequence[str], output_dir: str) -> DataFrame:
    """Plain scores of corpora kept as folders of text files, one folder per corpus.

    Documents are the files directly in a folder whose name starts with neither '.' nor
    '_'; every entry counts towards ``num_docs``.  Returns and writes what
    :func:`score_plain_corpora` does, from the folders alone.
    """
    listing, lines = text_files.read_text_corpora(spark, folders)
    counts = written(scoring.profile_counts(listing, lines, profiles.PLAIN), "folder_counts")
    scores = weights.score_counts(counts, scoring.num_docs(listing, profiles.PLAIN.num_docs_basis))
    return store_scores(scores, listing, profiles.PLAIN, output_dir.rstrip("/"))


def score_text_folders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stores every corpus as a folder of text files, then scores the folders by :func:`score_folders`."""
    root = fresh_workspace(spark, "text_folders")
    write_text_folders(*tables.listing_and_lines(spark, tables_dir), root)
    folders = text_files.corpus_folders(f"{root}/corpora")
    return score_folders(spark, folders, _out(spark, output_dir, "score_text_folders"))


def score_plain_corpora(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Plain scores per corpus, with ``doc@term<TAB>score`` files in 16 fixed decimals."""
    return score_profile_corpora(spark, tables_dir, profiles.PLAIN, output_dir)


def score_with_phrases(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Plain scores where fixed phrases of two tokens are single terms; writes what the plain job writes."""
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    tokens = phrases.neighbours(src.document_parts(listing, lines))
    found = written(phrases.fixed_phrases(tokens), "phrases")
    counts = written(stats.term_counts(phrases.phrase_tokens(tokens, found)), "phrase_counts")
    scores = weights.score_counts(counts, scoring.num_docs(listing, profiles.PLAIN.num_docs_basis))
    return store_scores(scores, listing, profiles.PLAIN, _out(spark, output_dir, "score_with_phrases"))


def score_split_corpora(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Split-profile scores per corpus, with score files in the shortest number format."""
    return score_profile_corpora(spark, tables_dir, profiles.SPLIT, output_dir)


def score_clean_corpora(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Clean-profile scores per corpus, writing the word-count, document-size and score stages.

    Each stage folder holds one sub-folder per corpus, replaced when the corpus
    is scored again: ``word_count`` (``term@doc<TAB>count``, key byte order),
    ``doc_size`` (``term@doc<TAB>count/size``, grouped by document) and
    ``scores`` (``doc@term<TAB>score``, key byte order, shortest decimals).
    """
    out = _out(spark, output_dir, "score_clean_corpora")
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    scores = scoring.score_corpora(listing, lines, profiles.CLEAN)
    table = files.materialize(scores, f"{out}/scores_table", covering=listing.select("corpus"))
    safe = reject_unsafe_ids(_this_run(table, listing), f"{out}/rejected_ids", _doc_ids(listing))
    files.write_sorted_lines(safe.select("corpus", "doc_id", "term", "term_count"), f"{out}/word_count",
                             keys.term_doc_key(F.col("term"), F.col("doc_id")), word_count_lines,
                             covering=listing.select("corpus"))
    files.clear_missing(safe, listing, f"{out}/doc_size")
    write_doc_grouped_lines(safe.select("corpus", "doc_id", "term", "term_count", "doc_size"), f"{out}/doc_size", doc_size_lines)
    write_sorted_scores(safe, f"{out}/scores", profiles.CLEAN.number_format, listing.select("corpus"))
    return _this_run(table, listing)


def _numbered_stage(cells: DataFrame, key: Column, printed: Callable[[DataFrame], DataFrame], out: str,
                    listing: DataFrame) -> DataFrame:
    """Numbers the lines that ``printed`` makes of the cells by the bytes of ``key``, writes the text, returns the rows.

    The numbered rows read the sorted table :func:`ordering.number_rows` wrote
    (plus a small per-task count), so returning them recomputes nothing heavy.
    """
    numbered = ordering.number_rows(cells, keys.byte_order(key), f"{out}/numbered",
                                    printed=lambda rows: printed(rows).select("corpus", "line"))
    result = numbered.select("corpus", "line_no", "line")
    files.write_lines(result.select("corpus", "line", "line_no"), f"{out}/lines", F.col("line_no"),
                      covering=listing.select("corpus"))
    return result


def write_word_count_stage(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """``corpus, line_no, line``: each corpus's sorted word-count stage of cleaned terms."""
    out = _out(spark, output_dir, "write_word_count_stage")
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    counts = scoring.profile_counts(listing, lines, profiles.CLEAN)
    safe = counts.where(keys.is_safe_id(F.col("doc_id")))
    key = keys.term_doc_key(F.col("term"), F.col("doc_id"))
    return _this_run(_numbered_stage(safe, key, word_count_lines, out, listing), listing)


def write_doc_size_stage(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """``corpus, doc_id, line``: each corpus's document-size stage of cleaned terms."""
    out = _out(spark, output_dir, "write_doc_size_stage")
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    counts = scoring.profile_counts(listing, lines, profiles.CLEAN)
    cells = weights.attach_doc_size(counts.where(keys.is_safe_id(F.col("doc_id"))))
    table = files.materialize(doc_size_lines(cells), f"{out}/lines_table", covering=listing.select("corpus"))
    files.clear_missing(table, listing, f"{out}/lines")
    write_doc_grouped_lines(_this_run(table, listing), f"{out}/lines")
    return _this_run(table, listing).select("corpus", "doc_id", "line")


def doc_freq_cells(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """``corpus, doc_id, term, term_count, doc_freq, num_docs`` of the plain profile."""
    counts = scoring.profile_counts(listing, lines, profiles.PLAIN)
    vocab = stats.doc_frequencies(counts, scoring.num_docs(listing, profiles.PLAIN.num_docs_basis))
    return weights.attach_doc_frequency(counts, vocab)


def write_icf_stage(spark: SparkSession, tables_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """``corpus, line``: each corpus's ``term@doc<TAB>num_docs/doc_freq`` stage."""
    out = _out(spark, output_dir, "write_icf_stage")
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    safe = storable_cells(doc_freq_cells(listing, lines))
    table = files.materialize(icf_lines(safe), f"{out}/lines_table", covering=listing.select("corpus"))
    files.write_lines(_this_run(table, listing), f"{out}/lines", covering=listing.select("corpus"))
    return _this_run(table, listing)


def write_scores_file(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """``corpus, line_no, line``: each corpus's sorted plain score file, 16 fixed decimals."""
    out = _out(spark, output_dir, "write_scores_file")
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    safe = storable_cells(scoring.score_corpora(listing, lines, profiles.PLAIN))
    key = keys.doc_term_key(F.col("doc_id"), F.col("term"))
    return _this_run(_numbered_stage(safe.select("corpus", "doc_id", "term", "score"), key,
                                     lambda rows: score_lines(rows, "fixed16"), out, listing), listing)


def validate_corpus_listing(spark: SparkSession, tables_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """``file_id, corpus, file_name, status`` of every entry; non-documents go to a quarantine table."""
    out = _out(spark, output_dir, "validate_corpus_listing")
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    table = files.materialize(classify_listing(listing, lines), f"{out}/listing_status")
    files.materialize(table.where(F.col("status") != "document"), f"{out}/quarantine", covering=listing.select("corpus"))
    return _this_run(table, listing)
