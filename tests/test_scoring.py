"""Scores on small corpora with known answers, and laws every score table obeys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termweight.functions import numbers
from termweight.operators import stats
from termweight.plans import corpus_queries as cq
from termweight.plans import profiles, score_jobs, scoring

from corpus_rows import corpus_tables

# Three short documents and the base-10 scores they must give (num_docs = 3).
SONGS = {
    "doc1": "Down river past river to river\n",
    "doc2": "My boat met every river bend\n",
    "doc3": "Nobody sings when stars fall",
}
SHARED_SCORE_DOC1 = 0.02200061943418167
SHARED_SCORE_DOC2 = 0.00836424731643045
SINGLE_SCORE_SIZE6 = 0.02015299179222096
SINGLE_SCORE_SIZE5 = 0.023835930154385128


def _scores(spark, docs, profile=profiles.PLAIN, extra=()):
    listing, lines = corpus_tables(spark, docs, extra_entries=list(extra))
    rows = scoring.score_corpora(listing, lines, profile).collect()
    return {(r.doc_id, r.term): r for r in rows}


def test_three_document_corpus(spark):
    got = _scores(spark, SONGS)
    assert len(got) == 15
    assert math.isclose(got["doc1", "river"].score, SHARED_SCORE_DOC1, abs_tol=1e-15)
    assert math.isclose(got["doc2", "river"].score, SHARED_SCORE_DOC2, abs_tol=1e-15)
    for (doc, term), row in got.items():
        assert row.num_docs == 3
        if term == "river":
            continue
        expected = SINGLE_SCORE_SIZE5 if doc == "doc3" else SINGLE_SCORE_SIZE6
        assert math.isclose(row.score, expected, abs_tol=1e-15), (doc, term)


def test_fixed16_of_the_tie_case(spark):
    df = spark.createDataFrame([(SHARED_SCORE_DOC2,), (0.0,), (1.0,)], "score double")
    got = [r.f for r in numbers.with_fixed16(df, "score", "f").collect()]
    assert got == ["0.0083642473164304", "0.0000000000000000", "1.0000000000000000"]


def test_empty_documents_count_but_give_no_rows(spark):
    got = _scores(spark, {"d1": "a a b", "d2": "b c", "d3": "", "d4": " \n"})
    expected = {("d1", "a"): 0.088282493346, ("d1", "b"): 0.027717502495,
                ("d2", "b"): 0.039065625640, ("d2", "c"): 0.070073757156}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert round(got[key].score, 12) == value
        assert got[key].num_docs == 4


def test_directories_and_hidden_entries_count_in_plain_not_split(spark):
    docs = {"a.txt": "x y", "b.txt": "y z"}
    extra = [(".DS_Store", "file"), ("sub", "dir")]
    plain = _scores(spark, docs, profiles.PLAIN, extra)
    split = _scores(spark, docs, profiles.SPLIT, extra)
    assert {r.num_docs for r in plain.values()} == {4}
    assert {r.num_docs for r in split.values()} == {2}


def test_clean_is_natural_log(spark):
    got = _scores(spark, {"a": "Hello world", "b": "hello there"}, profiles.CLEAN)
    row = got["a", "world"]
    assert math.isclose(row.score, math.log(1 / 2 + 1) * math.log(3 / 2), rel_tol=1e-15)
    assert got["a", "hello"].doc_freq == 2 and got["a", "hello"].score == 0.0


@pytest.fixture(scope="module")
def small(spark, data_root):
    return f"{data_root}/sf0.001"


def test_score_table_laws(spark, small):
    scores = cq.plain_scores(spark, small)
    bad = scores.where(
        (F.col("doc_freq") < 1) | (F.col("doc_freq") > F.col("num_docs"))
        | ((F.col("score") == 0) != (F.col("doc_freq") == F.col("num_docs"))))
    assert bad.count() == 0
    sums = scores.groupBy("corpus", "doc_id").agg(F.sum("term_count").alias("s"), F.max("doc_size").alias("d"))
    assert sums.where(F.col("s") != F.col("d")).count() == 0


def test_merge_equals_one_collection(spark, small):
    merged = cq.merge_doc_frequencies(spark, small)
    listing, lines = cq._inputs(spark, small)
    as_one = listing.withColumn("corpus", F.lit("all"))
    one = cq._plain_vocab(as_one, lines).select("term", "doc_freq", "num_docs")
    assert merged.exceptAll(one).count() == 0 and one.exceptAll(merged).count() == 0


def test_postings_unnest_to_the_cells(spark, small):
    counts = cq.term_counts(spark, small).select("corpus", "doc_id", "term")
    postings = cq.build_postings(spark, small)
    assert postings.where(F.size("doc_ids") != F.col("doc_freq")).count() == 0
    expanded = stats.expand_postings(postings).select("corpus", "doc_id", "term")
    assert expanded.exceptAll(counts).count() == 0 and counts.exceptAll(expanded).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = cq.plain_scores(spark, small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = cq.plain_scores(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)


def test_rescoring_replaces_a_corpus_that_lost_its_rows(spark, out_dir, tmp_path):
    first_listing, first_lines = corpus_tables(spark, {"a.txt": "x y", "b.txt": "y z"}, corpus="c")
    later_listing, later_lines = corpus_tables(spark, {"a.txt": "", "b.txt": " "}, corpus="c")
    for name, (listing, lines) in {"first": (first_listing, first_lines),
                                   "later": (later_listing, later_lines)}.items():
        folder = tmp_path / name
        folder.mkdir()
        listing.write.parquet(str(folder / "corpus_files.parquet"))
        lines.write.parquet(str(folder / "file_lines.parquet"))
    assert score_jobs.score_plain_corpora(spark, str(tmp_path / "first"), out_dir).count() == 4
    assert score_jobs.score_plain_corpora(spark, str(tmp_path / "later"), out_dir).count() == 0
