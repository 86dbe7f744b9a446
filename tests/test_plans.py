"""Physical plans: no cartesian or nested-loop joins, no row-at-a-time Python."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from termweight import tables
from termweight.plans import corpus_queries as cq
from termweight.plans import estimate_queries as est
from termweight.plans import event_queries as eq
from termweight.plans import profiles, score_jobs, scoring
from termweight.sinks import files
from termweight.sources import corpus

QUERIES = [
    cq.term_counts, cq.doc_sizes, cq.doc_frequencies, cq.merge_doc_frequencies, cq.build_postings,
    cq.tf_weights, cq.icf_weights, cq.plain_scores, cq.corpus_size, cq.corpus_statistics,
    cq.doc_frequency_spectrum, cq.zero_score_terms, cq.hapax_terms, cq.corpus_exclusive_terms,
    cq.vocabulary_overlap, cq.top_terms_by_doc_frequency, cq.top_terms_per_document,
    cq.corpus_keywords, cq.ranked_term_search, cq.document_vectors, cq.term_filter_audit,
    cq.compare_tokenizer_profiles, cq.read_corpus, cq.read_corpus_lines,
    cq.exact_duplicate_documents, cq.term_cooccurrence, cq.misspelt_terms, cq.summarize_documents,
    
    
    eq.files_as_of, eq.late_event_report, eq.hourly_event_counts, eq.daily_term_trends,
    eq.daily_new_terms, eq.reconcile_scan_with_feed, eq.explain_score_changes, est.approx_doc_frequencies, est.approx_vocabulary_size,
    est.approx_doc_size_quantiles, est.frequent_terms,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_cross_join_or_python(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, found


def test_scores_tokenize_once(spark, data_root):
    df = cq.plain_scores(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("Generate") == 1 and "ReusedExchange" in final


@pytest.mark.parametrize("stage", ["icf", "score"])
def test_leaving_out_unsafe_ids_tokenizes_once(spark, data_root, stage):
    tables_dir = f"{data_root}/sf0.001"
    if stage == "icf":
        df = score_jobs.icf_lines(score_jobs.storable_cells(score_jobs.doc_freq_cells(*tables.listing_and_lines(spark, tables_dir))))
    else:
        df = score_jobs.score_lines(score_jobs.storable_cells(cq.plain_scores(spark, tables_dir)), "fixed16")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Generate") == 1 and "ReusedExchange" in final


def test_terms_are_dealt_once_for_counts_and_document_frequencies(spark, data_root):
    plan = cq.doc_frequencies(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\([^)]*term#", plan)) == 1


def test_estimates_look_terms_up_without_dealing_them_out_by_term(spark, data_root):
    plan = est.approx_doc_frequencies(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"hashpartitioning\([^)]*term#", plan)


def test_tokens_are_counted_before_they_are_cleaned(spark, data_root):
    counts = scoring.profile_counts(*tables.listing_and_lines(spark, f"{data_root}/sf0.001"), profiles.CLEAN)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    cleaning = plan.rindex("lower(")
    assert "Aggregate" in plan[cleaning:plan.index("Generate", cleaning)]


def test_kinds_of_first_lines_are_found_without_sorting(spark, data_root):
    shapes = corpus.line_shapes(*tables.listing_and_lines(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in shapes._jdf.queryExecution().executedPlan().toString()


def test_lines_are_printed_after_sorting(spark, out_dir):
    plans = []

    def printed(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows.select("corpus", F.concat("key", F.lit("!")).alias("line"))

    rows = spark.createDataFrame([("c", f"k{i * 37 % 100:02}") for i in range(100)], "corpus string, key string")
    files.write_sorted_lines(rows, f"{out_dir}/lines", F.col("key"), printed)
    assert "RepartitionByExpression" in plans[0]
    parts = sorted(Path(f"{out_dir}/lines/corpus=c".removeprefix("file:")).glob("part-*"))
    assert "".join(p.read_text() for p in parts).split() == [f"k{i:02}!" for i in range(100)]


def test_the_split_tokenizer_deals_the_lines_once(spark, data_root):
    counts = scoring.profile_counts(*tables.listing_and_lines(spark, f"{data_root}/sf0.001"), profiles.SPLIT)
    counts.collect()
    final = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(set(re.findall(r"Exchange hashpartitioning\((file_id#\d+)L?, part#", final))) == 1
