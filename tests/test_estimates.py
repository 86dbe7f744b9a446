"""Sketch results stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweight.plans import corpus_queries as cq
from termweight.plans import estimate_queries as est


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_count_min_never_undercounts(spark, tables):
    exact = cq.doc_frequencies(spark, tables)
    approx = est.approx_doc_frequencies(spark, tables)
    cells = cq.term_counts(spark, tables).groupBy("corpus").agg(F.count(F.lit(1)).alias("cells"))
    joined = exact.join(approx, ["corpus", "term"], "full_outer").join(cells, "corpus")
    assert joined.where(F.col("est_doc_freq").isNull() | F.col("doc_freq").isNull()).count() == 0
    assert joined.where(F.col("est_doc_freq") < F.col("doc_freq")).count() == 0
    within = F.col("est_doc_freq") <= F.col("doc_freq") + 0.001 * F.col("cells")
    share = joined.groupBy("corpus").agg(F.avg(within.cast("double")).alias("ok"))
    assert share.where(F.col("ok") < 0.99).count() == 0


def test_vocabulary_size_within_five_percent(spark, tables):
    approx = {r.corpus: r.approx_terms for r in est.approx_vocabulary_size(spark, tables).collect()}
    vocab = cq.doc_frequencies(spark, tables)
    exact = {r.corpus: r.n for r in vocab.groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).collect()}
    exact[None] = vocab.select("term").distinct().count()
    for corpus, n in exact.items():
        assert abs(approx[corpus] - n) <= 0.05 * n, corpus


def test_quantiles_are_document_sizes_of_the_right_rank(spark, tables):
    sizes = {}
    for r in cq.doc_sizes(spark, tables).collect():
        sizes.setdefault(r.corpus, []).append(r.doc_size)
    for r in est.approx_doc_size_quantiles(spark, tables).collect():
        values = sizes[r.corpus]
        n = len(values)
        assert r.doc_size in values
        assert sum(v < r.doc_size for v in values) <= r.q * n + 0.01 * n
        assert sum(v <= r.doc_size for v in values) >= r.q * n - 0.01 * n


def test_frequent_terms_bounds(spark, tables):
    vocab = cq.doc_frequencies(spark, tables)
    n = cq.doc_sizes(spark, tables).groupBy("corpus").agg(F.count(F.lit(1)).alias("n"))
    found = est.frequent_terms(spark, tables)
    joined = vocab.join(n, "corpus").join(found, ["corpus", "term"], "left")
    missing = joined.where((F.col("doc_freq") >= 0.05 * F.col("n")) & F.col("est_doc_freq").isNull())
    wrong = joined.where(F.col("est_doc_freq").isNotNull() & (F.col("doc_freq") < 0.04 * F.col("n")))
    off = joined.where(F.abs(F.col("est_doc_freq") - F.col("doc_freq")) > 0.01 * F.col("n"))
    assert missing.count() == 0 and wrong.count() == 0 and off.count() == 0
