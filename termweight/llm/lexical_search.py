"""Ranked search for many queries at once, term at a time with limited accumulators.

Documents are cut to the terms that any query asks for.  Each task then holds the
posting lists of its own documents and adds up one query term after another, rarest
first.  A document gets an accumulator when a term first finds it.  Once all terms
still to come could not lift a new document to the kth best partial score, no more
accumulators are made and the remaining terms only update those that exist, so the
best documents and their scores stay exact.

All scores are integers: a term's rarity times its damped frequency in a document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.llm.text import TextBlock, text_blocks
from termweight.session import written

RESULTS = 20
QUERY_CELLS = 500_000
MERGE_PARTS = 64

# A term is a run of letters and digits; every non-ASCII character counts as one.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
IN_TERM = np.ones(256, dtype=bool)
IN_TERM[:128] = [chr(c).isalnum() for c in range(128)]


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term, times``: the terms of every query; rows of one id make up one query."""
    plain = F.translate("text", CAPITALS, SMALL)
    words = F.explode(F.regexp_extract_all(plain, F.lit(TERM_PATTERN), F.lit(0)))
    return (queries.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
            .select("item_id", words.alias("term")).groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times")))


def term_keys(terms: list[str]) -> np.ndarray:
    """The 64-bit fingerprints by which terms are found in texts."""
    pieces = [t.encode() for t in terms]
    ends = np.cumsum([0] + [len(p) for p in pieces])
    return TextBlock(np.frombuffer(b"".join(pieces), dtype=np.uint8), ends).fingerprints(ends[:-1], ends[1:])


def _wanted_terms(keys: np.ndarray):
    """Per document its length in terms and how often it holds each wanted one, numbered by sorted key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, block in text_blocks(batch.column("text")):
                cut = TextBlock(np.where(IN_TERM[block.data], block.data, np.uint8(32)), block.offsets)
                starts, ends, firsts = cut.words()
                found = cut.fingerprints(starts, ends)
                places = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hits = np.flatnonzero(keys[places] == found)
                owners = np.searchsorted(firsts, hits, side="right") - 1
                cells, counts = np.unique(owners * len(keys) + places[hits], return_counts=True)
                bounds = pa.array(np.searchsorted(cells, np.arange(len(block) + 1) * len(keys)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(block)), pa.array(np.diff(firsts), pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(cells % len(keys), pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))],
                    names=["doc_id", "size", "terms", "counts"])
    return run


class PostingLists:
    """The documents of one batch by term, with each document's damped term frequency."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, documents: int, occurrences: int):
        self.ids = batch.column("doc_id").to_numpy()
        damping = 75 + 25 * batch.column("size").to_numpy() * documents // occurrences
        lists = batch.column("terms")
        owners = np.repeat(np.arange(len(self.ids)), lists.value_lengths().to_numpy())
        terms = lists.flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        order = np.argsort(terms, kind="stable")
        self.docs = owners[order]
        self.impacts = (1_000_000_000 * counts // (1000 * counts + 12 * damping[owners]))[order]
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, query: list[tuple[int, int]], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that may be among the ``k`` best with a score of ``floor`` or more.

        ``query`` lists its terms with their weights, rarest first.
        """
        lists = [(self.docs[a:b], weight * self.impacts[a:b]) for term, weight in query
                 for a, b in [self.bounds[term:term + 2]] if a < b]
        rest = np.cumsum([int(gains.max()) for _, gains in lists][::-1])[::-1]
        totals = np.zeros(len(self.ids), dtype=np.int64)
        kth, live = floor, None
        for (docs, gains), reach in zip(lists, rest):
            if live is None and reach < kth:
                live = np.flatnonzero(totals)
            if live is None:
                totals[docs] += gains
                if len(totals) > k:
                    kth = max(kth, int(np.partition(totals, -k)[-k]))
            elif len(live) * 8 < len(docs):
                places = np.minimum(np.searchsorted(docs, live), len(docs) - 1)
                same = docs[places] == live
                totals[live[same]] += gains[places[same]]
            else:
                known = totals[docs] > 0
                totals[docs[known]] += gains[known]
        found = np.flatnonzero(totals >= max(kth, 1))
        return totals[found], self.ids[found]


def _search(queries: dict[int, list[tuple[int, int]]], n_terms: int, documents: int, occurrences: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = dict.fromkeys(queries, (nothing, nothing))
        for batch in batches:
            lists = PostingLists(batch, n_terms, documents, occurrences)
            for item, query in queries.items():
                scores, ids = best[item]
                more, found = lists.best(query, k, int(scores[-1]) if len(scores) == k else 0)
                if len(more):
                    scores, ids = np.concatenate([scores, more]), np.concatenate([ids, found])
                    order = np.lexsort((ids, -scores))[:k]
                    best[item] = scores[order], ids[order]
        for item, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                                             names=["item_id", "doc_id", "score"])
    return run


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` documents that match each query best, equal scores by ascending id.

    ``docs`` needs ``doc_id, text`` and ``queries`` needs ``item_id, text``; other columns
    are ignored.  Rows with a null id take no part.  Null and empty texts, and texts
    without any term, find nothing and are not found.  Every row of ``docs`` is a document
    of its own, also when rows repeat; repeated rows of ``queries`` count once, and
    different texts under one id make up one query.  Returns ``item_id, rank, doc_id,
    score`` for scores above zero, so a query may have fewer than ``k`` rows or none.

    Queries are answered in blocks of about ``QUERY_CELLS`` terms; each block's terms go to
    every task, and the documents are read once a block.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cells = written(query_terms(queries), "query_terms")
    blocks = cells.count() // QUERY_CELLS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.union, [_search_block(docs, cells.where(block == n), k) for n in range(blocks)])
    order = [F.desc("score"), "doc_id"]
    near = Window.partitionBy("item_id", "part").orderBy(*order)
    last = Window.partitionBy("item_id").orderBy(*order)
    return (found.withColumn("part", F.spark_partition_id() % MERGE_PARTS)
            .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(docs: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for one block of queries."""
    rows = sorted(cells.collect())
    terms = sorted({r["term"] for r in rows})
    result = "item_id long, doc_id long, score long"
    if not terms:
        return docs.sparkSession.createDataFrame([], result)
    keys = term_keys(terms)
    order = np.argsort(keys)
    number = {terms[i]: place for place, i in enumerate(order.tolist())}
    held = written(docs.mapInArrow(_wanted_terms(keys[order]), "doc_id long, size long, terms array<int>, counts array<int>")
                   .where("size > 0"), "wanted_terms")
    documents, occurrences = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequency = {r["term"]: r["count"] for r in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for t, f in frequency.items()}
    asked = {}
    for item, group in groupby(rows, key=lambda r: r["item_id"]):
        known = [(number[r["term"]], r["times"]) for r in group if number[r["term"]] in frequency]
        known.sort(key=lambda t: (frequency[t[0]], t[0]))
        asked[item] = [(term, times * weight[term]) for term, times in known]
    return held.mapInArrow(_search(asked, len(terms), documents, occurrences, k), result)
