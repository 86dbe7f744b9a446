"""How many terms each pair of corpora shares, counted as a product of 0/1 matrices.

Common terms are in most corpora, so listing the pairs of corpora that hold a term grows
with the square of their number for every term.  Instead the corpora are dealt into blocks
and their terms into slices, and one task multiplies a pair of blocks over one slice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CORPORA = 512
SLICE_TERMS = 1 << 14
# Terms that are multiplied at once.
CHUNK_TERMS = 4096


def _shared(pdf: pd.DataFrame) -> pd.DataFrame:
    lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
    blocks = [pdf[pdf["block"] == i] for i in ((lo,) if lo == hi else (lo, hi))]
    if not all(len(block) for block in blocks):
        return pd.DataFrame({"x": pd.Series(dtype=object), "y": pd.Series(dtype=object), "shared": pd.Series(dtype="int64")})
    cells = [(np.repeat(np.arange(len(b)), b["terms"].map(len)), np.concatenate(b["terms"].to_list())) for b in blocks]
    terms = np.unique(cells[0][1]) if lo == hi else np.intersect1d(cells[0][1], cells[1][1])
    shared = np.zeros((len(blocks[0]), len(blocks[-1])), dtype=np.int64)
    for start in range(0, terms.size, CHUNK_TERMS):
        chunk = terms[start:start + CHUNK_TERMS]
        sides = []
        for block, (row, term) in zip(blocks, cells):
            at = np.minimum(np.searchsorted(chunk, term), chunk.size - 1)
            held = chunk[at] == term
            side = np.zeros((len(block), chunk.size), dtype=np.float32)
            side[row[held], at[held]] = 1.0
            sides.append(side)
        shared += (sides[0] @ sides[-1].T).astype(np.int64)
    i, j = np.nonzero(np.triu(shared, 1) if lo == hi else shared)
    x, y = (b["corpus"].to_numpy(dtype=object) for b in (blocks[0], blocks[-1]))
    return pd.DataFrame({"x": x[i], "y": y[j], "shared": shared[i, j]})


def shared_terms(vocab: DataFrame, sizes: DataFrame, block_corpora: int = BLOCK_CORPORA,
                 slice_terms: int = SLICE_TERMS) -> DataFrame:
    """``corpus_a, corpus_b, shared``: the pairs of corpora (a < b) with a common term.

    ``vocab`` has each ``corpus, term`` once and ``sizes`` (``corpus, terms``) the number of terms.
    """
    def parts(amount: Column, each: int) -> Column:
        return F.coalesce(sizes.agg(F.greatest(F.ceil(amount / each), F.lit(1)).cast("int")).scalar(), F.lit(1))

    term = F.xxhash64("term")
    packed = (vocab.select("corpus", term.alias("term"), F.pmod(term, parts(F.max("terms"), slice_terms)).alias("slice"))
              .groupBy("corpus", "slice").agg(F.collect_list("term").alias("terms"))
              .withColumn("blocks", parts(F.count(F.lit(1)), block_corpora))
              .withColumn("block", F.pmod(F.xxhash64("corpus"), F.col("blocks")).cast("int")))
    routed = packed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met")).select(
        "corpus", "terms", "slice", "block", F.least("block", "met").alias("lo"), F.greatest("block", "met").alias("hi"))
    found = routed.groupBy("slice", "lo", "hi").applyInPandas(_shared, "x string, y string, shared bigint")
    return (found.groupBy(F.least("x", "y").alias("corpus_a"), F.greatest("x", "y").alias("corpus_b"))
            .agg(F.sum("shared").alias("shared")))
