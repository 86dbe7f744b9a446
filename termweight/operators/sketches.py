"""Small-memory estimates: count-min document frequencies, distinct terms, quantiles.

A count-min sketch of width ``ceil(e / eps)`` and depth ``ceil(ln(1 / delta))``
never undercounts, and overcounts a key by more than ``eps * N`` (N the number
of insertions) with probability at most ``delta``.  The sketch is a table of
``corpora x depth x width`` counters built by partial aggregation, so its size
is fixed by the parameters and not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.session import written


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """``(width, depth)`` of a count-min sketch with error ``eps`` and failure rate ``delta``."""
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def count_min_estimates(items: DataFrame, key: str, eps: float = 0.001,
                        delta: float = 0.001) -> DataFrame:
    """``corpus, <key>, estimate``: count-min estimates of how often each key occurs per corpus.

    ``items`` has one row per insertion (``corpus, <key>``).  Estimates are never
    below the true count.  Insertions of the same key go into the sketch as one, and each
    corpus's counters travel as one array, where its keys look up their own.
    """
    width, depth = count_min_shape(eps, delta)
    keys = written(items.groupBy("corpus", key).agg(F.count(F.lit(1)).alias("times")), "sketch_keys")
    places = [F.pmod(F.xxhash64(F.lit(row), F.col(key)), F.lit(width)).cast("int") + row * width for row in range(depth)]
    added = keys.select("corpus", F.explode(F.array(*places)).alias("place"), "times")
    empty = keys.select("corpus").distinct().select(
        "corpus", F.explode(F.sequence(F.lit(0), F.lit(width * depth - 1))).alias("place"), F.lit(0).cast("bigint").alias("times"))
    counters = added.union(empty).groupBy("corpus", "place").agg(F.sum("times").alias("counter"))
    sketch = counters.groupBy("corpus").agg(F.sort_array(F.collect_list(F.struct("place", "counter"))).alias("cells"))
    found = keys.join(sketch.select("corpus", F.col("cells.counter").alias("counters")), "corpus")
    return found.select("corpus", key, F.least(*[F.get("counters", place) for place in places]).alias("estimate"))


def approx_distinct(values: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """``corpus, approx_terms``: HyperLogLog++ distinct counts per corpus, plus a null-corpus
    row for all corpora together, from one pass of partial sketches."""
    estimate = F.approx_count_distinct(column, rsd).cast("double").alias("approx_terms")
    return values.rollup("corpus").agg(estimate, F.grouping("corpus").alias("_all"))


def approx_quantiles(values: DataFrame, column: str, qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``corpus, q, <column>``: approximate quantiles per corpus (values of some row).

    The rank error is at most ``1 / accuracy`` of the group's rows.
    """
    agg = values.groupBy("corpus").agg(
        F.percentile_approx(column, [float(q) for q in qs], accuracy).alias("_vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_vals").alias("v"))
    return agg.select("corpus", F.explode(pairs).alias("_p")).select(
        "corpus", F.col("_p.q").alias("q"), F.col("_p.v").alias(column))
