"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.session import written


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has one row per undirected link; nulls and self-links are ignored.
    Returns ``node, component`` for nodes that are not their component's smallest.
    Each round halves the distance to the smallest node at least, so even long
    chains need few rounds, and a node with very many links is only ever an
    aggregation or join key, never one task's list.  Every round is written to the
    shared work folder, which cuts the lineage.
    """
    edges = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    edges = written(edges, "links")
    before = _signature(edges)
    while before[0]:
        edges = written(_small_star(_large_star(edges)), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
