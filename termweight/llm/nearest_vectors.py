"""Nearest neighbours by largest inner product, with a vantage-point tree per shard.

Inner products become distances by giving every vector one more coordinate that
lifts it to the largest norm; the order of the two is then the same.  A tree node
splits its vectors by their distance from a vantage point, and the triangle
inequality tells which side cannot hold a nearer one.  ``slack`` scales that bound:
one never misses a neighbour, larger values skip more of the tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweight.session import written

SHARD_VECTORS = 16_384
QUERY_BLOCK = 8_192
LEAF_VECTORS = 256
SLACK = 1.0


class VantageTree:
    """A tree over vectors and their ids; all vectors have norms up to ``radius``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, radius: float):
        order = np.argsort(ids, kind="stable")
        self.vectors, self.ids, self.radius = vectors[order], ids[order], radius
        lift = np.sqrt(np.maximum(radius ** 2 - (self.vectors ** 2).sum(axis=1), 0.0))
        self.lifted = np.column_stack([self.vectors, lift])
        self.root = self._grow(np.arange(len(ids)), np.random.default_rng(0))

    def _grow(self, members: np.ndarray, rng: np.random.Generator):
        if len(members) <= LEAF_VECTORS:
            return members
        point = int(rng.choice(members))
        distance = np.linalg.norm(self.lifted[members] - self.lifted[point], axis=1)
        split = float(np.median(distance))
        inside = distance <= split
        if inside.all():
            inside = distance < split
            if not inside.any():
                return members
        inner, outer = distance[inside].max(), distance[~inside].min()
        return point, inner, outer, self._grow(members[inside], rng), self._grow(members[~inside], rng)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best of each query, its own id left out; unused places hold -inf."""
        scores, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), dtype=np.int64)
        square = (queries ** 2).sum(axis=1) + self.radius ** 2

        def distance(inner: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(square[rows] - 2 * inner, 0.0))

        def leaf(members: np.ndarray, rows: np.ndarray) -> None:
            products = queries[rows] @ self.vectors[members].T
            products[own[rows][:, None] == self.ids[members]] = -np.inf
            better = (products >= scores[rows, -1:]).any(axis=1)
            rows, products = rows[better], products[better]
            every = np.hstack([scores[rows], products])
            ids = np.hstack([found[rows], np.broadcast_to(self.ids[members], products.shape)])
            order = np.lexsort((ids, -every), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(every, order, 1), np.take_along_axis(ids, order, 1)

        def visit(node, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if isinstance(node, np.ndarray):
                for start in range(0, len(node), LEAF_VECTORS * 4):
                    leaf(node[start:start + LEAF_VECTORS * 4], rows)
                return
            point, inner, outer, near, far = node
            away = distance(queries[rows] @ self.vectors[point], rows)
            first = away <= (inner + outer) / 2
            visit(near, rows[first])
            visit(far, rows[~first])
            reach = distance(scores[rows, -1], rows) * (1 + 1e-9) + 1e-9
            visit(far, rows[first & (slack * (outer - away) <= reach)])
            visit(near, rows[~first & (slack * (away - inner) <= reach)])

        visit(self.root, np.arange(len(queries)))
        return scores, found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search_shard(k: int, slack: float):
    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not shard.num_rows or not queries.num_rows:
            return pa.table({n: pa.array([], t) for n, t in
                             (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        tree = VantageTree(_matrix(shard["embedding"]), shard["vec_id"].to_numpy(), shard["radius"][0].as_py())
        own = queries["vec_id"].to_numpy()
        scores, found = tree.search(_matrix(queries["embedding"]), own, k, slack)
        filled = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(own, filled.sum(axis=1)), "vec_id": found[filled], "score": scores[filled]})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, slack: float = SLACK) -> DataFrame:
    """For every query the ``k`` vectors of largest inner product, nearest first, ties to smaller ids.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    that are null, empty or all zero, or hold a null or non-finite component, take no
    part, nor do null ids; repeated rows count once, and vectors of different lengths are
    not compared.  A query never finds its own id.  Returns ``query_id, rank, vec_id, score``.

    Vectors are dealt into shards of about ``SHARD_VECTORS`` and queries into blocks; a
    task searches one block in one shard.
    """
    usable = F.expr("""vec_id is not null and size(embedding) > 0
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists(embedding, x -> x <> 0)""")

    def clean(df: DataFrame) -> DataFrame:
        return (df.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                        F.col("embedding").cast("array<double>").alias("embedding"))
                .distinct().withColumn("size", F.size("embedding")))

    def deal(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    vectors, queries = written(clean(vectors), "vectors"), written(clean(queries), "queries")
    shards, blocks = vectors.count() // SHARD_VECTORS + 1, queries.count() // QUERY_BLOCK + 1
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    radius = vectors.groupBy("size").agg((F.max(norm) * (1 + 1e-12)).alias("radius"))
    held = vectors.join(radius, "size").withColumn("shard", deal(shards)).withColumn("block", each(blocks))
    asked = queries.withColumn("block", deal(blocks)).withColumn("shard", each(shards))
    key = ["size", "shard", "block"]
    found = (held.groupBy(*key).cogroup(asked.groupBy(*key))
             .applyInArrow(_search_shard(k, slack), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
