"""Clustering of vectors around centroids in exact integer arithmetic.

Components become integers, and each binary digit of a vector's 64 components is one
64-bit word, a bit plane.  The dot product of two vectors is then the sum, over pairs of
planes, of the bits both have set times the planes' weights, so distances are exact and
equal on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.session import written

SIZE = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
LARGEST = 1 << 27


def plane_weights(planes: int) -> np.ndarray:
    """What a set bit of each plane is worth; the last one holds the sign."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """One row of 64-bit words for each row of 64 integers."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact dot product of every vector of ``a`` with every vector of ``b``, both as planes."""
    weights = plane_weights(a.shape[1])
    result = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, outer in enumerate(weights):
        for j, inner in enumerate(weights):
            result += outer * inner * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
    return result


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid, the smaller one of equals, and its squared distance."""
    weights = plane_weights(planes.shape[1])
    own = np.zeros(len(planes), dtype=np.int64)
    for i, outer in enumerate(weights):
        for j, inner in enumerate(weights):
            own += outer * inner * np.bitwise_count(planes[:, i] & planes[:, j]).astype(np.int64)
    distances = own[:, None] - 2 * dot_products(planes, centroids) + np.diagonal(dot_products(centroids, centroids))
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _read_planes(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, planes)


def _pack(planes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("parts").flatten().to_numpy().reshape(-1, SIZE)
            words = to_planes(values, planes).view(np.int64).ravel()
            bounds = pa.array(np.arange(batch.num_rows + 1) * planes, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.ListArray.from_arrays(bounds, pa.array(words))],
                                             names=["vec_id", "planes"])
    return run


def _cluster_sums(centroids: np.ndarray):
    """Each task's number of vectors and component sums for every cluster it meets."""
    planes = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros((len(centroids), SIZE), dtype=np.int64)
        for batch in batches:
            words = _read_planes(batch, planes)
            cluster, _ = nearest(words, centroids)
            bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little").reshape(-1, planes, SIZE)
            for number in np.unique(cluster).tolist():
                members = bits[cluster == number]
                counts[number] += len(members)
                sums[number] += plane_weights(planes) @ members.sum(axis=0, dtype=np.int64)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met, pa.int32()), pa.array(counts[met]), pa.array(sums[met].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "members", "sums"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_read_planes(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])
    return run


def moved(packed: DataFrame, values: np.ndarray, planes: int) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; empty ones stay."""
    parts = packed.mapInArrow(_cluster_sums(to_planes(values, planes)), "cluster int, members long, sums array<long>")
    totals = (parts.select("cluster", "members", F.posexplode("sums").alias("place", "part"))
              .groupBy("cluster", "place").agg(F.sum("part").alias("total"), F.sum("members").alias("members")))
    values = values.copy()
    for row in totals.collect():
        values[row["cluster"], row["place"]] = row["total"] // row["members"]
    return values


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    seed: int = SEED) -> DataFrame:
    """Assign every vector of 64 components to the nearest of ``clusters`` centroids after ``rounds`` moves.

    A component x counts as the integer ``floor(scale * x)``.  The first centroids are the
    vectors whose ``seed:vec_id`` has the smallest SHA-256.  ``vectors`` needs ``vec_id`` and
    ``embedding``; other columns are ignored.  Null ids and vectors that are null, of another
    length, or hold a null or non-finite component take no part; nor does one with an integer
    of ``LARGEST`` or more in size, whose squared distances may not fit 64 bits.  Every row
    counts, also when rows repeat, and fewer vectors than ``clusters`` make fewer centroids.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``: the
    squared distance, its sum over the cluster and over all, and a digest of the centroid.
    """
    part = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.expr("""vec_id is not null and size(embedding) = 64
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    small = F.forall("parts", lambda x: (x > -LARGEST) & (x < LARGEST))
    whole = (vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), part.alias("parts")).where(small))
    largest = whole.agg(F.max(F.greatest(F.array_max("parts"), -F.array_min("parts")))).first()[0]
    planes = int(largest or 0).bit_length() + 1
    packed = written(whole.mapInArrow(_pack(planes), "vec_id long, planes array<long>"), "bit_planes")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(name, "parts").limit(clusters).collect()
    values = np.array([r["parts"] for r in first], dtype=np.int64).reshape(-1, SIZE)
    if len(values):
        for _ in range(rounds):
            values = moved(packed, values, planes)
    assigned = written(packed.mapInArrow(_assign(to_planes(values, planes)), "vec_id long, cluster int, distance long"),
                       "clusters")
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    every = sum(inertia.values())
    rows = [(number, total, every, hashlib.sha256(",".join(map(str, values[number].tolist())).encode()).hexdigest())
            for number, total in inertia.items()]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
