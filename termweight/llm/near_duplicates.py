"""Near-duplicate documents by SetSketch registers.

Each document's shingle set is summarised by registers: the minimum of an
exponentially distributed hash, rounded down on a logarithmic scale and cut off at
both ends.  Registers of two sets merge by taking the larger one, and they agree
about as often as the sets resemble each other.  Bands of registers nominate
candidates, a joint maximum-likelihood estimate discards clearly unlike ones, and
the rest are confirmed on their full shingle sets.

Documents with identical sets are collapsed first.  In a bucket of equal bands each
member is compared with one leader.  Members still in different groups after that are
matched on their rarest shingles, which keeps every possible link, so a large group of
copies never becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.shingles import block_shingles, common, text_shingles
from termweight.llm.text import mix, text_blocks
from termweight.operators.components import connected_components
from termweight.session import written

BANDS, BAND_ROWS = 40, 5
REGISTERS = BANDS * BAND_ROWS
SCALE_BASE, RATE, TOP_REGISTER = 1.001, 20.0, 65535
SEEDS = np.random.default_rng(11).integers(0, 1 << 63, (2, REGISTERS), dtype=np.uint64) | np.uint64(1)
# Six standard errors of a register count below the threshold: no true link is lost here.
ESTIMATE_MARGIN = 0.2

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers of consecutive non-empty sets, one row per set."""
    least = np.empty((REGISTERS, len(starts)), dtype=np.uint64)
    for i in range(REGISTERS):
        np.minimum.reduceat(shingles * SEEDS[0, i] + SEEDS[1, i], starts, out=least[i])
    exponential = -np.log1p(-(least.T.astype(np.float64) + 1.0) / 2.0 ** 64.001) / RATE
    values = np.floor(1.0 - np.log(exponential) / np.log(SCALE_BASE))
    return np.clip(values, 0, TOP_REGISTER).astype(np.uint16)


def merge_registers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for first, block in text_blocks(batch.column("text")):
            sets = block_shingles(block)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            keys = np.zeros((2, len(sets)), dtype=np.uint64)
            sketches: list[bytes | None] = [None] * len(sets)
            bands: list[np.ndarray | None] = [None] * len(sets)
            if len(full):
                values = np.concatenate([sets[i] for i in full])
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                keys[0, full] = np.add.reduceat(mix(values), starts)
                keys[1, full] = np.add.reduceat(mix(~values), starts)
                rows = registers(values, starts)
                parts = rows.reshape(len(full), BANDS, BAND_ROWS).astype(np.uint64)
                folded = np.zeros((len(full), BANDS), dtype=np.uint64)
                for place in range(BAND_ROWS):
                    folded = mix(folded + parts[:, :, place] + SEEDS[0, place])
                folded = mix(folded + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                for row, i in enumerate(full):
                    sketches[i], bands[i] = rows[row].tobytes(), folded[row]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, len(block)), pa.array(sizes), pa.array(keys[0].view(np.int64)),
                 pa.array(keys[1].view(np.int64)), pa.array(sketches, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"])


def estimate_resemblance(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches with known set sizes.

    The likelihood counts the registers in which the first, the second or neither
    sketch is larger, and is concave in the similarity; its peak is found by
    ternary search over the values the two sizes allow.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1.0 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        tiny = 1e-12
        return (above * np.log(more + tiny) + below * np.log(less + tiny)
                + equal * np.log(np.maximum(1.0 - more - less, tiny)))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2


def _likely(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint16)
                    .reshape(-1, REGISTERS) for name in ("registers_a", "registers_b"))
            sizes = [batch.column(name).to_numpy().astype(float) for name in ("size_a", "size_b")]
            keep = estimate_resemblance(a, b, *sizes) >= threshold - ESTIMATE_MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(text_shingles(batch.column("text_a")), text_shingles(batch.column("text_b"))):
                shared = common(one, two)
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets resemble each other by ``percent`` or more."""
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("registers").alias(f"registers_{name}"),
                               F.col("n_shingles").alias(f"size_{name}"))

    size_ratio = F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    likely = written(pairs.join(side("a"), "a").join(side("b"), "b").where(size_ratio)
                     .mapInArrow(_likely(percent / 100), "a long, b long").distinct(), "likely")
    return (likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(_confirm(percent), "a long, b long").distinct())


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, block in text_blocks(batch.column("text")):
            sets = [s for s in block_shingles(block) if len(s)]
            keys = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["set_a", "shingles"])


def _sharing_rare_shingles(apart: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents from different components that could still be linked.

    A set has to share ``percent`` of its shingles with any set it is linked to.  So two
    linked sets have a common shingle among the rarest of each, where the rest of either
    set is too small for a link.  Shingles that no other set holds are counted but not
    matched.  A match must also leave enough shingles from there on, in both sets, for a
    link; the first common shingle of linked sets always does.  No link is lost, and
    documents that resemble a large group only loosely are not compared with its members.  Members of the component that is largest in a
    bucket are compared with the others there, never with each other.
    """
    sets = written(texts.join(apart.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
                   .mapInArrow(_shingle_sets, "set_a long, shingles array<long>"), "shingle_sets")
    held = sets.select("set_a", F.explode("shingles").alias("shingle"))
    held_twice = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = (held.join(held_twice, "shingle").groupBy("set_a")
              .agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("ranked")))
    needed = f"cast(({percent} * n_shingles + 99) div 100 as int)"
    rarest = F.expr(f"slice(ranked, 1, greatest(0, size(ranked) + 1 - {needed}))")
    sizes = apart.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    keys = written(apart.join(sizes, "component").join(ranked, "set_a")
                   .select("doc_id", "component", "members", "n_shingles", F.size("ranked").alias("matchable"),
                           F.posexplode(rarest.shingle).alias("place", "shingle"))
                   .withColumn("rest", F.col("matchable") - F.col("place")).drop("matchable", "place"),
                   "rare_shingles")
    mixed = (keys.groupBy("shingle")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                  F.max(F.struct("members", "component")).component.alias("main"))
             .where("low < high").select("shingle", "main"))
    keys = written(keys.join(mixed, "shingle"), "mixed_buckets")
    return (keys.where("component <> main").alias("x").join(keys.alias("y"), "shingle")
            .where("y.component = y.main or x.component < y.component")
            .where(f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.n_shingles + y.n_shingles)")
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
            .distinct())


def near_duplicate_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents linked by shingle sets that resemble each other by ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest
    doc_id reachable over links, itself included) and ``kept`` (whether it is that
    smallest one).  Null, empty and blank texts have an empty set and no links.  Rows
    that repeat a doc_id count as versions of one document and share its component; a
    null doc_id has no component of its own and is kept unless a copy with an id exists.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(docs.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    set_key = ["n_shingles", "set_a", "set_b"]
    classes = (sketches.where("n_shingles > 0").groupBy(*set_key)
               .agg(F.min("doc_id").alias("first_id")))
    leaders = written(sketches.join(classes.select(F.col("first_id").alias("doc_id"), *set_key),
                                    ["doc_id", *set_key], "left_semi").dropDuplicates(["doc_id", *set_key]),
                      "distinct_sets")

    member = leaders.select("doc_id", F.explode("bands").alias("band"))
    # The leader is the member with most company over all its bands: others resemble it most.
    met = written(member.join(member.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band"), "bands")
    company = met.groupBy("doc_id").agg(F.sum("n").alias("company"))
    bucket = (met.join(company, "doc_id").groupBy("band")
              .agg(F.max(F.struct("company", "doc_id")).doc_id.alias("leader")))
    shared = written(met.select("band", "doc_id").join(bucket, "band"), "buckets")
    # Texts move once: only those in a shared bucket are needed, by both rounds of confirmation.
    texts = written(docs.join(shared.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "texts")
    stars = shared.where("doc_id <> leader").select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    links = written(_confirmed(stars, leaders, texts, percent), "star_links")
    groups = connected_components(links, "a", "b")

    placed = (shared.join(groups, F.col("doc_id") == F.col("node"), "left")
              .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")
                                       ).where("low < high").select("band")
    apart = placed.join(split, "band", "left_semi").select("doc_id", "component").distinct()
    apart = written(apart.join(leaders.select("doc_id", "n_shingles", "set_a"), "doc_id"), "split_buckets")
    across = _sharing_rare_shingles(apart, texts, percent).join(stars, ["a", "b"], "left_anti")
    more = written(_confirmed(across, leaders, texts, percent), "cross_links")

    versions = (sketches.where("n_shingles > 0").join(classes, set_key)
                .where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    groups = connected_components(links.union(more).union(versions), "a", "b")
    return (sketches.select("doc_id", "n_shingles", *set_key)
            .join(classes, set_key, "left")
            .join(groups, F.coalesce("doc_id", "first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id", "first_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                           F.col("component_id").isNull())))
