"""Katz backoff language model over words, counted and evaluated on partitioned tables.

A word pair seen in training has its count discounted by Good-Turing; what that frees
goes to unseen successors in proportion to their single-word probability, with a
weight that makes every context's probabilities sum to one exactly.  Single words are
discounted alike, and what they free is the probability of one unknown word.

Texts are kept in blocks.  Each block lists its distinct words and pairs once per key
range; a task per range sums them over the whole corpus and sends every block the
totals of its own keys.  No task and no broadcast ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.text import TextBlock, mix, text_blocks
from termweight.session import written

BLOCK_BYTES = 4 << 20
TOP_DISCOUNTED = 5
BASE_COUNT = 0.1
SPARE_COUNT = 0.5
END, START = np.uint64(0x51ED270B7A3F1C2D), np.uint64(0x2545F4914F6CDD1D)
WORDS, PAIRS = 0, 1

BLOCKS = "block long, ids array<long>, held array<boolean>, sizes array<int>, texts binary, n_bytes long"
KEYS = "level int, part int, block long, keys binary, counts binary, n int"
TOTALS = "level int, part int, block long, totals binary, owned binary, n int, low_counts array<long>, tokens long, types long"
CODEC = "zstd"


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.Codec(CODEC).compress(planes.tobytes(), asbytes=True)


def unpack(packed: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.Codec(CODEC).decompress(packed, count * width, asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).reshape(-1).view(kind)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 20
    codec = pa.Codec(CODEC)
    for batch in batches:
        for first, block in text_blocks(batch.column("text"), block_bytes=BLOCK_BYTES):
            rows = slice(first, first + len(block))
            yield pa.RecordBatch.from_pylist(
                [{"block": number, "ids": batch.column("doc_id")[rows].to_pylist(), "held": batch.column("held")[rows].to_pylist(),
                  "sizes": np.diff(block.offsets).tolist(), "texts": codec.compress(block.data.tobytes(), asbytes=True),
                  "n_bytes": len(block.data)}],
                schema=pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                                  ("sizes", pa.list_(pa.int32())), ("texts", pa.binary()), ("n_bytes", pa.int64())]))
            number += 1


class Tokens:
    """The words of a stored block with an end after each text, and what came before each."""

    def __init__(self, row: dict):
        data = (np.frombuffer(pa.Codec(CODEC).decompress(row["texts"], row["n_bytes"], asbytes=True), dtype=np.uint8)
                if row["n_bytes"] else np.zeros(0, np.uint8))
        block = TextBlock(data, np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)]), lower=False)
        starts, ends, firsts = block.words()
        lengths = np.diff(firsts) + 1
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        is_end = np.zeros(self.bounds[-1], dtype=bool)
        is_end[self.bounds[1:] - 1] = True
        self.words = np.full(len(is_end), END)
        self.words[~is_end] = block.fingerprints(starts, ends)
        self.before = np.concatenate([[START], self.words[:-1]])
        self.before[self.bounds[:-1]] = START
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.train = ~np.array(row["held"], dtype=bool)[self.text]
        self.pairs = mix(self.before * np.uint64(3) + self.words)

    def keys(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct keys of a level and each token's place among them."""
        return np.unique(self.pairs if level else self.words, return_inverse=True)


def _list_keys(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)
        for batch in batches:
            for n in range(batch.num_rows):
                row = {c: batch.column(c)[n].as_py() for c in batch.schema.names}
                tokens = Tokens(row)
                for level in (WORDS, PAIRS):
                    keys, place = tokens.keys(level)
                    counts = np.bincount(place[tokens.train], minlength=len(keys)).astype(np.uint32)
                    cuts = np.append(np.searchsorted(keys, limits), len(keys))
                    rows = [{"level": level, "part": part, "block": row["block"], "n": int(b - a),
                             "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": pack(counts[a:b])}
                            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                        [("level", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()),
                         ("counts", pa.binary()), ("n", pa.int32())]))
    return run


def _sum_keys(group: pa.Table) -> pa.Table:
    """Total every key of a range over all blocks; its first training block owns it."""
    rows = group.to_pylist()
    sizes = [r["n"] for r in rows]
    keys = np.concatenate([np.cumsum(unpack(r["keys"], r["n"], np.uint64), dtype=np.uint64) for r in rows])
    counts = np.concatenate([unpack(r["counts"], r["n"], np.uint32) for r in rows]).astype(np.int64)
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, counts, minlength=len(distinct)).astype(np.int64)
    owned = np.zeros(len(keys), dtype=bool)
    seen = np.flatnonzero(counts)
    owned[seen[np.unique(place[seen], return_index=True)[1]]] = True
    low = np.bincount(np.minimum(totals, TOP_DISCOUNTED + 2), minlength=TOP_DISCOUNTED + 3)[1:TOP_DISCOUNTED + 2]
    result, end = [], 0
    for n, (row, size) in enumerate(zip(rows, sizes)):
        part = slice(end, end + size)
        end += size
        result.append({"level": row["level"], "part": row["part"], "block": row["block"], "n": size,
                       "totals": pack(np.minimum(totals[place[part]], 2 ** 32 - 1).astype(np.uint32)),
                       "owned": np.packbits(owned[part]).tobytes(), "low_counts": low.tolist() if n == 0 else None,
                       "tokens": int(totals.sum()) if n == 0 else 0, "types": int((totals > 0).sum()) if n == 0 else 0})
    return pa.Table.from_pylist(result, schema=pa.schema(
        [("level", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("totals", pa.binary()), ("owned", pa.binary()),
         ("n", pa.int32()), ("low_counts", pa.list_(pa.int64())), ("tokens", pa.int64()), ("types", pa.int64())]))


def good_turing(low_counts: list[int]) -> np.ndarray:
    """Discount factors by count, index 0 unused; the last one, for all higher counts, is 1.

    Where the counts of counts are too few for the estimate, half a count is taken off.
    """
    n = np.array([0, *low_counts], dtype=float)
    factors = np.ones(TOP_DISCOUNTED + 2)
    for r in range(1, TOP_DISCOUNTED + 1):
        factors[r] = (r - 0.5) / r
        if n[1] and n[r] and n[r + 1]:
            share = (TOP_DISCOUNTED + 1) * n[TOP_DISCOUNTED + 1] / n[1]
            value = ((r + 1) * n[r + 1] / (r * n[r]) - share) / (1 - share) if share < 1 else 0.0
            if 0 < value < 1:
                factors[r] = value
    return factors


class Discounts:
    """Corpus totals and discounts: everything of the model that does not grow with the corpus."""

    def __init__(self, words: dict, pairs: dict, texts: int):
        self.tokens, self.types, self.texts = words["tokens"], words["types"], texts
        self.factors = [good_turing(words["low"]), good_turing(pairs["low"])]
        kept = self.factors[WORDS][1:-1] * np.arange(1, TOP_DISCOUNTED + 1) * np.array(words["low"][:-1])
        high = self.tokens - (np.arange(1, TOP_DISCOUNTED + 1) * np.array(words["low"][:-1])).sum()
        self.unknown = 1.0 - (kept.sum() + high) / (self.tokens + SPARE_COUNT)

    def discounted(self, level: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[level][np.minimum(counts, TOP_DISCOUNTED + 1)]

    def word_chance(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounted(WORDS, counts) / (self.tokens + SPARE_COUNT), self.unknown)


def _totals(row: dict, level: int) -> tuple[np.ndarray, np.ndarray]:
    parts = sorted((t for t in row["model"] if t["level"] == level), key=lambda t: t["part"])
    return (np.concatenate([unpack(t["totals"], t["n"], np.uint32) for t in parts]).astype(np.int64),
            np.concatenate([np.unpackbits(np.frombuffer(t["owned"], np.uint8), count=t["n"]) for t in parts]).astype(bool))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Tokens]]:
    for batch in batches:
        for n in range(batch.num_rows):
            row = {c: batch.column(c)[n].as_py() for c in batch.schema.names}
            yield row, Tokens(row)


def _token_counts(row: dict, tokens: Tokens, model: Discounts) -> tuple[np.ndarray, ...]:
    """Training counts of every token, of its pair, and of the word before it."""
    keys, place = tokens.keys(WORDS)
    words = _totals(row, WORDS)[0][place]
    context = np.concatenate([[model.texts], words[:-1]])
    context[tokens.bounds[:-1]] = model.texts
    return words, context


def _score(model: Discounts):
    """Each text's sums over tokens, and the tokens whose context backs off."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens in _rows(batches):
            words, context = _token_counts(row, tokens, model)
            pairs = _totals(row, PAIRS)[0][tokens.keys(PAIRS)[1]]
            chance = model.word_chance(words)
            seen = pairs > 0
            chance[seen] = model.discounted(PAIRS, pairs[seen]) / (context[seen] + SPARE_COUNT)
            log = np.log10(chance)
            base = np.log10((words + BASE_COUNT) / (model.tokens + BASE_COUNT * (model.types + 1)))
            sums = [np.add.reduceat(v, tokens.bounds[:-1]) for v in (log, base, (words > 0).astype(np.int64))]
            backed = ~seen & (context > 0)
            marks, at = tokens.before[backed].view(np.int64), np.searchsorted(tokens.text[backed], np.arange(len(row["ids"]) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array((row["block"] << 20) + np.arange(len(row["ids"]))), pa.array(row["ids"], pa.int64()),
                 pa.array(row["held"], pa.bool_()), pa.array(np.diff(tokens.bounds)), pa.array(sums[2]), pa.array(sums[1]),
                 pa.array(sums[0]), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(marks))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "direct", "contexts"])
    return run


def _context_sums(model: Discounts):
    """For every context, sums over the seen successors that the block owns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens in _rows(batches):
            words, context = _token_counts(row, tokens, model)
            keys, place = tokens.keys(PAIRS)
            first = np.zeros(len(keys), dtype=np.int64)
            first[place] = np.arange(len(place))
            totals, owned = _totals(row, PAIRS)
            at = first[owned]
            marks, group = np.unique(tokens.before[at], return_inverse=True)
            used = np.bincount(group, model.discounted(PAIRS, totals[owned]) / (context[at] + SPARE_COUNT), len(marks))
            covered = np.bincount(group, model.word_chance(words[at]), len(marks))
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(used), pa.array(covered)],
                                             names=["context", "used", "covered"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text with a model learned from the texts that are not held out.

    ``docs`` needs ``doc_id``, ``text`` and ``held_out``; other columns are ignored.
    Tokens are lower-cased words and one end per text, so null and empty texts are an end
    alone.  Returns one row per input row, also for repeated rows and null ids: ``doc_id,
    held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10, single words with a tenth of a count added) and ``score``
    (log10 probability by the backoff model).
    """
    blocks = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("held_out", F.lit(False)).alias("held"),
                                 "text").mapInArrow(_to_blocks, BLOCKS), "text_blocks")
    size = blocks.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size(F.filter("held", lambda h: ~h))).alias("texts")).first()
    totals = written(blocks.mapInArrow(_list_keys(size["n"] // 2 + 1), KEYS).groupBy("level", "part")
                     .applyInArrow(_sum_keys, TOTALS), "totals")
    found = {level: {"low": [0] * (TOP_DISCOUNTED + 1), "tokens": 0, "types": 0} for level in (WORDS, PAIRS)}
    for r in totals.groupBy("level").agg(
            F.array(*[F.sum(F.col("low_counts")[i]) for i in range(TOP_DISCOUNTED + 1)]).alias("low"),
            F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).collect():
        found[r["level"]] = r.asDict()
    model = Discounts(found[WORDS], found[PAIRS], size["texts"] or 0)

    parts = totals.groupBy("block").agg(F.collect_list(F.struct("level", "part", "n", "totals", "owned")).alias("model"))
    joined = blocks.join(parts.hint("merge"), "block")
    scored = written(joined.mapInArrow(_score(model), "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                                       "base_score double, direct double, contexts array<long>"), "scored")
    sums = (joined.mapInArrow(_context_sums(model), "context long, used double, covered double")
            .groupBy("context").agg(F.sum("used").alias("used"), F.sum("covered").alias("covered")))
    weight = F.log10(F.greatest((1 - F.col("used")) / (1 - F.col("covered")), F.lit(1e-300)))
    backed = (scored.select("row", F.explode("contexts").alias("context")).groupBy("row", "context").count()
              .join(sums, "context").groupBy("row").agg(F.sum(weight * F.col("count")).alias("backoff")))
    return scored.join(backed, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("direct") + F.coalesce("backoff", F.lit(0.0))).alias("score"))
