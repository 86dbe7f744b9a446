"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are cut into pieces by character class, all at once for a block of texts.  A
minimal perfect hash finds the pieces that are whole entries of the vocabulary, which
most are.  The others are merged from single bytes: a heap gives the pair of lowest
rank, and linked bytes tell its neighbours.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from termweight.llm.text import TextBlock, mix, text_blocks

OTHER, LETTER, NUMBER, SPACE = range(4)
BUCKET_KEYS = 3
SEEDS_AT_ONCE = 1 << 10
CACHED_PIECES = 300_000

# What a Python worker has merged so far for each vocabulary; it outlives the worker's tasks.
_merged: dict[int, dict[int, bytes]] = {}


@cache
def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library itself sees it."""
    from tiktoken import Encoding

    single_bytes = {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        splitter = Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        members = bytes(splitter.encode_ordinary(every)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), dtype="<u4")] = kind
    return classes


def piece_bounds(block: TextBlock, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of a block starts and ends, in bytes.

    A piece is a run of letters, numbers or other visible characters with at most one
    space before it, an English ending such as ``'s`` or ``'ll``, or white space; the last
    white space before a visible run belongs to that run if it is a space, and stands
    alone if not.
    """
    begins = np.flatnonzero((block.data & 0xC0) != 0x80)
    n = len(begins)
    points = np.zeros(n + 3, dtype=np.uint32)
    points[:n] = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
    kinds = classes[points]
    heads = np.zeros(n + 3, dtype=bool)
    heads[np.searchsorted(begins, block.offsets)] = True
    heads[n:] = True
    start = heads.copy()
    start[1:n] |= kinds[1:n] != kinds[:n - 1]
    after_space = np.flatnonzero(start[1:n] & ~heads[1:n] & (kinds[:max(n - 1, 0)] == SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == ord(" ")]] = False
    quote = np.flatnonzero(start[:n] & (points[:n] == ord("'")))
    quote = quote[~heads[quote + 1]]
    second, third = points[quote + 1], points[quote + 2]
    short = np.isin(second, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        long |= (second == ord(a)) & (third == ord(b)) & ~heads[quote + 2]
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    starts = begins[start[:n]]
    return starts, np.append(starts[1:], len(block.data))[:len(starts)]


class PerfectHash:
    """Gives each of n distinct 64-bit keys its own place from 0 to n - 1.

    Keys fall into small buckets.  A bucket of several keys stores a seed that sends them
    all to free places; a bucket of one key stores its place, as a negative number.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.codes = np.zeros(self.size // BUCKET_KEYS + 1, dtype=np.int64)
        self.keys = np.zeros(self.size, dtype=np.uint64)
        buckets = self._bucket(keys)
        order = np.argsort(buckets, kind="stable")
        counts = np.bincount(buckets, minlength=len(self.codes))
        ends = np.cumsum(counts)
        taken = np.zeros(self.size, dtype=bool)
        largest_first = np.argsort(-counts, kind="stable")
        for bucket in largest_first[:int((counts > 1).sum())].tolist():
            members = keys[order[ends[bucket] - counts[bucket]:ends[bucket]]]
            seed = 0
            while True:
                seeds = np.arange(seed, seed + SEEDS_AT_ONCE, dtype=np.int64)
                places = self._places(members[None, :], seeds[:, None])
                rows = np.flatnonzero(~taken[places].any(axis=1))
                row = next((r for r in rows.tolist() if len(set(places[r].tolist())) == len(members)), None)
                if row is not None:
                    break
                seed += SEEDS_AT_ONCE
            self.codes[bucket] = seeds[row]
            taken[places[row]] = True
            self.keys[places[row]] = members
        single = np.flatnonzero(counts == 1)
        free = np.flatnonzero(~taken)
        self.codes[single] = -1 - free
        self.keys[free] = keys[order[ends[single] - 1]]

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(len(self.codes))).astype(np.int64)

    def _places(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key, -1 for keys that are not among those stored."""
        if not self.size:
            return np.full(len(keys), -1)
        codes = self.codes[self._bucket(keys)]
        places = np.where(codes < 0, -1 - codes, self._places(keys, codes))
        return np.where(self.keys[places] == keys, places, -1)


def merge_bytes(piece: bytes, ids: list[int], pairs: list[int], ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours of lowest rank, leftmost first, until no joined pair is in the vocabulary.

    ``ids`` has the id of every byte and ``pairs`` the rank of every two neighbouring bytes,
    -1 for those without one.  A heap entry packs a pair's rank with where it starts and
    ends.  It is out of date once the part after its first one no longer ends where the
    pair does.
    """
    n = len(piece)
    rank_of = ranks.get
    bits = n.bit_length()
    mask = (1 << bits) - 1
    after, before = [*range(1, n + 1), -1, -1], [*range(-1, n)]
    heap = [(rank << bits | left) << bits | left + 2 for left, rank in enumerate(pairs) if rank >= 0]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        end, left = entry & mask, entry >> bits & mask
        middle = after[left]
        if after[middle] != end:
            continue
        ids[left] = entry >> bits + bits
        after[left], after[middle], before[end] = end, n + 1, left
        if end < n:
            last = after[end]
            rank = rank_of(piece[left:last])
            if rank is not None:
                heappush(heap, (rank << bits | left) << bits | last)
        if left:
            first = before[left]
            rank = rank_of(piece[first:end])
            if rank is not None:
                heappush(heap, (rank << bits | first) << bits | end)
    joined, place = [], 0
    while place < n:
        joined.append(ids[place])
        place = after[place]
    return joined


class Vocabulary:
    """A tokenizer's pieces with their ids, ready to encode blocks of texts."""

    def __init__(self, tokenizer_file: str):
        rows = [line.split() for line in Path(tokenizer_file).read_text(encoding="ascii").splitlines()]
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in rows}
        pieces = list(self.ranks)
        ends = np.cumsum([0] + [len(p) for p in pieces])
        block = TextBlock(np.frombuffer(b"".join(pieces), dtype=np.uint8), ends, lower=False)
        keys = block.fingerprints(ends[:-1], ends[1:])
        self.whole = PerfectHash(keys)
        self.ids = np.zeros(len(pieces), dtype=np.int32)
        self.ids[self.whole.find(keys)] = list(self.ranks.values())
        self.classes = character_classes()
        self.pair_ranks = np.full(1 << 16, -1, dtype=np.int32)
        for piece, rank in self.ranks.items():
            if len(piece) == 2:
                self.pair_ranks[piece[0] << 8 | piece[1]] = rank
        self.single_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.name = hash((tuple(self.ranks), tuple(self.ranks.values())))

    def _merge_all(self, block: TextBlock, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The 32-bit ids of each piece that is not in the vocabulary, remembering those seen before."""
        data, merged, result = block.data.tobytes(), _merged.setdefault(self.name, {}), []
        singles = self.single_ids[block.data]
        pairs = self.pair_ranks[block.data[:-1].astype(np.int32) << 8 | block.data[1:]]
        for key, start, end in zip(keys.tolist(), starts.tolist(), ends.tolist()):
            ids = merged.get(key)
            if ids is None:
                if len(merged) >= CACHED_PIECES:
                    merged.clear()
                ids = merged[key] = array("i", merge_bytes(
                    data[start:end], singles[start:end].tolist(), pairs[start:end - 1].tolist(), self.ranks)).tobytes()
            result.append(ids)
        return result

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start (one more at the end)."""
        starts, ends = piece_bounds(block, self.classes)
        keys = block.fingerprints(starts, ends)
        places = self.whole.find(keys)
        missed = np.flatnonzero(places < 0)
        kinds, samples, kind = np.unique(keys[missed], return_index=True, return_inverse=True)
        samples = missed[samples]
        merged = self._merge_all(block, kinds, starts[samples], ends[samples])
        lengths = np.array(list(map(len, merged)), dtype=np.int64) // 4
        sizes = np.ones(len(starts), dtype=np.int64)
        sizes[missed] = lengths[kind]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.empty(bounds[-1], dtype=np.int32)
        hit = places >= 0
        ids[bounds[:-1][hit]] = self.ids[places[hit]]
        flat = np.frombuffer(b"".join(merged), dtype=np.int32)
        copies = lengths[kind]
        step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        ids[np.repeat(bounds[missed], copies) + step] = flat[np.repeat((np.cumsum(lengths) - lengths)[kind], copies) + step]
        return ids, bounds[np.searchsorted(starts, block.offsets)]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids``: every whole text as token ids, without special tokens.

    ``tokenizer_file`` lists a byte-level vocabulary's pieces in base64 with their ids, and
    must hold every single byte.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  Every row gives one row, also when it repeats or its id is null; a null or
    empty text has no ids.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column("text"), lower=False):
                ids, bounds = vocabulary.encode(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(block)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))], names=["doc_id", "ids"])

    schema = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with one more column ``bytes``: what its ``ids`` stand for; null ids give null."""
    rows = [line.split() for line in Path(tokenizer_file).read_text(encoding="ascii").splitlines()]
    pieces = np.full(max((int(rank) for _, rank in rows), default=0) + 1, None, dtype=object)
    for piece, rank in rows:
        pieces[int(rank)] = base64.b64decode(piece)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(pieces[ids.values.to_numpy()].tolist()) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "bytes"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("bytes", BinaryType())]))
