"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized whole, closed with an end id, and only those longer than a
sequence are cut.  Shorter pieces are packed best fit first; a local search then
moves documents between underfull sequences, or exchanges one or two of them for
one, whenever that raises the sum of squared fills, so that the emptiest sequences
drain away.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.session import written

CAPACITY = 1024
END_ID = 2
GROUP_PIECES = 50_000
CACHED_CHUNKS = 150_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

# How the byte-level tokenizer splits text before it merges bytes; a rank file doesn't hold this.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# This marker is one token wherever it stands in a text; its id follows those of the rank file.
TEXT_END = "<|endoftext|>"

# The tokenizer never joins text across a space that a visible character follows.
CHUNK_BREAK = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?=\s|\Z)")


class TextIds:
    """Token ids of whole texts as little-endian 32-bit bytes, remembering frequent chunks."""

    def __init__(self, ranks: str):
        from tiktoken import Encoding

        pairs = (line.split() for line in ranks.splitlines())
        self.tokenizer = Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs})
        self.text_end = np.array([self.tokenizer.n_vocab], dtype="<u4").tobytes()
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_ordinary(text), dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        return self.text_end.join(map(self._plain_ids, text.split(TEXT_END)))

    def _plain_ids(self, text: str) -> bytes:
        chunks = CHUNK_BREAK.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        known = self.known
        parts = [self._ids(chunks[0])]
        for chunk in chunks[1:]:
            ids = known.get(chunk)
            if ids is None:
                ids = self._ids(" " + chunk)
                if len(known) >= CACHED_CHUNKS:
                    known.clear()
                if len(chunk) < 64:
                    known[chunk] = ids
            parts.append(ids)
        return b"".join(parts)


def cut_lengths(n_ids: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, after a shorter first piece if need be."""
    rest = n_ids % capacity
    return [rest] * (rest > 0) + [capacity] * (n_ids // capacity)


def _pieces(ranks: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextIds(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length,
                                 zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start += length
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put the longest piece first into the fullest bin that still holds it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            place, room = len(bins), capacity
            bins.append([])
        bins[place].append(item)
        left = room - size
        if left:
            by_room[left].append(place)
            rooms |= 1 << left
    return bins


class OpenBins:
    """Underfull bins, found by a length they hold and by their fill; every bin also holds length 0."""

    def __init__(self):
        self.places: dict[tuple[int, int], set[int]] = defaultdict(set)
        self.fills: dict[int, int] = defaultdict(int)

    def add(self, number: int, held: list[int]) -> None:
        fill = sum(held)
        for length in {0, *held}:
            self.places[length, fill].add(number)
            self.fills[length] |= 1 << fill

    def remove(self, number: int, held: list[int]) -> None:
        fill = sum(held)
        for length in {0, *held}:
            self.places[length, fill].remove(number)
            if not self.places[length, fill]:
                del self.places[length, fill]
                self.fills[length] ^= 1 << fill

    def best_exchange(self, offered: int, source_fill: int, capacity: int) -> tuple[int, int, int]:
        """What taking ``offered`` adds to the squared fills at best, the length given back and the taker's fill.

        The fuller the taker, the more an exchange adds, so each length needs only the
        fullest bin that has room.
        """
        best = (0, 0, 0)
        for back, fills in self.fills.items():
            gain = offered - back
            if gain > 0 and (roomy := fills & ((2 << (capacity - gain)) - 1)):
                fill = roomy.bit_length() - 1
                best = max(best, (2 * gain * (fill + gain - source_fill), back, fill))
        return best


def drain_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the emptiest bins by moves and exchanges that raise the sum of squared fills.

    A step looks at lengths and fills, of which there are at most ``capacity``, and not at
    single bins, so the time grows in proportion to the number of bins.
    """
    size = lengths.tolist()
    bins = [list(b) for b in bins]
    held = [[size[i] for i in b] for b in bins]
    spare = len(bins) + -sum(size) // capacity
    open_bins, queue = OpenBins(), []
    for number, own in enumerate(held):
        if sum(own) < capacity:
            open_bins.add(number, own)
            queue.append((sum(own), number))
    heapq.heapify(queue)
    stuck: set[tuple[int, ...]] = set()
    while spare > 0 and queue:
        fill, source = heapq.heappop(queue)
        shape = tuple(sorted(held[source]))
        if fill != sum(shape) or not shape or shape in stuck:
            continue
        open_bins.remove(source, held[source])
        offers = {size[i] + size[j]: (i, j) for i, j in combinations(bins[source], 2)} | {size[i]: (i,) for i in bins[source]}
        (worth, back, taker_fill), offered = max((open_bins.best_exchange(n, fill, capacity), n) for n in offers)
        if worth <= 0:
            stuck.add(shape)
            open_bins.add(source, held[source])
            continue
        stuck.clear()
        target = next(iter(open_bins.places[back, taker_fill]))
        open_bins.remove(target, held[target])
        returned = [next(i for i in bins[target] if size[i] == back)] if back else []
        bins[source] = [i for i in bins[source] if i not in offers[offered]] + returned
        bins[target] = [i for i in bins[target] if i not in returned] + list(offers[offered])
        spare -= not bins[source]
        for number in (source, target):
            held[number] = [size[i] for i in bins[number]]
            if 0 < sum(held[number]) < capacity:
                open_bins.add(number, held[number])
                heapq.heappush(queue, (sum(held[number]), number))
    return [b for b in bins if b]


def _pack_group(capacity: int):
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")])
        lengths = pieces["length"].to_numpy()
        sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
        for number, items in enumerate(drain_bins(best_fit(lengths, capacity), lengths, capacity)):
            sequence[items] = number
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        sequence += pieces["pack_group"].to_numpy().astype(np.int64) << 32
        return (pieces.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` ids as can be found.

    ``tokenizer_file`` lists a byte-level tokenizer's pieces in base64 with their ids.
    ``docs`` needs ``doc_id`` and ``text``; a null or empty text is its end id alone, and
    every row is packed, also when an id or a whole row repeats.  Returns one row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  Pieces are
    packed in random groups of about ``GROUP_PIECES``, enough for nearly full sequences
    at any total size; only a group's last sequence stays partly empty.
    """
    ranks = Path(tokenizer_file).read_text(encoding="ascii")
    pieces = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(_pieces(ranks, capacity, end_id), PIECE_SCHEMA), "pieces")
    whole = (pieces.where(F.col("length") == capacity)
             .withColumn("sequence_id", -1 - F.monotonically_increasing_id())
             .withColumn("offset", F.lit(0).cast("long")))
    short = pieces.where(F.col("length") < capacity)
    groups = short.count() // GROUP_PIECES + 1
    packed = (short.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "length"),
                                                    F.lit(groups)).cast("int"))
              .groupBy("pack_group")
              .applyInArrow(_pack_group(capacity), PIECE_SCHEMA + ", sequence_id long, offset long"))
    return whole.union(packed)
