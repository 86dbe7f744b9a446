"""Vectorised access to the bytes of a text column inside Arrow tasks.

A :class:`TextBlock` holds several whole texts as one byte array.  Words are runs
of bytes other than space, tab, LF, VT, FF and CR, with A-Z lower-cased.  Any
substring gets a 64-bit fingerprint from prefix sums of a polynomial hash, so
words, affixes, n-grams and long windows are all hashed without Python loops.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[97:123] = IS_LETTER[65:91] = IS_LETTER[128:] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``length``; kept per worker."""
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(steps)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = np.array(values, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class TextBlock:
    """Whole texts laid end to end; ``offsets[i]:offsets[i + 1]`` are the bytes of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sums(self) -> np.ndarray:
        if self._sums is None:
            n = len(self.data)
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            terms = BYTE_VALUES[self.data]
            terms *= _power_table(BASE, n)[:n]
            np.cumsum(terms, out=self._sums[1:])
        return self._sums

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A fingerprint of each substring; equal bytes give equal values at any position."""
        table = _power_table(BASE_INVERSE, len(self.data) + 1)
        return mix((self.sums[ends] - self.sums[starts]) * table[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the place of each text's first word (one more at the end)."""
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~IS_SPACE[self.data]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        begins[cuts] = True
        ends[cuts] = True
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends), np.searchsorted(starts, self.offsets)


def text_blocks(column: pa.Array, lower: bool = True,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a string column into blocks of whole texts of about ``block_bytes``, with their first row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = (np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None
            else np.zeros(0, dtype=np.uint8))
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, TextBlock(data[offsets[first]:offsets[last]],
                               offsets[first:last + 1] - offsets[first], lower)
        first = last


def group_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive groups given by their starts plus one final end; empty groups give 0."""
    sums = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[starts[1:]] - sums[starts[:-1]]
