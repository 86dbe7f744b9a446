"""Sets of word shingles as 64-bit fingerprints, and their exact resemblance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from termweight.llm.text import TextBlock, mix, text_blocks

SHINGLE_WORDS = 5
MULTIPLIERS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                        0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F,
                        0xEB44ACCAB455D165, 0x9C6E6877736C46E3], dtype=np.uint64)


def block_shingles(block: TextBlock, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text of a block, sorted.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    if size > len(MULTIPLIERS):
        raise ValueError(f"shingles hold at most {len(MULTIPLIERS)} words")
    starts, ends, firsts = block.words()
    words = block.fingerprints(starts, ends)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    joined = np.zeros(len(words), dtype=np.uint64)
    for place in range(size):
        joined += padded[place:place + len(words)] * MULTIPLIERS[place]
    joined = mix(joined)
    sets = []
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if last - first >= size:
            sets.append(np.unique(joined[first:last - size + 1]))
        elif last > first:
            whole = (words[first:last] * MULTIPLIERS[:last - first]).sum(dtype=np.uint64)
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(words[:0])
    return sets


def text_shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The shingle set of every text of a column, in order."""
    for _, block in text_blocks(column):
        yield from block_shingles(block, size)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted distinct arrays share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    places = np.searchsorted(b, a)
    places[places == len(b)] = 0
    return int((b[places] == a).sum())
