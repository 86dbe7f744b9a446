"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so a benchmark question is
found again after its numbers or names were changed.  Windows of such template
words are matched by fingerprint; around each match the words are compared, and a
passage counts only if the values behind its placeholders were exchanged
consistently along it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.text import BLOCK_BYTES, TextBlock, mix, text_blocks
from termweight.session import written

WINDOW = 8
LITERALS = 4
PASSAGE_WORDS = 13
SHORTEST_ITEM = 3
ROWS = 2048
FILTER_BITS = 1 << 24

UNITS = ["mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
         "mg", "g", "kg", "ton", "tons", "ounce", "ounces", "pound", "pounds",
         "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents",
         "percent", "%", "degrees", "mph", "kph"]
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))

IS_DIGIT = np.zeros(256, dtype=bool)
IS_DIGIT[48:58] = True
IS_UPPER = np.zeros(256, dtype=bool)
IS_UPPER[65:91] = True
IS_EDGE = np.zeros(256, dtype=bool)
IS_EDGE[[ord(c) for c in ".,;:!?\"'()[]{}<>|*_`~"]] = True
ENDS_SENTENCE = np.zeros(256, dtype=bool)
ENDS_SENTENCE[[ord(c) for c in ".!?:|"]] = True

WINDOW_SCHEMA = "id long, window long, size int, position int, around binary, n_words int"


def _unit_marks() -> np.ndarray:
    data = np.frombuffer("".join(UNITS).encode(), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(u) for u in UNITS])])
    return TextBlock(data, offsets).fingerprints(offsets[:-1], offsets[1:])


def template_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template code and value of every word of an unlowered block, whether it begins a
    sentence, and each text's first word.

    Words lose punctuation at their edges.  Digits make a number; a unit follows a number
    in its sentence; a capital makes a name, wherever it stands, so that a word's code does
    not depend on what a text has before it.  Words of punctuation alone vanish.
    """
    low = TextBlock(block.data, block.offsets)
    starts, ends, firsts = block.words()
    data = np.concatenate([block.data, np.zeros(1, np.uint8)])
    closes = ENDS_SENTENCE[data[ends - 1]]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = closes[:-1]
    new[firsts[:-1][firsts[:-1] < len(starts)]] = True
    starts, ends = starts.copy(), ends.copy()
    while (edge := (starts < ends) & IS_EDGE[data[starts]]).any():
        starts += edge
    while (edge := (starts < ends) & IS_EDGE[data[ends - 1]]).any():
        ends -= edge
    keep = starts < ends
    firsts = np.concatenate([[0], np.cumsum(keep)])[firsts]
    starts, ends, new = starts[keep], ends[keep], new[keep]
    values = low.fingerprints(starts, ends)
    codes = values.copy()
    number = IS_DIGIT[data[starts]]
    codes[IS_UPPER[data[starts]]] = NAME
    after = np.zeros(len(starts), dtype=bool)
    after[1:] = number[:-1] & ~new[1:]
    codes[after & np.isin(values, _unit_marks())] = UNIT
    codes[number] = NUMBER
    return codes, values, new, firsts


def window_marks(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every window of ``size`` words: of its template if that has enough
    literal words to be recognised by, else of the words themselves."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64))
    n = len(codes) - size + 1
    literal = np.concatenate([[0], np.cumsum(codes > UNIT)])
    plain = np.flatnonzero(literal[size:] - literal[:n] < LITERALS)
    sums, exact = np.zeros(n, dtype=np.uint64), np.full(len(plain), 1, dtype=np.uint64)
    for place in range(size):
        sums += codes[place:place + n] * factors[place]
        exact += values[plain + place] * factors[place]
    sums[plain] = exact
    return mix(sums + np.uint64(size))


def _rows(ids: np.ndarray, marks: np.ndarray, size: int, at: np.ndarray, codes: np.ndarray, values: np.ndarray,
          firsts: np.ndarray, owner: np.ndarray, reach: int) -> pa.RecordBatch:
    """Windows with the codes and values of their words and of ``reach`` words on both sides; 0 is outside the text."""
    place = at[:, None] + np.arange(-reach, WINDOW + reach)
    inside = (place >= firsts[owner][:, None]) & (place < firsts[owner + 1][:, None])
    place = np.where(inside, place, 0)
    around = np.where(inside[:, None], np.stack([codes[place], values[place]], axis=1), np.uint64(0))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[owner], pa.int64(), from_pandas=True), pa.array(marks[at].view(np.int64)),
         pa.array(np.full(len(at), size, np.int32)), pa.array((at - firsts[owner]).astype(np.int32)),
         pa.array([row.tobytes() for row in around], pa.binary()), pa.array(np.diff(firsts)[owner].astype(np.int32))],
        names=["id", "window", "size", "position", "around", "n_words"])


def _item_windows(reach: int):
    """Every window of the benchmark items; an item shorter than a window is one window of its own size.

    A document may write the first word, or all words, with or without capitals.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, block in text_blocks(batch.column("text"), lower=False, block_bytes=BLOCK_BYTES // 2):
                codes, values, new, firsts = template_words(block)
                lengths = np.diff(firsts)
                begins = firsts[:-1][lengths > 0]
                other = codes.copy()
                other[begins] = np.where(codes[begins] == NAME, values[begins],
                                         np.where(codes[begins] > UNIT, NAME, codes[begins]))
                small = np.where(codes == NAME, values, codes)
                # A capital that begins a sentence need not be a name.
                known = np.where(new, small, codes)
                for size in np.unique(np.minimum(lengths[lengths >= SHORTEST_ITEM], WINDOW)).tolist():
                    starts = np.arange(len(codes) - size + 1)
                    owner = np.searchsorted(firsts, starts, side="right") - 1
                    fits = (starts + size <= firsts[owner + 1]) & (np.minimum(lengths[owner], WINDOW) == size)
                    for written_as in (codes, other, small):
                        yield _rows(ids[first:], window_marks(written_as, values, size), size, starts[fits], known,
                                    values, firsts, owner[fits], reach)
    return run


def _document_windows(mask: np.ndarray, sizes: list[int], reach: int):
    """The windows of documents that may be in the benchmark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, block in text_blocks(batch.column("text"), lower=False, block_bytes=BLOCK_BYTES // 2):
                codes, values, _, firsts = template_words(block)
                for size in sizes:
                    if len(codes) < size:
                        continue
                    marks = window_marks(codes, values, size)
                    bit = marks % np.uint64(FILTER_BITS)
                    at = np.flatnonzero((mask[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
                    owner = np.searchsorted(firsts, at, side="right") - 1
                    fits = at + size <= firsts[owner + 1]
                    at, owner = at[fits], owner[fits]
                    if size < LITERALS:
                        # Matched word for word, so once in a text is enough.
                        _, once = np.unique(np.stack([owner.astype(np.uint64), marks[at]]), axis=1, return_index=True)
                        at, owner = at[once], owner[once]
                    for cut in range(0, len(at), ROWS):
                        yield _rows(ids[first:], marks, size, at[cut:cut + ROWS], codes, values, firsts,
                                    owner[cut:cut + ROWS], reach)
    return run


def consistent_passages(item: np.ndarray, doc: np.ndarray, passage_words: int, short: np.ndarray) -> np.ndarray:
    """Which passages around matched windows agree, by row and first word.

    ``item`` and ``doc`` hold codes and values of the words around each window.  Words
    agree if they are equal or placeholders of one type; each placeholder value of the
    item must stand for one value of the document and the other way round.  With fewer
    than ``LITERALS`` literal words all values must be equal.  A ``short`` item is one
    passage, given as the first.
    """
    (codes, values), (doc_codes, doc_values) = item.swapaxes(0, 1), doc.swapaxes(0, 1)
    same = (values == doc_values) & (codes > 0) & (doc_codes > 0)
    agree = same | ((codes == doc_codes) & (codes > 0))
    slot = (codes > 0) & (codes <= UNIT)
    clash = (((values[:, :, None] == values[:, None]) != (doc_values[:, :, None] == doc_values[:, None]))
             & slot[:, :, None] & slot[:, None])

    def holds(part: slice, outside: np.ndarray) -> np.ndarray:
        known = ((codes[:, part] > UNIT).sum(axis=1) >= LITERALS) | (same[:, part] | outside).all(axis=1)
        return (agree[:, part] | outside).all(axis=1) & known & ~clash[:, part, part].any(axis=(1, 2))

    width = codes.shape[1]
    found = np.stack([holds(slice(a, a + passage_words), np.False_) for a in range(width - passage_words + 1)], axis=1)
    found[short] = False
    found[short, 0] = holds(slice(0, width), codes == 0)[short]
    return found


def _verify(passage_words: int, reach: int):
    """The passages of each pair of matched windows that agree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for cut in range(0, len(whole), ROWS):
                batch = whole.slice(cut, ROWS)
                item, doc = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint64)
                             .reshape(len(batch), 2, WINDOW + 2 * reach) for c in ("around", "doc_around"))
                n_words, position = (batch.column(c).to_numpy() for c in ("item_words", "position"))
                short = n_words <= passage_words
                row, start = np.nonzero(consistent_passages(item, doc, passage_words, short))
                start = np.where(short[row], 0, position[row] - reach + start)
                kept = batch.select(["doc_id", "item_id", "shift", "item_words"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(start.astype(np.int32))],
                                                 names=[*kept.schema.names, "start"])
    return run


def _filter_mask(windows: DataFrame) -> np.ndarray:
    """A bitmap of the benchmark's window fingerprints; 2 MB however large the benchmark is."""
    bit = F.col("window").bitwiseAND(FILTER_BITS - 1)
    rows = (windows.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32768).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).toLocalIterator())
    mask = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in rows:
        mask[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return mask


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Find the documents that hold a passage of a benchmark item, also with changed numbers, names or units.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``; other
    columns are ignored.  A passage is a stretch of ``passage_words`` template words
    (``WINDOW`` at least), or the whole item if it is shorter.  An item of one or two words
    matches nothing, since ordinary texts hold it by chance.  Along a passage,
    each placeholder value of the item must stand for exactly one value of the document
    and the other way round; a passage with fewer than ``LITERALS`` literal words must
    be there word for word.  Null or empty texts and rows without an id match nothing;
    repeated rows count once.  Returns ``doc_id, item_id, matched_words, item_words``,
    one row per pair.
    """
    passage_words = max(passage_words, WINDOW)
    reach = passage_words - WINDOW
    items = written(benchmark.where("item_id is not null")
                    .select(F.col("item_id").cast("long").alias("id"), "text").distinct()
                    .mapInArrow(_item_windows(reach), WINDOW_SCHEMA).distinct(), "benchmark_windows")
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())
    found = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
             .mapInArrow(_document_windows(_filter_mask(items), sizes, reach), WINDOW_SCHEMA))
    matches = (found.select(F.col("id").alias("doc_id"), "window", "size", F.col("position").alias("at"),
                            F.col("around").alias("doc_around"))
               .join(items.select(F.col("id").alias("item_id"), "window", "size", "position", "around",
                                  F.col("n_words").alias("item_words")), ["window", "size"])
               .select("doc_id", "item_id", (F.col("at") - F.col("position")).alias("shift"), "item_words",
                       "position", "around", "doc_around"))
    passages = matches.mapInArrow(_verify(passage_words, reach),
                                  "doc_id long, item_id long, shift int, item_words int, start int")
    words = F.count_distinct("start") - 1 + F.least(F.lit(passage_words), F.max("item_words"))
    return (passages.groupBy("doc_id", "item_id", "shift").agg(words.alias("words"), F.max("item_words").alias("item_words"))
            .groupBy("doc_id", "item_id")
            .agg(F.max("words").cast("int").alias("matched_words"), F.max("item_words").alias("item_words")))
