"""Removal of passages that occur more than once, by prefix-free parsing.

A byte string of ``length`` bytes is repeated if it starts at two places of the
corpus.  Rolling-hash triggers cut all texts alike: the trigger of a start is the
place of the smallest hash within the string that begins there, so equal strings
have their trigger at the same distance.  A phrase is a run of starts with one
trigger, together with every byte their strings reach.

Most triggers occur once and their phrases need no further look.  A phrase that
occurs twice is repeated as a whole.  What remains is a small dictionary of
different phrases around equal triggers, at the edges of repeated passages; there
the suffixes of the dictionary are brought together by their first ``length``
bytes, the part of the suffix order that decides whether a string is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.text import TextBlock, mix, text_blocks
from termweight.session import written

LENGTH = 200
TRIGGER_BYTES = 50
BUCKET_PHRASES = 5_000
LOCAL_PHRASES = 20_000

PHRASES = "trigger long, phrase long, text_key long, start int, starts int"
RANGES = "text_key long, start int, starts int"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:int,end:int>>"
CODEC = "zstd"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, for as many starts as have that many."""
    least, span = values.copy(), 1
    while span * 2 <= width:
        np.minimum(least[:-span], least[span:], out=least[:-span])
        span *= 2
    rest = width - span
    if rest:
        least[:-rest] = np.minimum(least[:-rest], least[rest:])
    return least[:len(values) - width + 1]


def phrases(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start, trigger fingerprint and phrase fingerprint of a block's phrases."""
    n, window = len(block.data), min(TRIGGER_BYTES, length)
    if n < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    places = np.arange(n - window + 1)
    hashes = block.fingerprints(places, places + window)
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    least = sliding_least(order, length - window + 1)
    text_end = np.repeat(block.offsets[1:], np.diff(block.offsets))[:len(least)]
    inside = np.arange(len(least)) + length <= text_end
    change = np.ones(len(least) + 1, dtype=bool)
    change[1:-1] = (least[1:] != least[:-1]) | ~inside[:-1] | ~inside[1:]
    first, last = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
    trigger = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = block.fingerprints(first, last + length) + mix((trigger - first).astype(np.uint64))
    return first, last, hashes[trigger], whole


def _parse(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for row, block in text_blocks(batch.column("text"), lower=False):
                first, last, trigger, whole = phrases(block, length)
                owner = np.searchsorted(block.offsets, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(keys[row + owner]),
                     pa.array((first - block.offsets[owner]).astype(np.int32)),
                     pa.array((last - first + 1).astype(np.int32))],
                    names=["trigger", "phrase", "text_key", "start", "starts"])
    return run


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec(CODEC)
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
        packed = [codec.compress(t.as_buffer(), asbytes=True) if n else b"" for t, n in zip(texts, sizes)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
            names=["doc_id", "text_key", "n_bytes", "packed"])


def _text(packed: pa.Scalar, n_bytes: int) -> bytes:
    return pa.Codec(CODEC).decompress(packed.as_buffer(), n_bytes, asbytes=True) if n_bytes else b""


def _phrase_bytes(length: int):
    """Cut the wanted phrases out of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, size, packed, wanted in zip(*(batch.column(c) for c in ("text_key", "n_bytes", "packed", "wanted"))):
                text = _text(packed, size.as_py())
                for w in wanted.as_py():
                    end = w["start"] + w["starts"] - 1 + length
                    rows.append((w["trigger"], w["n"], key.as_py(), w["start"], w["starts"], text[w["start"]:end]))
            columns = list(zip(*rows)) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["trigger", "n", "text_key", "start", "starts", "content"])
    return run


def _suffixes(content: pa.Array, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrase of each dictionary suffix and the fingerprint of its first ``length`` bytes."""
    joined = np.frombuffer(b"".join(content.to_pylist()), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum(starts + length - 1)])
    owner = np.repeat(np.arange(len(starts)), starts)
    places = np.arange(len(owner)) + owner * (length - 1)
    block = TextBlock(joined, offsets, lower=False)
    return owner, block.fingerprints(places, places + length)


def _ranges(keys: np.ndarray, first: np.ndarray, owner: np.ndarray, offset: np.ndarray) -> pa.Table:
    """Runs of neighbouring starts as ranges."""
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(owner)))
    return pa.table({"text_key": keys[owner[at]], "start": (first[owner[at]] + offset[at]).astype(np.int32),
                     "starts": size.astype(np.int32)})


def _match_suffixes(length: int, keep_first: bool):
    """Within a bucket of whole trigger groups, find the starts whose strings another phrase holds too.

    With ``keep_first`` the first place of each string, by text key and start, is left out.
    """
    def run(bucket: pa.Table) -> pa.Table:
        starts = bucket["starts"].to_numpy().astype(np.int64)
        owner, marks = _suffixes(bucket["content"].combine_chunks(), starts, length)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
        places = (bucket["start"].to_numpy()[owner] + offset, bucket["text_key"].to_numpy()[owner])
        order = np.lexsort((*places, marks)) if keep_first else np.argsort(marks, kind="stable")
        same = marks[order][1:] == marks[order][:-1]
        repeated = np.zeros(len(marks), dtype=bool)
        repeated[order[1:][same]] = True
        if not keep_first:
            repeated[order[:-1][same]] = True
            repeated &= (bucket["n"].to_numpy() == 1)[owner]
        return _ranges(bucket["text_key"].to_numpy(), bucket["start"].to_numpy(), owner[repeated], offset[repeated])
    return run


def _list_suffixes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                starts = batch.column("starts").to_numpy().astype(np.int64)
                owner, marks = _suffixes(batch.column("content"), starts, length)
                offset = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks.view(np.int64)), pa.array(batch.column("text_key").to_numpy()[owner]),
                     pa.array((batch.column("start").to_numpy()[owner] + offset).astype(np.int32)),
                     pa.array(np.ones(len(owner), dtype=np.int32))], names=["mark", "text_key", "start", "starts"])
    return run


def _spans(ranges: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by repeated strings."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["starts"] - 1 + length) for r in ranges or []):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    starts, ends = [0] + [e for _, e in spans], [s for s, _ in spans] + [len(text)]
    return b"".join(text[a:b] for a, b in zip(starts, ends))


def _describe(length: int):
    """Sum up what is removed from each text and what stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch.column(c) for c in ("doc_id", "n_bytes", "packed", "ranges"))
            for doc_id, size, packed, ranges in zip(*columns):
                spans = _spans(ranges.as_py(), length)
                kept = _without(_text(packed, size.as_py()), spans)
                rows.append((doc_id.as_py(), size.as_py(), sum(e - s for s, e in spans), len(spans),
                             hashlib.sha256(kept).hexdigest(), [{"start": s, "end": e} for s, e in spans]))
            columns = list(zip(*rows)) if rows else [[]] * 6
            types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
    return run


def _cut(length: int):
    """A column function that removes the given ranges from texts; null where there are none."""
    def run(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array([_without(text.as_buffer().to_pybytes(), _spans(own.as_py(), length)).decode(errors="ignore")
                         if text.is_valid and own.is_valid else None for text, own in zip(texts, ranges)], pa.string())
    return run


def _repeated_ranges(docs: DataFrame, packed: DataFrame, length: int, local_phrases: int, keep_first: bool = False) -> DataFrame:
    """The starts of repeated strings, as a list of ranges for each ``text_key`` that has any.

    With ``keep_first`` the first place of each string, by text key and start, is left out.

    Different phrases around one trigger are compared within one task up to
    ``local_phrases`` of them; the suffixes of larger groups are counted by a shuffle.
    """
    parse = docs.select("text_key", "text").mapInArrow(_parse(length), PHRASES)
    again = parse.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("trigger")
    found = written(parse.join(again, "trigger", "left_semi"), "phrases")

    dictionary = written(found.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "start", "starts")).alias("at")), "dictionary")
    first = (F.col("text_key") == F.col("at.text_key")) & (F.col("start") == F.col("at.start"))
    whole = (found.join(dictionary.where("n > 1").select("trigger", "phrase", "at"), ["trigger", "phrase"])
             .where(~first if keep_first else F.lit(True)).select("text_key", "start", "starts").distinct())
    mixed = (dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("n_phrases"), F.min("n").alias("fewest"))
             .where("n_phrases > 1" if keep_first else "n_phrases > 1 and fewest = 1").select("trigger", "n_phrases"))
    wanted = (dictionary.join(mixed, "trigger").groupBy("at.text_key")
              .agg(F.collect_list(F.struct("trigger", "n", "at.start", "at.starts")).alias("wanted")))

    content = written(packed.join(wanted, "text_key").dropDuplicates(["text_key"])
                      .mapInArrow(_phrase_bytes(length), "trigger long, n long, text_key long, start int, starts int, content binary")
                      .join(mixed, "trigger"), "contents")
    small = content.where(F.col("n_phrases") <= local_phrases)
    buckets = small.count() // BUCKET_PHRASES + 1
    near = (small.groupBy(F.pmod(F.xxhash64("trigger"), F.lit(buckets)).alias("bucket"))
            .applyInArrow(_match_suffixes(length, keep_first), RANGES))
    suffixes = content.where(F.col("n_phrases") > local_phrases).mapInArrow(_list_suffixes(length), "mark long, " + RANGES)
    shared = (suffixes.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "start")).alias("at"))
              .where("n > 1").select("mark", "at"))
    far = (suffixes.join(shared, "mark").where(~first if keep_first else F.lit(True))
           .select("text_key", "start", "starts"))

    return (whole.union(near).union(far).groupBy("text_key")
            .agg(F.collect_list(F.struct("start", "starts")).alias("ranges")))


def _packed(docs: DataFrame) -> DataFrame:
    """Texts under a key of their content; equal texts have equal repeated passages."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(_compress, "doc_id long, text_key long, n_bytes long, packed binary"))


def repeated_passages(docs: DataFrame, length: int = LENGTH, local_phrases: int = LOCAL_PHRASES) -> DataFrame:
    """Find every byte covered by a ``length``-byte string that starts at two places or more.

    ``docs`` needs ``doc_id`` and ``text`` (UTF-8; null is empty); other columns are
    ignored.  Strings never cross texts, may overlap, and are judged on the input as it
    is.  Returns one row per input row, also for repeated rows and null ids: ``doc_id,
    n_bytes, n_removed, n_spans`` (maximal removed runs), ``kept_sha256`` (of the other
    bytes) and ``spans`` (byte ranges removed).
    """
    packed = _packed(docs)
    ranges = _repeated_ranges(docs.select(F.xxhash64("text").alias("text_key"), "text"), packed, length, local_phrases)
    return packed.join(ranges, "text_key", "left").mapInArrow(_describe(length), RESULT)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, local_phrases: int = LOCAL_PHRASES) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text`` but at one of its places, all other columns as they are.

    Each repeated string stays at its first place, in an order of texts by a hash of their
    content, so nothing is lost from the corpus.  Equal texts are treated alike: drop exact
    copies before.  Characters of which only some bytes repeat go as a whole; a null text stays null.
    """
    # Not to be run again for a filter on its result.
    cut = F.arrow_udf(_cut(length), "string").asNondeterministic()
    key = F.xxhash64("text").alias("text_key")
    found = _repeated_ranges(docs.select(key, "text"), _packed(docs), length, local_phrases, keep_first=True)
    rows = docs.select(F.struct("*").alias("row"), key).join(found, "text_key", "left")
    return rows.select(*[(F.when(F.col("ranges").isNull(), F.col("row.text")).otherwise(cut("row.text", "ranges")).alias("text")
                          if name == "text" else F.col("row")[name].alias(name)) for name in docs.columns])
