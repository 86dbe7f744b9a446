"""Toxicity by maximum-scoring segments.

Every word has a log-odds weight between toxic and clean training documents, with a
Dirichlet prior in proportion to overall frequency; a word that training says too
little about has that of its stem.  Less a constant drift,
the weights of a text form a sequence whose maximal segments, all found in one pass,
are its candidate passages.  Extreme-value statistics turn their scores into
evidence that does not grow with the length of a text, and a logistic curve fitted
on training documents turns evidence into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.text import IS_LETTER, TextBlock, mix, text_blocks
from termweight.session import written

STEM_CHARS = 6
TRAINING_DOCS = 20_000
KEPT_WORDS = 20_000
PRIOR_TOKENS = 2_000.0
MIN_Z = 4.0
DRIFT = 1.0

COUNTS = ["clean", "toxic", "clean_texts", "toxic_texts"]
SEGMENTS = "array<struct<start:int,end:int,score:double>>"


def word_marks(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint of every word and of its stem, start and end of the word, and each text's first word.

    Words are cut at every byte that is no letter; a stem is a word's first characters.
    No stem has the fingerprint of a word.
    """
    cut = TextBlock(np.where(IS_LETTER[block.data], block.data, np.uint8(32)), block.offsets)
    starts, ends, firsts = cut.words()
    characters = np.append(np.flatnonzero((cut.data & 0xC0) != 0x80), len(cut.data))
    at = np.searchsorted(characters, starts)
    stem_ends = np.minimum(characters[np.minimum(at + STEM_CHARS, len(characters) - 1)], ends)
    stems = mix(cut.fingerprints(starts, np.maximum(stem_ends, starts)) + np.uint64(1))
    return cut.fingerprints(starts, ends), stems, starts, ends, firsts


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence as (first, after last, score), in linear time.

    Each candidate remembers the running total left of it and at its end; a new positive
    score merges leftwards for as long as that raises the segment's total.
    """
    found: list[tuple[int, int, float, float]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, left, right = i, before, total
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= right:
                break
            start, left = found[k][0], found[k][2]
            del found[k:]
        found.append((start, i + 1, left, right))
    return [(start, end, right - left) for start, end, left, right in found]


class SegmentModel:
    """Weights of words and stems with the extreme-value constants of clean text."""

    def __init__(self, marks: np.ndarray, weights: np.ndarray, decay: float):
        order = np.argsort(marks)
        self.marks, self.weights, self.decay = marks[order], weights[order], decay

    def look_up(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words or stems the model has, and their weights."""
        if not len(self.marks):
            return np.zeros(len(marks), dtype=bool), np.zeros(len(marks))
        at = np.minimum(np.searchsorted(self.marks, marks), len(self.marks) - 1)
        known = self.marks[at] == marks
        return known, np.where(known, self.weights[at], 0.0)

    def passages(self, block: TextBlock) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of words and maximal segments (byte range, score) of each text."""
        words, stems, starts, ends, firsts = word_marks(block)
        known, weights = self.look_up(words)
        weights = np.where(known, weights, self.look_up(stems)[1]) - DRIFT
        sums = np.concatenate([[0.0], np.cumsum(weights)])
        positive = np.flatnonzero(weights > 0)
        cuts = np.searchsorted(positive, firsts)
        for text in range(len(block)):
            hits = positive[cuts[text]:cuts[text + 1]]
            segments = []
            if len(hits):
                # Between two positive words only their sum matters.
                gaps = sums[hits[1:]] - sums[hits[:-1] + 1]
                sequence = np.empty(2 * len(hits) - 1)
                sequence[::2], sequence[1::2] = weights[hits], gaps
                segments = [(int(starts[hits[a // 2]] - block.offsets[text]),
                             int(ends[hits[(b - 1) // 2]] - block.offsets[text]), score)
                            for a, b, score in maximal_segments(sequence.tolist())]
            yield int(firsts[text + 1] - firsts[text]), segments

    def evidence(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        """How far a text's segments exceed what chance gives in a text of its length.

        Segments of a score or more arise by chance at a rate that falls exponentially with
        the score; the evidence is the Poisson deviation of their number, at the score
        where it is largest, on a logarithmic scale.
        """
        best = 0.0
        for rank, score in enumerate(sorted((s for _, _, s in segments), reverse=True), 1):
            log_rate = math.log(n_words) - self.decay * score
            if math.log(rank) > log_rate:
                best = max(best, rank * (math.log(rank) - log_rate) - rank + math.exp(log_rate))
        return math.log1p(best)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the uses of each word and each stem in clean and toxic texts, and the texts that hold it."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for first, block in text_blocks(batch.column("text")):
            words, stems, _, _, firsts = word_marks(block)
            owner = np.repeat(np.arange(len(block)), np.diff(firsts))
            for marks, stem_of in ((words, stems), (stems, stems)):
                values, example, place = np.unique(marks, return_index=True, return_inverse=True)
                text, columns = owner, []
                for once in (False, True):
                    if once:
                        text, place = np.divmod(np.unique(text * len(values) + place), max(len(values), 1))
                    label = toxic[first + text]
                    columns += [np.bincount(place[label == k], minlength=len(values)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(stem_of[example].view(np.int64)), *map(pa.array, columns)],
                    names=["mark", "stem", *COUNTS])


def log_odds(clean: np.ndarray, toxic: np.ndarray, words: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds ratio of each word with an informative Dirichlet prior, and its expected share of clean words.

    ``words`` are all clean and toxic ones.  For the ratio the prior is at least half a use,
    so that a word without any clean use has a finite weight.
    """
    prior = PRIOR_TOKENS * (clean + toxic) / sum(words)
    least = np.maximum(prior, 0.5)
    odds = [np.log((c + least) / (n + PRIOR_TOKENS - c - prior)) for c, n in ((toxic, words[1]), (clean, words[0]))]
    return odds[0] - odds[1], (clean + prior) / (words[0] + PRIOR_TOKENS)


def association(clean: np.ndarray, toxic: np.ndarray, clean_texts: int, toxic_texts: int) -> np.ndarray:
    """Signed root of the log-likelihood ratio that a stem's texts are toxic more or less often than others.

    It compares to a normal deviate like a z-score, and stays valid where a count is zero.
    """
    texts = clean_texts + toxic_texts
    share = (clean + toxic) / texts
    ratio = np.zeros(len(clean))
    for held, of in ((clean, clean_texts), (toxic, toxic_texts)):
        for seen, expected in ((held, of * share), (of - held, of * (1 - share))):
            ratio += np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-300)), 0.0)
    return np.sign(toxic / toxic_texts - clean / clean_texts) * np.sqrt(2 * np.maximum(ratio, 0.0))


def score_decay(weights: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of the expected exponential score, which governs chance segments."""
    low, high = 0.0, 1.0
    value = lambda x: float((shares * np.exp(x * weights)).sum()) - 1.0
    while value(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 0 else (low, middle)
    return high


def telling_counts(counts: DataFrame, texts: tuple[int, int]) -> pd.DataFrame:
    """The counts of clear words, of clearly toxic stems and of all words with such a stem.

    A word is clear if its texts are more, or less, often toxic than others; one text
    that repeats it proves little.  The rest of the vocabulary stays on the executors.
    """
    def clear(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            z = association(frame["clean_texts"].to_numpy(float), frame["toxic_texts"].to_numpy(float), *texts)
            yield frame.assign(z=z)[np.where(frame["mark"] == frame["stem"], z, np.abs(z)) >= MIN_Z]

    found = written(counts.mapInPandas(clear, counts.schema.simpleString()[7:-1].replace(":", " ") + ", z double"), "clear")
    strongest = [found.where(kind).orderBy(F.abs("z").desc(), "mark").limit(KEPT_WORDS)
                 for kind in ("mark = stem", "mark != stem")]
    stems = strongest[0].select("stem")
    others = (counts.where("mark != stem").join(F.broadcast(stems), "stem", "left_semi")
              .join(F.broadcast(strongest[1].select("mark")), "mark", "left_anti").withColumn("z", F.lit(0.0)))
    return strongest[0].unionByName(strongest[1]).unionByName(others).toPandas()


def learn_segments(counts: pd.DataFrame, words: tuple[int, int]) -> SegmentModel:
    """A model of the words, and of the stems for other words, that tell toxic from clean texts.

    A word without a clear weight of its own takes its stem's only if no clean text has
    it, so harmless words are not blamed for what they begin with.
    """
    marks, stems, clean, toxic, z = (counts[c].to_numpy() for c in ("mark", "stem", "clean", "toxic", "z"))
    weight, share = log_odds(clean.astype(float), toxic.astype(float), words)
    weight = np.where(z != 0, weight, 0.0)
    is_stem = marks == stems
    lent = pd.Series(stems).map(dict(zip(marks[is_stem], weight[is_stem]))).fillna(0.0).to_numpy(float)
    own = is_stem | (z != 0) | (clean > 0)
    used, share = np.where(own, weight, lent)[~is_stem], share[~is_stem]
    decay = score_decay(np.append(used, 0.0) - DRIFT, np.append(share, 1 - share.sum()))
    return SegmentModel(marks[own].view(np.uint64), weight[own], decay)


def _evidence(model: SegmentModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                values, spans = [], []
                for n_words, segments in model.passages(block):
                    values.append(model.evidence(n_words, segments))
                    room = math.log(max(n_words, 1))
                    spans.append([{"start": a, "end": b, "score": s} for a, b, s in segments if model.decay * s > room])
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, len(block)), pa.array(values, pa.float64()), pa.array(spans, kind)],
                    names=["key", "evidence", "passages"])
    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton steps, with a weak pull towards a slope of one."""
    slope, intercept = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30)))
        w = weight * p * (1 - p) + 1e-9
        g = np.array([(weight * (y - p) * x).sum() - (slope - 1), (weight * (y - p)).sum() - 0.01 * intercept])
        h = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.clip(np.linalg.solve(h, g), -2, 2)
        slope, intercept = slope + step[0], intercept + step[1]
    return float(max(slope, 0.05)), float(intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Score every document for toxicity from 0 to 1.

    ``docs`` needs ``doc_id, text``; ``labels`` needs ``doc_id, toxic`` and holds only rows
    to learn from, of which at most ``training_docs``, taken by hash, are used.  Null
    labels teach nothing and a repeated id counts as toxic if any of its labels is.  Other
    columns are ignored.  Returns one row per input row, also for null ids and null or
    empty texts: ``doc_id, score, predicted`` and ``passages`` (byte ranges of
    significant segments with their scores).  Without labels every score is 0.5 or less.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs))
    training = written(docs.join(F.broadcast(written(chosen, "labels")), "doc_id"), "labelled")
    counts = written(training.select("text", "toxic")
                     .mapInArrow(_count, "mark long, stem long, " + ", ".join(f"{c} long" for c in COUNTS))
                     .groupBy("mark", "stem").agg(*[F.sum(c).alias(c) for c in COUNTS]), "word_counts")
    words = tuple(counts.where("mark != stem").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in COUNTS[:2]]).first())
    texts = dict(training.groupBy("toxic").count().toPandas().to_numpy().tolist())
    model = SegmentModel(np.zeros(0, np.uint64), np.zeros(0), 1.0)
    if all(words):
        model = learn_segments(telling_counts(counts, (texts[0], texts[1])), words)

    # The curve is fitted on how many training texts of each label have how much evidence.
    known = (training.select(F.col("toxic").cast("long").alias("key"), "text")
             .mapInArrow(_evidence(model), f"key long, evidence double, passages {SEGMENTS}")
             .groupBy("key", F.round("evidence", 2).alias("evidence")).count().toPandas())
    slope, intercept = fit_logistic(known["evidence"].to_numpy(float), known["key"].to_numpy(float),
                                    known["count"].to_numpy(float)) if len(known) else (1.0, 0.0)
    scored = (docs.select(F.col("doc_id").alias("key"), "text")
              .mapInArrow(_evidence(model), f"key long, evidence double, passages {SEGMENTS}"))
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + intercept)))
    return (scored.select(F.col("key").alias("doc_id"), score.alias("score"), "passages")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
