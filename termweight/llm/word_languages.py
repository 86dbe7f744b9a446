"""Language of every word by a linear-chain conditional random field.

Words have affix, inner n-gram and whole-word (lexicon) features, hashed into one
table of weights per language; learned transitions tie neighbours together, so that
text which switches languages is labelled word by word.  Forward-backward gives each
word its language probabilities, and a document gets their mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.llm.text import IS_LETTER, TextBlock, mix, text_blocks
from termweight.session import written

FEATURES = 1 << 16
CHAIN_WORDS = 256
DOCS_PER_LANGUAGE = 300
SAMPLE_WORDS = 32
SAMPLES = 8_000
EPOCHS = 6
UNKNOWN = "und"


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of every word, one row each, the words' starts, and each text's first word."""
    cut = TextBlock(np.where(IS_LETTER[block.data], block.data, np.uint8(32)), block.offsets)
    starts, ends, firsts = cut.words()
    pieces = [(starts, ends)]
    pieces += [(starts, np.minimum(starts + k, ends)) for k in (1, 2, 3)]
    pieces += [(np.maximum(ends - k, starts), ends) for k in (1, 2, 3, 4)]
    pieces += [(np.minimum(starts + k, ends), np.minimum(starts + k + 3, ends)) for k in (1, 2)]
    columns = [mix(cut.fingerprints(a, b) + np.uint64(kind)) % np.uint64(FEATURES) for kind, (a, b) in enumerate(pieces)]
    return np.column_stack(columns).astype(np.int32), starts, firsts


class Chains:
    """Word sequences laid end to end, walked one position at a time over all of them."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        order = np.argsort(starts - ends, kind="stable")
        self.starts, self.ends = starts[order], ends[order]
        lengths = self.ends - self.starts
        self.active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(int(lengths.max(initial=0)))]

    def forward_backward(self, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled forward and backward values and the label probabilities of every word."""
        forward, backward = np.empty_like(emission), np.ones_like(emission)
        for t, n in enumerate(self.active):
            at = self.starts[:n] + t
            value = emission[at] if t == 0 else (forward[at - 1] @ transition) * emission[at]
            forward[at] = value / value.sum(axis=1, keepdims=True)
        for t in range(len(self.active) - 1, 0, -1):
            at = self.starts[:self.active[t]] + t
            value = (backward[at] * emission[at]) @ transition.T
            backward[at - 1] = value / value.sum(axis=1, keepdims=True)
        both = forward * backward
        return forward, backward, both / both.sum(axis=1, keepdims=True)


class LanguageModel:
    """Feature weights and transitions for a list of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((FEATURES, len(languages)), dtype=np.float32)
        self.transition = np.zeros((len(languages), len(languages)), dtype=np.float32)

    def emission(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(features), len(self.languages)), dtype=np.float32)
        for column in features.T:
            scores += self.weights[column]
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def fit(self, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Maximise the likelihood of equally long labelled sequences by adaptive gradient steps."""
        rng = np.random.default_rng(seed)
        count, length, width = features.shape
        squares = [np.full_like(self.weights, 1e-2), np.full_like(self.transition, 1.0)]
        size = 128
        for _ in range(EPOCHS):
            order = rng.permutation(count)
            for start in range(0, count, size):
                batch = order[start:start + size]
                x, y = features[batch].reshape(-1, width), labels[batch].reshape(-1)
                firsts = np.arange(len(batch)) * length
                emission, jump = self.emission(x), np.exp(self.transition)
                forward, backward, chance = Chains(firsts, firsts + length).forward_backward(emission, jump)
                gap = -chance
                gap[np.arange(len(y)), y] += 1
                slope = np.zeros_like(self.weights)
                for column in x.T:
                    np.add.at(slope, column, gap)
                after = np.setdiff1d(np.arange(len(y)), firsts)
                pair = forward[after - 1][:, :, None] * jump * (emission[after] * backward[after])[:, None, :]
                change = -(pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                np.add.at(change, (y[after - 1], y[after]), 1)
                for values, gradient, square, rate in ((self.weights, slope, squares[0], 0.2),
                                                       (self.transition, change, squares[1], 0.2)):
                    square += gradient ** 2
                    values += rate * gradient / np.sqrt(square)

    def label(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language probabilities of every word, the words' starts, and each text's first word.

        A sequence is a line of text, or ``CHAIN_WORDS`` words of a longer one.
        """
        features, starts, firsts = word_features(block)
        if not len(starts) or not self.languages:
            return np.zeros((len(starts), len(self.languages)), dtype=np.float32), starts, firsts
        breaks = np.searchsorted(starts, np.flatnonzero(block.data == 10))
        heads = np.unique(np.concatenate([firsts[:-1], breaks, [0]]))
        heads = heads[heads < len(starts)]
        sizes = np.diff(np.append(heads, len(starts)))
        parts = -(-sizes // CHAIN_WORDS)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        chain = np.repeat(heads, parts) + inner * CHAIN_WORDS
        chains = Chains(chain, np.append(chain[1:], len(starts)))
        return chains.forward_backward(self.emission(features), np.exp(self.transition))[2], starts, firsts


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the features of training texts into runs of ``SAMPLE_WORDS`` words; a shorter text is repeated to fill one."""
    for batch in batches:
        languages = batch.column("lang")
        for first, block in text_blocks(batch.column("text")):
            features, _, firsts = word_features(block)
            rows, owners = [], []
            for text in range(len(block)):
                if 0 < firsts[text + 1] - firsts[text] < SAMPLE_WORDS:
                    rows.append(np.resize(features[firsts[text]:firsts[text + 1]], (SAMPLE_WORDS, features.shape[1])).tobytes())
                    owners.append(first + text)
                for start in range(firsts[text], firsts[text + 1] - SAMPLE_WORDS + 1, SAMPLE_WORDS):
                    rows.append(features[start:start + SAMPLE_WORDS].tobytes())
                    owners.append(first + text)
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(owners, pa.int64())), pa.array(rows, pa.binary())],
                                             names=["lang", "features"])


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the texts of ``docs`` and their non-null ``lang``.

    A bounded sample by hash is used: ``DOCS_PER_LANGUAGE`` documents of each language and
    ``SAMPLES`` runs of words in all.  A third of the runs get the second half of another
    language's run, so that the model also learns where languages switch.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = written(docs.where("lang is not null and doc_id is not null").select("doc_id", "lang").distinct()
                     .withColumn("place", F.row_number().over(by_hash))
                     .where(F.col("place") <= DOCS_PER_LANGUAGE).drop("place"), "chosen")
    languages = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    model = LanguageModel(languages)
    if not languages:
        return model
    runs = docs.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text").mapInArrow(_samples, "lang string, features binary")
    some = Window.partitionBy("lang").orderBy(F.xxhash64("features"), "features")
    runs = (runs.withColumn("place", F.row_number().over(some))
            .where(F.col("place") <= max(SAMPLES // len(languages), 1)).select("lang", "features").toPandas())
    if len(runs):
        features = np.frombuffer(b"".join(runs["features"]), dtype=np.int32).reshape(len(runs), SAMPLE_WORDS, -1).copy()
        labels = np.repeat(np.searchsorted(languages, runs["lang"].to_numpy(str))[:, None], SAMPLE_WORDS, axis=1)
        rng = np.random.default_rng(1)
        mixed = rng.permutation(len(runs))[:len(runs) // 3]
        other, half = rng.permutation(mixed), SAMPLE_WORDS // 2
        features[mixed, half:], labels[mixed, half:] = features[other, half:], labels[other, half:]
        model.fit(features, labels)
    return model


def _predict(model: LanguageModel):
    """A column function from texts to their language and score; only texts travel to Python."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(texts: pa.Array) -> pa.Array:
        best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
        for first, block in text_blocks(texts) if model.languages else ():
            chance, _, firsts = model.label(block)
            sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0, dtype=np.float64)])
            mean = (sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)[:, None]
            rows = slice(first, first + len(block))
            best[rows], score[rows] = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], names=["lang_pred", "score"])
    return run


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with a struct ``found`` of ``lang_pred`` and ``score``."""
    # Not to be run again for a filter on its result.
    predict = F.arrow_udf(_predict(model), "lang_pred string, score double").asNondeterministic()
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), F.col("found")).otherwise(unknown)
    return docs.select(F.struct("*").alias("row"), "text", predict("text").alias("found")).select("row", found.alias("found"))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every document, with the mean probability of its words being in it.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one row per input
    row: ``doc_id, lang_pred, score``.  A text that is null or has no letter is ``und``
    with score 0, and so is every text if nothing was learned.
    """
    return (with_languages(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
            .select("row.doc_id", "found.lang_pred", "found.score"))
