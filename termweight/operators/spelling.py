"""Rare terms that are one edit away from a common one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 5
TIMES_RARER = 10
# Up to this length terms meet by what is left without one character, beyond it by an untouched half.
LONG = 33


def edit_keys(term: Column) -> Column:
    """Fingerprints of which any two terms one edit apart share at least one.

    An edit inserts, deletes or replaces a character or swaps two neighbours.  Leaving out
    one character at the right place makes both terms equal.  Long terms would have many
    such forms, so they use that one edit leaves the first or the last half as it was.
    """
    n = F.char_length(term)
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(
        F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, n))))
    halves = []
    for common in (n, n - 1):
        half = F.floor((common - 1) / 2).cast("int")
        halves += [F.xxhash64(F.lit("first"), common, F.substring(term, F.lit(1), half)),
                   F.xxhash64(F.lit("last"), common, F.substring(term, n - half + 1, half))]
    return F.concat(F.when(n <= LONG, F.array_append(shorter, F.xxhash64(term))).otherwise(F.array().cast("array<bigint>")),
                    F.when(n >= LONG, F.array(*halves)).otherwise(F.array().cast("array<bigint>")))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one character inserted, deleted, replaced or swapped with its neighbour turns ``a`` into ``b``."""
    n = F.char_length(a)
    swapped = F.exists(F.sequence(F.lit(1), n - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, n)) == b)
    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | ((distance == 2) & (n == F.char_length(b)) & swapped)


def corrections(vocab: DataFrame) -> DataFrame:
    """``term, correction, doc_freq, correction_doc_freq``: the commonest term one edit from each rare one.

    ``vocab`` has ``term, doc_freq``.  A correction is in at least ten times as many
    documents; ties go to the smallest by UTF-8 bytes.
    """
    long_enough = vocab.where(F.char_length("term") >= SHORTEST)
    common = long_enough.where(F.col("doc_freq") >= TIMES_RARER).select(
        F.col("term").alias("correction"), F.col("doc_freq").alias("correction_doc_freq"),
        F.explode(F.array_distinct(edit_keys(F.col("term")))).alias("key"))
    rare = long_enough.select("term", "doc_freq", F.explode(F.array_distinct(edit_keys(F.col("term")))).alias("key"))
    near = (rare.join(common, "key").where(F.col("correction_doc_freq") >= F.col("doc_freq") * TIMES_RARER)
            .where(one_edit_apart(F.col("term"), F.col("correction"))))
    best = near.groupBy("term", "doc_freq").agg(F.min(F.struct((-F.col("correction_doc_freq")).alias("order"), "correction")).alias("best"))
    return best.select("term", F.col("best.correction").alias("correction"), "doc_freq",
                       (-F.col("best.order")).alias("correction_doc_freq"))
