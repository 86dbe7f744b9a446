"""Exact search for documents whose term sets nearly coincide.

Two sets with a Jaccard similarity of t or more must share one of their rarest terms: if
a set of n terms is sorted from rare to common, it is enough to look at its first
n - ceil(t * n) + 1.  Documents are therefore matched on those terms only, which few
others have, and every match is confirmed on the whole sets.  No pair is missed.

A set travels as one row of 64-bit hashes, so no row per term is joined to confirm a match.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.session import written

DOC = ["corpus", "doc_id"]
# The sets of a corpus are compared in blocks that hold about this many terms together.
BLOCK_TERMS = 1 << 22


def packed_sets(sets: DataFrame) -> DataFrame:
    """``corpus, doc_id, terms, lone``: each document's terms as hashes, from rare to common.

    ``lone`` counts the terms no other document of the corpus has; they come first.
    """
    frequency = sets.groupBy("corpus", "term").agg(F.count(F.lit(1)).alias("doc_freq"))
    cells = sets.join(frequency, ["corpus", "term"]).select(*DOC, F.struct("doc_freq", F.xxhash64("term").alias("term")).alias("cell"))
    packed = cells.groupBy(*DOC).agg(F.sort_array(F.collect_list("cell")).alias("cells"),
                                     F.count_if(F.col("cell.doc_freq") == 1).cast("int").alias("lone"))
    return packed.select(*DOC, F.col("cells.term").alias("terms"), "lone")


def same_sets(packed: DataFrame) -> DataFrame:
    """``corpus, doc_id, rep``: each document with the smallest doc id holding the same term set.

    Equal sets are packed in the same order; they are told apart by their size and two 64-bit hashes.
    """
    prints = packed.select(*DOC, F.size("terms").alias("n"), F.xxhash64(F.lit("a"), "terms").alias("h1"),
                           F.xxhash64(F.lit("b"), "terms").alias("h2"))
    reps = prints.groupBy("corpus", "n", "h1", "h2").agg(F.min("doc_id").alias("rep"))
    return prints.join(reps, ["corpus", "n", "h1", "h2"]).select(*DOC, "rep")


def rare_term_candidates(sets: DataFrame, least: float) -> DataFrame:
    """``corpus, a, b`` (a < b): the pairs that may have a Jaccard similarity of ``least`` or more.

    ``sets`` has a row for each ``corpus, doc_id, term``, or is what :func:`packed_sets` makes of them.
    """
    def at_least(value: Column) -> Column:
        return F.ceil(value - 1e-9).cast("int")

    packed = sets if "terms" in sets.columns else packed_sets(sets)
    n = F.size("terms")
    # A term of one document can't match, but it takes up one of the places.
    places = F.greatest(n - at_least(n * least) + 1 - F.col("lone"), F.lit(0))
    rarest = packed.select(*DOC, n.alias("n"), "lone", F.posexplode(F.slice("terms", F.col("lone") + 1, places)).alias("at", "term"))
    place = F.col("lone") + F.col("at") + 1
    a = rarest.select("corpus", "term", F.col("doc_id").alias("a"), F.col("n").alias("na"), place.alias("pa"))
    b = rarest.select("corpus", "term", F.col("doc_id").alias("b"), F.col("n").alias("nb"), place.alias("pb"))
    # What two documents can share from the first common term on, and what they have to.
    possible = F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) + 1
    needed = at_least((F.col("na") + F.col("nb")) * (least / (1 + least)))
    return a.join(b, ["corpus", "term"]).where((F.col("a") < F.col("b")) & (possible >= needed)).select("corpus", "a", "b").distinct()


def _compare(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
    """The similarity of each pair; ``sets`` has the documents of all pairs."""
    if pairs.empty:
        return pd.DataFrame({"corpus": [], "a": [], "b": [], "jaccard": []})
    distinct, numbers = np.unique(np.concatenate(sets["terms"].to_list()), return_inverse=True)
    terms = dict(zip(sets["doc_id"], np.split(numbers, np.cumsum(sets["terms"].str.len())[:-1])))
    size = dict(zip(sets["doc_id"], sets["n"]))
    held = np.zeros(distinct.size, dtype=bool)
    found = []
    for a, partners in pairs.groupby("a")["b"]:
        held[terms[a]] = True
        for b in partners:
            shared = np.count_nonzero(held[terms[b]])
            found.append((a, b, shared / (size[a] + size[b] - shared)))
        held[terms[a]] = False
    result = pd.DataFrame(found, columns=["a", "b", "jaccard"])
    result.insert(0, "corpus", pairs["corpus"].iloc[0])
    return result


def exact_jaccard(pairs: DataFrame, packed: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``corpus, a, b, jaccard`` of candidate pairs, from their whole sets.

    The documents of a corpus are dealt to blocks.  A set travels once to each pair of blocks
    where it has candidates, however many they are, and not with every candidate.
    """
    blocks = packed.groupBy("corpus").agg(F.ceil(F.sum(F.size("terms")) / block_terms).alias("blocks"))
    at = [F.pmod(F.xxhash64(end), F.col("blocks")) for end in ("a", "b")]
    placed = (pairs.join(F.broadcast(blocks), "corpus")
              .select("corpus", "a", "b", F.least(*at).alias("lo"), F.greatest(*at).alias("hi")))
    place = ["corpus", "lo", "hi"]
    wanted = placed.select(*place, F.explode(F.array("a", "b"))).distinct().toDF("corpus", "first", "second", "doc_id")
    # A term of one document is shared with none, so only the number of those matters.
    shareable = F.slice("terms", F.col("lone") + 1, F.size("terms"))
    sets = packed.select(*DOC, F.size("terms").alias("n"), shareable.alias("terms")).join(wanted, DOC)
    return (placed.groupBy(*place).cogroup(sets.groupBy("corpus", "first", "second"))
            .applyInPandas(_compare, "corpus string, a string, b string, jaccard double"))


def similar_sets(sets: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """All pairs of different sets with a similarity of ``least`` or more, and who holds each set.

    ``sets`` has each ``corpus, doc_id, term`` once.  Returns ``corpus, a, b, jaccard`` between
    representatives and ``corpus, doc_id, rep``, so a large group of copies is searched once.
    """
    packed = written(packed_sets(sets), "packed_sets")
    members = written(same_sets(packed), "same_sets")
    leaders = members.where(F.col("doc_id") == F.col("rep")).select(*DOC)
    distinct = packed.join(leaders, DOC, "left_semi")
    candidates = written(rare_term_candidates(distinct, least), "candidates")
    links = exact_jaccard(candidates, distinct).where(F.col("jaccard") >= least)
    return links, members
