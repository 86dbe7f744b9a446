"""The lines of a document that best match its weighted terms."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.functions import tokens as tok
from termweight.operators import stats, weights
from termweight.session import written
from termweight.sources.corpus import PART_LENGTH

DOC = ["corpus", "file_id", "doc_id"]
# Keys of two independent 64-bit hashes of terms.
HASHES = {"key_a": "0123456789abcdef", "key_b": "fedcba9876543210"}
MATCH = ["line_offset", "line", "similarity", "terms", "key_a", "key_b"]


def _matches(lines: pd.DataFrame, vector: pd.DataFrame, k: int) -> pd.DataFrame:
    """The lines of a part of a document that may be among its ``k`` best, with their cosines."""
    columns = [*DOC, *MATCH]
    if lines.empty or vector.empty:
        return pd.DataFrame({c: [] for c in columns})
    weight = vector.iloc[0]
    tokens = pc.split_pattern_regex(pa.array(lines["line"], pa.large_string()), tok.WHITESPACE_RUN)
    code = pc.index_in(tokens.flatten(), value_set=pa.array(weight["words"], pa.large_string()))
    parent = pc.list_parent_indices(tokens).to_numpy()
    code = code.fill_null(-1).to_numpy()
    size = len(weight["words"])
    cell, times = np.unique(parent[code >= 0] * size + code[code >= 0], return_counts=True)
    row, term = np.divmod(cell, size)
    in_vector = times * weight["icf"][term]
    product = np.bincount(row, in_vector * weight["score"][term], len(lines))
    square = np.bincount(row, in_vector * in_vector, len(lines))
    held = np.bincount(row, minlength=len(lines))
    found = lines.assign(similarity=0.0, terms=held, key_a=0, key_b=0)
    filled, starts = np.unique(row, return_index=True)
    for key, seed in HASHES.items():
        # Sums of hashes, each times its occurrences: equal for lines with the same terms equally often.
        sums = np.zeros(len(lines), dtype=np.int64)
        if filled.size:
            hashes = pd.util.hash_array(weight["words"], hash_key=seed, categorize=False).view(np.int64)
            sums[filled] = np.add.reduceat(hashes[term] * times, starts)
        found[key] = sums
    length = np.sqrt(np.sum(weight["score"] ** 2))
    found = found[(square > 0) & (length > 0)]
    found["similarity"] = product[found.index] / np.sqrt(square[found.index]) / length
    found = found.sort_values("line_offset", na_position="first").drop_duplicates(["terms", "key_a", "key_b"])
    if len(found) > k:
        # Rounded cosines may tie with the last one, so a little less is let through.
        found = found[found["similarity"] >= found["similarity"].nlargest(k).iloc[-1] - 1e-8]
    return found[columns]


def best_lines(doc_lines: DataFrame, num_docs: DataFrame, k: int = 3) -> DataFrame:
    """``corpus, doc_id, rank, line_offset, line, similarity``: each document's ``k`` best lines.

    ``doc_lines`` has each ``corpus, file_id, doc_id, line_offset, line`` once.  A line's vector
    holds its term occurrences times the terms' rarity in the corpus, a document's vector its
    scores; lines are ranked by the cosine of the two, rounded to 9 places, ties by offset.
    Lines of a document with the same terms equally often count once, at the first of them.
    Lines and documents whose terms all weigh nothing take no part.

    Each part of a document meets the document's vector in one task, so no occurrence of a
    term in a line becomes a row that is stored or sent.
    """
    counts = stats.term_counts(tok.terms_of(doc_lines, "line", "whitespace", ["corpus", "doc_id"]))
    scores = weights.score_counts(counts, num_docs)
    rarity = weights.icf_expr(F.col("doc_freq"), F.col("num_docs"), 10.0)
    cell = F.struct(F.col("term").alias("words"), "score", rarity.alias("icf"))
    vectors = (scores.select("corpus", "doc_id", cell.alias("cell")).groupBy("corpus", "doc_id")
               .agg(F.collect_list("cell").alias("cells"))
               .select("corpus", "doc_id", *[F.col(f"cells.{c}").alias(c) for c in ("words", "score", "icf")]))
    part = F.coalesce(F.floor(F.col("line_offset") / PART_LENGTH), F.lit(-1)).alias("part")
    placed = doc_lines.select(*DOC, "line_offset", "line", part)
    parts = placed.select(*DOC, "part").distinct().join(vectors, ["corpus", "doc_id"]).select(
        F.col("file_id").alias("vector_file"), F.col("part").alias("vector_part"), "words", "score", "icf")
    matches = (placed.groupBy("file_id", "part").cogroup(parts.groupBy("vector_file", "vector_part"))
               .applyInPandas(lambda lines, vector: _matches(lines, vector, k),
                              "corpus string, file_id bigint, doc_id string, line_offset bigint, line string, "
                              "similarity double, terms bigint, key_a bigint, key_b bigint"))
    first = F.min(F.struct("line_offset", F.round("similarity", 9).alias("similarity"), "line")).alias("first")
    distinct = written(matches, "line_matches").groupBy(*DOC, "terms", "key_a", "key_b").agg(first).select(*DOC, "first.*")
    order = Window.partitionBy("corpus", "doc_id").orderBy(F.desc("similarity"), "line_offset")
    chosen = distinct.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= k) & F.col("line_offset").isNotNull())
    return chosen.select("corpus", "doc_id", "rank", "line_offset", "line", "similarity")
