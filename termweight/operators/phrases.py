"""Fixed phrases: neighbouring tokens that stand together far more often than chance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.functions import tokens as tok
from termweight.session import written
from termweight.sources.corpus import PART_LENGTH

# A pair must occur this much more often than these many times, and than this multiple of chance.
SPARE_PAIRS = 5
TIMES_CHANCE = 10


def neighbours(lines: DataFrame) -> DataFrame:
    """``corpus, file_id, part, doc_id, tokens``: the tokens of every line in their order.

    ``lines`` may name the ``part`` of the file that a line is in, by which they are dealt already.
    """
    tokens = F.filter(tok.raw_tokens(F.col("line")), lambda t: t != "")
    part = F.col("part") if "part" in lines.columns else F.floor(F.col("line_offset") / PART_LENGTH).alias("part")
    return lines.select("corpus", "file_id", part, "doc_id", tokens.alias("tokens")).where(F.size("tokens") > 0)


def _pairs(tokens: DataFrame, *keep: str) -> DataFrame:
    """``keep..., term, following``: every token and the next one of its line, null after the last."""
    pairs = F.arrays_zip(F.col("tokens").alias("term"), F.slice("tokens", F.lit(2), F.size("tokens")).alias("following"))
    return tokens.select(*keep, F.explode_outer(pairs).alias("pair")).select(*keep, "pair.term", "pair.following")


def _exact(column: Column) -> Column:
    return column.cast("decimal(18,0)")


def fixed_phrases(tokens: DataFrame) -> DataFrame:
    """``corpus, term, following`` of the pairs where ``(pairs - 5) * tokens > 10 * count * count``, per corpus."""
    counts = written(_pairs(tokens, "corpus").groupBy("corpus", "term", "following")
                     .agg(F.count(F.lit(1)).alias("pairs")), "neighbour_counts")
    words = counts.groupBy("corpus", "term").agg(F.sum("pairs").alias("uses"))
    sizes = counts.groupBy("corpus").agg(F.sum("pairs").alias("tokens"))
    frequent = counts.where(F.col("following").isNotNull() & (F.col("pairs") > SPARE_PAIRS))
    first = words.withColumnRenamed("uses", "first_uses")
    second = words.select("corpus", F.col("term").alias("following"), F.col("uses").alias("second_uses"))
    beyond = (_exact(F.col("pairs") - SPARE_PAIRS) * _exact(F.col("tokens"))
              > _exact(F.col("first_uses") * TIMES_CHANCE) * _exact(F.col("second_uses")))
    return (frequent.join(first, ["corpus", "term"]).join(second, ["corpus", "following"]).join(sizes, "corpus")
            .where(beyond).select("corpus", "term", "following"))


def _read_part(lines: pa.Table, phrases: pa.Table) -> pa.Table:
    """The terms of a part of a document, given the phrases that occur in it."""
    tokens = pa.concat_arrays(lines["tokens"].chunks) if lines.num_rows else pa.array([], pa.list_(pa.string()))
    words, line = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
    begins = np.zeros(len(words), dtype=bool)
    if len(words) and phrases.num_rows:
        first, second = (pa.concat_arrays(phrases[c].chunks) for c in ("term", "following"))
        known = pc.unique(pa.concat_arrays([first, second]))
        code, a, b = (pc.index_in(x, value_set=known).fill_null(-1).to_numpy().astype(np.int64) for x in (words, first, second))
        joined = ((line[:-1] == line[1:]) & (code[:-1] >= 0) & (code[1:] >= 0)
                  & np.isin(code[:-1] * len(known) + code[1:], a * len(known) + b))
        at = np.arange(joined.size)
        loose = np.maximum.accumulate(np.where(joined, -1, at))
        begins[:-1] = joined & ((at - loose) % 2 == 1)
    starts = np.flatnonzero(begins)
    phrase = pc.binary_join_element_wise(words.take(pa.array(starts)), words.take(pa.array(starts + 1)), " ")
    terms = pc.replace_with_mask(words, pa.array(begins), phrase)
    taken = np.zeros(len(words), dtype=bool)
    taken[starts + 1] = True
    terms = terms.filter(pa.array(~taken))
    constant = {c: pa.repeat(lines[c][0], len(terms)) if lines.num_rows else pa.array([], pa.string()) for c in ("corpus", "doc_id")}
    return pa.table(constant | {"term": terms})


def phrase_tokens(tokens: DataFrame, phrases: DataFrame) -> DataFrame:
    """``corpus, doc_id, term``: the tokens of every line, read from its start, with phrases as one term.

    Where phrases overlap in a row, reading takes every second of them, beginning with the
    first; so a token's place in its row of overlapping phrases tells whether it begins one.

    Each part of a file meets the phrases that occur in it in one task, so tokens are not
    sent to find them: a part asks for its pairs by hash, and compares the answers as text.
    """
    key = F.xxhash64("corpus", "term", "following").alias("key")
    asked = _pairs(tokens, "file_id", "part", "corpus").select("file_id", "part", key).distinct()
    held = asked.join(phrases.select(key, "term", "following"), "key").select(
        F.col("file_id").alias("asking_file"), F.col("part").alias("asking_part"), "term", "following")
    return (tokens.groupBy("file_id", "part").cogroup(held.groupBy("asking_file", "asking_part"))
            .applyInArrow(_read_part, "corpus string, doc_id string, term string"))
