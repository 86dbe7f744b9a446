"""Collapse logged conversation snapshots and render the longest ones for chat training.

A chat service that logs the whole history at every turn stores each conversation
many times, each copy a prefix of the next.  Every turn gets a rolling fingerprint
of the conversation up to it; a conversation whose full fingerprint is another
one's proper prefix is a snapshot, and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.session import written

TURN_BLOCK = 1024
PART_TURNS = 256
DEFAULT_ROLE = "user"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1 and fingerprint every prefix.

    Positions and fingerprints are built per block of turns and then carried over
    from block to block, so that no task needs one whole conversation.
    """
    turns = (turns.where("conv_id is not null")
             .select("conv_id", "turn", F.coalesce("role", F.lit(DEFAULT_ROLE)).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text")).distinct()
             .withColumn("block", F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(2 ** 62))))
    in_block = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turns = written(turns.withColumn("place", F.row_number().over(in_block).cast("long")), "turns")
    sizes = turns.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("conv_id", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    turns = (turns.join(before, ["conv_id", "block"])
             .withColumn("position", F.col("place") + F.col("before"))
             .withColumn("mark_a", F.xxhash64("position", "role", "text"))
             .withColumn("mark_b", F.xxhash64("text", "position", "role", F.lit("second"))))
    marks = turns.groupBy("conv_id", "block").agg(F.bit_xor("mark_a").alias("sum_a"), F.bit_xor("mark_b").alias("sum_b"))
    marks = marks.select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c)
                                               for c in ("sum_a", "sum_b")])
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.join(marks, ["conv_id", "block"])
            .withColumn("prefix_a", F.bit_xor("mark_a").over(running).bitwiseXOR(F.col("sum_a")))
            .withColumn("prefix_b", F.bit_xor("mark_b").over(running).bitwiseXOR(F.col("sum_b")))
            .select("conv_id", "position", "role", "text", "prefix_a", "prefix_b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids of conversations that no longer conversation begins with; of equal ones the smallest id."""
    prefix = ["position", "prefix_a", "prefix_b"]
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("n_turns"))
    marked = turns.select("conv_id", *prefix).join(lengths, "conv_id")
    proper = marked.where("position < n_turns").select(*prefix).distinct()
    whole = marked.where("position = n_turns").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"),
                                                                    F.count(F.lit(1)).alias("n_copies"))
    return (whole.join(proper, prefix, "left_anti")
            .select("conv_id", F.col("position").alias("n_turns"), "n_copies"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation with role markers.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.  Rows
    without a conv_id belong to no conversation and are left out, fully repeated rows
    count once, a null role is the user's, a null text is empty, and turns without a
    number come last.  Returns ``conv_id, part, n_turns, n_copies, text``: parts of up
    to ``PART_TURNS`` turns whose texts, joined in order, are the whole conversation;
    ``n_copies`` counts equal logs of it.
    """
    turns = written(ordered_turns(turns), "prefixes")
    rendered = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("\n<|end|>\n"))
    return (turns.join(maximal_conversations(turns), "conv_id")
            .withColumn("part", F.floor((F.col("position") - 1) / PART_TURNS).cast("int"))
            .groupBy("conv_id", "part", "n_turns", "n_copies")
            .agg(F.array_sort(F.collect_list(F.struct("position", rendered.alias("turn")))).alias("turns"))
            .select("conv_id", "part", "n_turns", "n_copies", F.concat_ws("", "turns.turn").alias("text")))
