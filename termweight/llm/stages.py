"""The operators as stages of a corpus pipeline: each filters or rewrites a documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.llm.decontamination import benchmark_passages
from termweight.llm.near_duplicates import near_duplicate_components
from termweight.llm.packing import pack_documents
from termweight.llm.queries import held_out, table, tokenizer_file
from termweight.llm.repeated_passages import remove_repeated_passages
from termweight.llm.word_languages import UNKNOWN, train_language_model, with_languages


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any recognisable language; a missing ``lang`` becomes the one found."""
    found = with_languages(docs, train_language_model(docs.where(~held_out(5)))).select("row", "found.lang_pred")
    return found.where(F.col("lang_pred") != UNKNOWN).select(
        *[F.coalesce("row.lang", "lang_pred").alias("lang") if name == "lang" else F.col("row")[name].alias(name)
          for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and repeated rows once.

    Documents without an id come after all others, so a copy with an id is kept before them.
    """
    stand_in = F.lit((1 << 63) - 1) - F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", stand_in).alias("doc_id"), "text",
                       F.xxhash64("text").alias("text_key"))
    copies = near_duplicate_components(rows).where("not kept").select("doc_id").distinct()
    return (rows.drop("text").join(copies, "doc_id", "left_anti")
            .dropDuplicates(["doc_id", "text_key"]).select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that occur more than once, but for one of them, and the documents of which nothing is left."""
    kept = remove_repeated_passages(docs).where(F.length(F.trim("text")) > 0)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = benchmark_passages(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file())
