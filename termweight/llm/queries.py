"""Each operator applied to its whole input table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.llm.backoff_model import score_texts
from termweight.llm.byte_tokens import decode_ids, encode_texts
from termweight.llm.centroids import cluster_vectors
from termweight.llm.conversations import format_conversations
from termweight.llm.decontamination import benchmark_passages
from termweight.llm.lexical_search import ranked_search
from termweight.llm.near_duplicates import near_duplicate_components
from termweight.llm.nearest_vectors import nearest_vectors
from termweight.llm.packing import pack_documents
from termweight.llm.page_text import extract_main_text
from termweight.llm.repeated_passages import repeated_passages
from termweight.llm.toxicity import score_toxicity
from termweight.llm.word_languages import predict_languages, train_language_model


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(parts: int) -> Column:
    """Whether a document is kept out of training: one in ``parts``, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicate_components(table(spark, tables_dir, "documents"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what stays of it after repeated passages are removed."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability by a model learned from nine tenths of the documents."""
    return score_texts(table(spark, tables_dir, "documents").withColumn("held_out", held_out(10)))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    labels = table(spark, tables_dir, "labels").where(~held_out(5))
    scored = score_toxicity(table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted", "passages")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents."""
    docs = table(spark, tables_dir, "documents")
    predicted = predict_languages(docs, train_language_model(docs.where(~held_out(5))))
    return predicted.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in packed training sequences."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_file())


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items they leak."""
    return benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def chat_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer one begins with, rendered for training."""
    return format_conversations(table(spark, tables_dir, "conversations"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    encoded = encode_texts(table(spark, tables_dir, "documents"), tokenizer_file())
    printed = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return decode_ids(encoded, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(printed, 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster."""
    return cluster_vectors(table(spark, tables_dir, "embeddings"))
