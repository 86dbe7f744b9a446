"""Scoring file versions as they arrive, against corpora that stand still.

Every upsert is one version, weighed by how often its corpus, as last scanned, holds its
terms.  Spark's state store drops redelivered events, each micro-batch writes to folders
named by its id, and a replayed batch writes the same rows again, so that every version
is scored once however the stream is cut or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.functions import tokens as tok
from termweight.operators import weights

VERSION = ["event_id", "corpus", "file_name"]
SCORE_SCHEMA = ("event_id bigint, corpus string, file_name string, term string, term_count bigint, doc_size bigint, "
                "doc_freq bigint, num_docs bigint, score double")


def score_versions(versions: DataFrame, vocab: DataFrame, num_docs: DataFrame) -> DataFrame:
    """One row per version and term: ``event_id, corpus, file_name, term, term_count, doc_size, doc_freq, num_docs, score``.

    ``versions`` (``event_id, corpus, file_name, text``) has each version once; a null text
    counts as empty and gives no row.  ``doc_freq`` is 0 for terms that ``vocab`` (``corpus,
    term, doc_freq``) lacks; versions of corpora that ``num_docs`` lacks give no row.
    """
    known = versions.join(num_docs, "corpus")
    counts = (tok.terms_of(known, "text", "whitespace", [*VERSION, "num_docs"])
              .groupBy(*VERSION, "num_docs", "term").agg(F.count(F.lit(1)).alias("term_count")))
    sizes = counts.groupBy("event_id").agg(F.sum("term_count").alias("doc_size"))
    frequency = F.coalesce("doc_freq", F.lit(0).cast("bigint"))
    cells = (counts.join(sizes, "event_id").join(vocab.select("corpus", "term", "doc_freq"), ["corpus", "term"], "left")
             .withColumn("doc_freq", frequency))
    score = (weights.tf_expr(F.col("term_count"), F.col("doc_size"), 10.0)
             * weights.icf_expr(F.col("doc_freq"), F.col("num_docs"), 10.0))
    return cells.select(*VERSION, "term", "term_count", "doc_size", "doc_freq", "num_docs", score.alias("score"))


def run_arrivals(events: DataFrame, vocab: DataFrame, num_docs: DataFrame, root: str):
    """Starts the job over streaming ``events``; it takes what is available and stops.

    ``<root>/scores`` gets the scores and ``<root>/unknown_corpora`` the versions whose
    corpus ``num_docs`` lacks.  Start it again with the same ``root`` to continue.
    """
    # Makes the table exist before the first version arrives.
    spark = events.sparkSession
    spark.createDataFrame([], SCORE_SCHEMA).write.mode("overwrite").parquet(f"{root}/scores/start")
    versions = events.where(F.col("action") == "upsert").dropDuplicates(["event_id"]).select(*VERSION, "text")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.join(num_docs, "corpus", "left_anti").select(*VERSION)
             .write.mode("overwrite").parquet(f"{root}/unknown_corpora/batch_id={batch_id}"))
            score_versions(batch, vocab, num_docs).write.mode("overwrite").parquet(f"{root}/scores/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (versions.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def arrival_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scores written so far."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{root}/scores/*")
