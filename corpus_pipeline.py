"""Preparing a text corpus for training: five stages from raw documents to packed sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweight.llm import stages
from termweight.session import written

STAGES = [
    ("identify languages", stages.keep_known_languages),
    ("drop near duplicates", stages.drop_near_duplicates),
    ("cut repeated passages", stages.cut_repeated_passages),
    ("drop leaked benchmark items", stages.drop_benchmark_leaks),
    ("pack sequences", stages.pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is written and read again for the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
