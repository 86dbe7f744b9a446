"""Named input tables, stored one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_FILES = "corpus_files"
FILE_LINES = "file_lines"
FILE_EVENTS = "file_events"
STAGE_LINES = "stage_lines"
RUN_MANIFEST = "run_manifest"
STAGE_FILES = "stage_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def store(df: DataFrame, tables_dir: str, name: str) -> None:
    """Write ``df`` as table ``name`` of ``tables_dir``, replacing an earlier one."""
    df.write.mode("overwrite").parquet(table_path(tables_dir, name))


def listing_and_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The directory listing and the line scan of the corpora."""
    return load(spark, tables_dir, CORPUS_FILES), load(spark, tables_dir, FILE_LINES)
