"""Spark session settings and the shared work folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and no UI server; the version 2 output committer moves task files
# into place at task commit instead of renaming them all at job commit.
SESSION_SETTINGS = {
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "termweight", memory: str = "8g") -> SparkSession:
    """A local-mode session for tests and single-machine runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh private folder; on a cluster an
    unset folder is an error, because task-local disks are not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="termweight-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for written tables under the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "termweight", *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the workspace, for one run."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])


def written(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the workspace and read it back, as ``schema`` if given.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    path = fresh_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def written_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table in folder ``path`` if its write was finished."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    system = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if system.exists(done) else None
