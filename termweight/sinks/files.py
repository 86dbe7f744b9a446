"""Writers for result tables and the tab-separated stage files.

Tables are Parquet, partitioned by ``corpus`` and written with dynamic partition
overwrite, so a run replaces exactly the corpora it wrote and leaves the others
alone.  Stage files are UTF-8 text, one line per row, no header or quoting,
under ``<path>/corpus=<name>/``.  Sorted stage files are range-partitioned on
the key's UTF-8 bytes and sorted within each task: part files ordered by name
concatenate to one sorted file, with no single task holding a corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from termweight.functions import keys


def write_table(df: DataFrame, path: str, partition_by: str | None = "corpus") -> None:
    """Writes ``df`` as Parquet, replacing the partitions it holds (or the whole table)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a table written by :func:`write_table` with its original schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialize(df: DataFrame, path: str, partition_by: str | None = "corpus",
                covering: DataFrame | None = None) -> DataFrame:
    """Writes ``df`` and returns the written table, cutting the lineage there.

    ``covering`` (one column, ``partition_by``) lists the partitions this write
    replaces even when ``df`` has no rows for them: each gets a marker row, so
    dynamic overwrite also empties a partition whose rows are gone; markers
    never appear in the returned table.
    """
    if covering is None or partition_by is None:
        write_table(df, path, partition_by)
        return read_table(df.sparkSession, path, df.schema)
    rows = df.withColumn("_row", F.lit(True))
    markers = covering.select(partition_by).distinct().select(
        *[F.col(f.name) if f.name == partition_by else F.lit(None).cast(f.dataType).alias(f.name)
          for f in df.schema.fields], F.lit(False).alias("_row"))
    write_table(rows.unionByName(markers), path, partition_by)
    schema = StructType(df.schema.fields + [StructField("_row", BooleanType())])
    table = df.sparkSession.read.schema(schema).parquet(path)
    return table.where(F.col("_row")).select(*df.schema.fieldNames())


def clear_missing(lines: DataFrame, covering: DataFrame, path: str, by: str = "corpus") -> None:
    """Overwrites with nothing the text folder of every covered value of ``by`` that has no line."""
    spark = lines.sparkSession
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    nothing = spark.createDataFrame([], "value string")
    for row in covering.select(by).distinct().join(lines.select(by).distinct(), by, "left_anti").toLocalIterator():
        nothing.write.mode("overwrite").text(f"{path}/{by}={escape(str(row[by]))}")


def write_lines(lines: DataFrame, path: str, sort_key: Column | None = None,
                partitions: int | None = None, by: str = "corpus", covering: DataFrame | None = None,
                printed: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Writes ``<by>, line`` rows as text, one folder per value of ``by``.

    With ``sort_key`` the lines of each folder are in ascending order of that
    key across the part files; otherwise only the grouping is kept.  ``covering``
    lists the folders this write replaces also when they get no line.  ``printed``
    makes the lines of other rows, once these are in order.
    """
    if covering is not None:
        clear_missing(lines, covering, path, by)
    spark = lines.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if sort_key is not None:
        # The ranges are found from a look at all rows, so nothing but the key is computed before
        # the exchange, which carries no copy of it.
        lines = (lines.repartitionByRange(n, by, sort_key).withColumn("_key", sort_key)
                 .sortWithinPartitions(by, "_key"))
    lines = printed(lines) if printed else lines
    (lines.select(by, "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).text(path))


def write_sorted_lines(rows: DataFrame, path: str, key: Column, printed: Callable[[DataFrame], DataFrame],
                       by: str = "corpus", covering: DataFrame | None = None) -> None:
    """:func:`write_lines` of the lines that ``printed`` makes of the rows, sorted by the UTF-8 bytes of ``key``."""
    write_lines(rows, path, keys.byte_order(key), by=by, covering=covering, printed=printed)
