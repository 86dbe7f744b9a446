"""Laying a feed of file changes over corpora as they were last scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.sources.corpus import distinct_lines

FILE_KEY = ["corpus", "file_name"]


def applied_changes(listing: DataFrame, events: DataFrame) -> DataFrame:
    """``corpus, file_name, action, event_id, event_time`` of the changes that the scan had not seen.

    Each file's deciding event has the latest ``event_time``, ties going to the larger
    ``event_id``.  It applies when no such entry was listed, or when the entry's
    ``modified_at`` is null or before the event.  Texts are not read.
    """
    decided = events.groupBy(*FILE_KEY).agg(F.max(F.struct("event_time", "event_id", "action")).alias("e"))
    scanned = listing.groupBy(*FILE_KEY).agg(F.max("modified_at").alias("scanned_at"))
    newer = F.col("scanned_at").isNull() | (F.col("scanned_at") < F.col("event_time"))
    return (decided.select(*FILE_KEY, "e.*").join(scanned, FILE_KEY, "left").where(newer)
            .select(*FILE_KEY, "action", "event_id", "event_time"))


def updated_listing(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """The listing after ``changes``, in new ids, with the scanned id or the event each entry's text comes from.

    An applied upsert makes the entry a file; any other applied action removes it.  Write
    the result before using it: its ids are numbered as the rows come.
    """
    kept = listing.join(changes, FILE_KEY, "left_anti").select(
        *FILE_KEY, "entry_kind", "byte_size", "modified_at", F.col("file_id").alias("scanned_id"),
        F.lit(None).cast("bigint").alias("event_id"))
    new = changes.where(F.col("action") == "upsert").select(
        *FILE_KEY, F.lit("file").alias("entry_kind"), F.lit(None).cast("bigint").alias("byte_size"),
        F.col("event_time").alias("modified_at"), F.lit(None).cast("bigint").alias("scanned_id"), "event_id")
    return kept.unionByName(new).select(F.monotonically_increasing_id().alias("file_id"), "*")


def updated_lines(entries: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """``file_id, line_offset, line`` of the entries that :func:`updated_listing` gave.

    Lines of changed files come from the event's text, numbered from 0; an empty or null
    text has none.
    """
    old = (distinct_lines(lines).withColumnRenamed("file_id", "scanned_id")
           .join(entries.select("file_id", "scanned_id"), "scanned_id").select("file_id", "line_offset", "line"))
    texts = (events.join(entries.select("file_id", "event_id"), "event_id").where(F.col("text") != "")
             .select("file_id", "text").distinct())
    new = texts.select("file_id", F.posexplode(F.split("text", "\n")).alias("line_offset", "line"))
    return old.unionByName(new.withColumn("line_offset", F.col("line_offset").cast("bigint")))
