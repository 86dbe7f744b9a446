"""The history behind a feed of file changes: versions, what they changed, and what a scan missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_KEY = ["corpus", "file_name"]


def text_lines(text: Column) -> Column:
    """The lines of a text; every newline ends one, and so does the end of a text without a last newline."""
    parts = F.split(text, "\n", -1)
    open_end = F.when((text == "") | text.endswith("\n"), 1).otherwise(0)
    return F.slice(parts, F.lit(1), F.size(parts) - open_end)


def version_history(events: DataFrame) -> DataFrame:
    """``corpus, file_name, version, event_id, valid_from, valid_to, lines_added, lines_removed`` of every upsert.

    ``events`` holds each ``event_id`` once.  Of a file's events at one moment the largest
    id counts.  Texts never meet in one task: each line is counted for the version that
    holds it and for the version that follows, and the two counts are compared by line.
    """
    steps = events.groupBy(*FILE_KEY, "event_time").agg(F.max(F.struct("event_id", "action")).alias("e"))
    steps = steps.select(*FILE_KEY, "event_time", "e.*")
    in_time = Window.partitionBy(*FILE_KEY).orderBy("event_time")
    is_version = F.col("action") == "upsert"
    chain = steps.select(
        *FILE_KEY, "event_id", "action", F.col("event_time").alias("valid_from"),
        F.count_if(is_version).over(in_time).alias("version"), F.lead("event_time").over(in_time).alias("valid_to"),
        F.when(F.lead("action").over(in_time) == "upsert", F.lead("event_id").over(in_time)).alias("next_id")).where(is_version)

    uses = F.array(F.struct(F.col("event_id").alias("target"), F.lit(1).alias("change")),
                   F.struct(F.col("next_id").alias("target"), F.lit(-1).alias("change")))
    lines = (events.where(F.col("text") != "").select("event_id", "text").join(chain.select("event_id", "next_id"), "event_id")
             .select(uses.alias("uses"), F.explode(text_lines(F.col("text"))).alias("line"))
             .select(F.explode("uses").alias("use"), "line").where("use.target is not null"))
    by_line = lines.groupBy(F.col("use.target").alias("event_id"), "line").agg(F.sum("use.change").alias("change"))
    changes = by_line.groupBy("event_id").agg(F.sum(F.greatest("change", F.lit(0))).alias("added"),
                                              F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed"))
    return chain.join(changes, "event_id", "left").select(
        *FILE_KEY, "version", "event_id", "valid_from", "valid_to",
        F.coalesce("added", F.lit(0)).alias("lines_added"), F.coalesce("removed", F.lit(0)).alias("lines_removed"))


def scan_differences(scanned: DataFrame, decided: DataFrame) -> DataFrame:
    """``corpus, file_name, status, newer`` of the files on which a scan and the feed disagree.

    ``scanned`` has ``corpus, file_name, modified_at, text``, one row per document;
    ``decided`` each file's deciding event.  A newline at the very end of an event's text
    is ignored, since a line scan doesn't show it.
    """
    feed = decided.where(~F.col("file_name").startswith(".") & ~F.col("file_name").startswith("_")).select(
        *FILE_KEY, "event_time", (F.col("action") == "upsert").alias("present"),
        F.regexp_replace(F.coalesce("text", F.lit("")), "\\n\\z", "").alias("feed_text"))
    both = scanned.join(feed, FILE_KEY, "full_outer")
    status = (F.when(F.col("text").isNull(), F.when(F.col("present"), "missing"))
              .when(F.col("present").isNull(), "unannounced").when(~F.col("present"), "deleted")
              .when(F.col("text") != F.col("feed_text"), "changed"))
    newer = (F.when(F.col("modified_at") > F.col("event_time"), "scan")
             .when(F.col("modified_at") < F.col("event_time"), "feed"))
    return both.select(*FILE_KEY, status.alias("status"), newer.alias("newer")).where("status is not null")


def score_changes(old: DataFrame, new: DataFrame, old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """``corpus, doc_id, term, old_score, new_score, cause`` of every weight that differs between two score tables.

    A weight differs if its term's share of the document or of the corpus does, compared as
    exact fractions.  ``old_files`` and ``new_files`` list the files behind the tables.
    """
    cell = ["corpus", "doc_id", "term"]
    numbers = ["term_count", "doc_size", "doc_freq", "num_docs", "score"]
    sides = [table.select(*cell, F.struct(*numbers).alias(name)) for table, name in ((old, "old"), (new, "new"))]
    files = (old_files.select(*FILE_KEY, F.lit(1).alias("before"), F.lit(0).alias("after"))
             .union(new_files.select(*FILE_KEY, F.lit(0), F.lit(1)))
             .groupBy("corpus", F.col("file_name").alias("doc_id")).agg(F.max("before").alias("before"), F.max("after").alias("after")))

    def product(a: str, b: str, more: int) -> Column:
        return (F.col(a) + more).cast("decimal(19,0)") * (F.col(b) + more).cast("decimal(18,0)")

    text = product("old.term_count", "new.doc_size", 0) != product("new.term_count", "old.doc_size", 0)
    corpus = product("old.num_docs", "new.doc_freq", 1) != product("new.num_docs", "old.doc_freq", 1)
    cause = (F.when(F.col("before") == 0, "file_added").when(F.col("after") == 0, "file_removed")
             .when(F.col("old").isNull(), "term_added").when(F.col("new").isNull(), "term_removed")
             .when(text & corpus, "both").when(text, "text").when(corpus, "corpus"))
    return (sides[0].join(sides[1], cell, "full_outer").join(files, ["corpus", "doc_id"])
            .select(*cell, F.col("old.score").alias("old_score"), F.col("new.score").alias("new_score"), cause.alias("cause"))
            .where("cause is not null"))
