"""Building small listing and line-scan tables from texts, as a line reader would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = "file_id bigint, corpus string, file_name string, entry_kind string"
LINES_SCHEMA = "file_id bigint, line_offset bigint, line string"


def text_lines(text: str) -> list[tuple[int, str]]:
    """(offset, line) pairs of a file's text; a final newline ends the last line."""
    if text == "":
        return []
    parts = text.split("\n")
    if text.endswith("\n"):
        parts = parts[:-1]
    out, offset = [], 0
    for part in parts:
        out.append((offset, part))
        offset += len(part.encode("utf-8")) + 1
    return out


def corpus_tables(spark: SparkSession, docs: dict[str, str], corpus: str = "c",
                  extra_entries: list[tuple[str, str]] = ()) -> tuple[DataFrame, DataFrame]:
    """Listing and lines of one corpus holding ``docs`` (name -> text) plus extra entries."""
    listing, lines = [], []
    for i, (name, text) in enumerate(docs.items(), start=1):
        listing.append((i, corpus, name, "file"))
        lines += [(i, off, line) for off, line in text_lines(text)]
    for j, (name, kind) in enumerate(extra_entries, start=len(docs) + 1):
        listing.append((j, corpus, name, kind))
    return (spark.createDataFrame(listing, LISTING_SCHEMA),
            spark.createDataFrame(lines, LINES_SCHEMA))
