"""Corpora stored as folders of text files, one folder per corpus.

:func:`read_text_corpora` turns such folders into the same ``listing`` and ``lines``
tables the scoring jobs take, so every job runs on raw folders:

* ``listing`` has one row per entry directly in a folder: hidden files, markers, empty
  files and sub-folders included (the plain and clean profiles count every entry).  Tasks
  list the folders, so the driver never holds the entries;
* ``lines`` has the lines of the documents.  Files are dealt to tasks in ranges of
  ``SPLIT_BYTES``, and ``line_offset`` is the position of a line's first byte in its file:
  equal files give equal lines and offsets, however they were dealt.

Files are opened through Arrow's file systems: local or shared paths, and the URIs Arrow
knows, such as ``s3:``, ``gs:`` and ``hdfs:``.  Names are taken as they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.session import written
from termweight.sources.corpus import is_document

SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20
ENTRIES_PER_BATCH = 10_000

ENTRY_SCHEMA = ("corpus string, file_name string, entry_kind string, byte_size bigint, modified_at timestamp, "
                "folder string")
LINE_SCHEMA = "file_id bigint, line_offset bigint, line binary"


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder[len("file:"):].strip("/")
    if "://" not in folder:
        return LocalFileSystem(), folder.rstrip("/")
    return FileSystem.from_uri(folder.rstrip("/"))


def corpus_folders(root: str) -> list[str]:
    """The folders directly in ``root``, one per corpus."""
    system, path = open_folder(root)
    found = system.get_file_info(FileSelector(path))
    return sorted(f"{root.rstrip('/')}/{entry.base_name}" for entry in found if entry.type == FileType.Directory)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.column("folder").to_pylist():
            system, path = open_folder(folder)
            corpus = path.rsplit("/", 1)[-1]
            found = system.get_file_info(FileSelector(path))
            for first in range(0, len(found), ENTRIES_PER_BATCH):
                rows = [(corpus, entry.base_name, "dir" if entry.type == FileType.Directory else "file", entry.size,
                         entry.mtime, folder) for entry in found[first:first + ENTRIES_PER_BATCH]]
                types = [pa.string()] * 3 + [pa.int64(), pa.timestamp("us", "UTC"), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["corpus", "file_name", "entry_kind", "byte_size", "modified_at", "folder"])


def list_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """``file_id, corpus, file_name, entry_kind, byte_size, modified_at, folder`` of every entry.

    ``file_id`` is a hash of corpus and name.  The listing is written once, so that all of
    a job sees the same entries.
    """
    parts = min(max(len(folders), 1), 1000)
    rows = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(parts, "folder")
    entries = rows.mapInArrow(_entries, ENTRY_SCHEMA)
    return written(entries.select(F.xxhash64("corpus", "file_name").alias("file_id"), "*"), "folder_listing")


def line_ranges(data: bytes, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines that begin in ``start:end`` begin and end; the data may go on to the last one's end."""
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
    begins = np.concatenate([[0], breaks + 1])
    ends = np.append(breaks, len(data))
    chosen = (begins >= start) & (begins < min(end, len(data)))
    return begins[chosen], ends[chosen]


def _read_range(system: FileSystem, path: str, start: int, length: int) -> tuple[bytes, int]:
    """The bytes of a range, from the one before it, up to the end of the last line that begins in it."""
    with system.open_input_file(path) as file:
        origin = max(start - 1, 0)
        parts = [file.read_at(start + length - origin, origin)]
        place = origin + len(parts[0])
        ended = not parts[0] or parts[0].endswith(b"\n")
        while not ended:
            parts.append(file.read_at(READ_BYTES, place))
            place += len(parts[-1])
            ended = not parts[-1] or b"\n" in parts[-1]
        return b"".join(parts), origin


def _lines(split_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, folder = open_folder(row["folder"])
                data, origin = _read_range(system, f"{folder}/{row['file_name']}", row["start"], split_bytes)
                begins, ends = line_ranges(data, row["start"] - origin, row["start"] - origin + split_bytes)
                lines = [data[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lines), row["file_id"], dtype=np.int64)), pa.array(begins + origin, pa.int64()),
                     pa.array(lines, pa.binary())], names=["file_id", "line_offset", "line"])
    return run


def read_lines(listing: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``file_id, line_offset, line`` of the documents of a listing made by :func:`list_folders`.

    Lines end only at a newline, so a CRLF file's lines keep their carriage return, as in
    a stored line scan; the final newline of a file does not make an empty last line.
    """
    spark = listing.sparkSession
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("byte_size") - 1, F.lit(split_bytes).cast("bigint")))
    ranges = (listing.where(is_document(listing) & (F.col("byte_size") > 0))
              .select("file_id", "folder", "file_name", starts.alias("start")))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    lines = ranges.repartition(tasks, "file_id", "start").mapInArrow(_lines(split_bytes), LINE_SCHEMA)
    return lines.select("file_id", "line_offset", F.col("line").cast("string").alias("line"))


def read_text_corpora(spark: SparkSession, folders: Sequence[str],
                      split_bytes: int = SPLIT_BYTES) -> tuple[DataFrame, DataFrame]:
    """``(listing, lines)`` of corpora stored one per folder (the folder name is the corpus)."""
    listing = list_folders(spark, list(folders))
    return listing, read_lines(listing, split_bytes)
