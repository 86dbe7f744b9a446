"""Storing corpora as folders of text files, the form other text tools read.

Spark deals the files to tasks and sorts each file's lines; a task streams them to
storage, so a file of any size needs little memory.  A file appears under its name only
when it is whole: a repeated or duplicated task replaces it with the same bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.sources.corpus import distinct_lines
from termweight.sources.text_files import open_folder

# Names that no entry of a folder can have: none, the folder itself, its parent, or with a
# slash or a zero character.
IMPOSSIBLE_NAME = r"\A(|\.|\.\.|(?s:.*[/\x00].*))\z"


def storable_entries(listing: DataFrame) -> DataFrame:
    """``file_id, corpus, file_name, entry_kind``: the entries that folders can hold.

    Entries or corpora with an impossible name are left out, and of entries equal in
    corpus and name only the one with the smallest id stays.
    """
    possible = listing.where(~F.col("file_name").rlike(IMPOSSIBLE_NAME) & ~F.col("corpus").rlike(IMPOSSIBLE_NAME))
    return (possible.groupBy("corpus", "file_name").agg(F.min_by(F.struct("file_id", "entry_kind"), "file_id").alias("e"))
            .select("e.file_id", "corpus", "file_name", "e.entry_kind"))


def _store(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(root)
        unfinished = f"{base}/unfinished"
        system.create_dir(unfinished, recursive=True)
        stored: list[tuple[str, str]] = []
        current, stream, draft = None, None, None

        def finish() -> None:
            if stream is not None:
                stream.close()
                system.move(draft, f"{base}/corpora/{current[0]}/{current[1]}")

        for batch in batches:
            for (corpus, name, kind), rows in groupby(
                    zip(*(batch.column(c).to_pylist() for c in ("corpus", "file_name", "entry_kind", "line_offset", "line"))),
                    key=lambda row: row[:3]):
                if (corpus, name) != current:
                    finish()
                    current, stream = (corpus, name), None
                    stored.append(current)
                    system.create_dir(f"{base}/corpora/{corpus}", recursive=True)
                    if kind != "file":
                        system.create_dir(f"{base}/corpora/{corpus}/{name}")
                        continue
                    draft = f"{unfinished}/{uuid.uuid4().hex}"
                    stream, separator = system.open_output_stream(draft), b""
                if stream is not None:
                    lines = [row[4] for row in rows if row[3] is not None]
                    if lines:
                        stream.write(separator + b"\n".join(lines))
                        separator = b"\n"
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in stored], pa.string()) for i in (0, 1)],
                                         names=["corpus", "file_name"])
    return run


def write_text_folders(listing: DataFrame, lines: DataFrame, root: str) -> int:
    """Store every corpus as the folder ``<root>/corpora/<corpus>``; returns the number of entries.

    A listed file becomes a text file with its name, holding its lines by offset with a
    newline between them; a re-delivered line counts once.  Any other entry becomes a
    sub-folder.  ``root`` must be a new folder that all executors can write to.  See
    :func:`storable_entries` for entries that are left out.
    """
    entries = storable_entries(listing)
    text = distinct_lines(lines).select("file_id", "line_offset", F.coalesce("line", F.lit("")).cast("binary").alias("line"))
    tasks = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (entries.join(text, "file_id", "left").select("corpus", "file_name", "entry_kind", "line_offset", "line")
            .repartition(tasks, "corpus", "file_name").sortWithinPartitions("corpus", "file_name", "line_offset"))
    return rows.mapInArrow(_store(root), "corpus string, file_name string").count()
