"""Keeping corpora current from a stream of file changes.

Events: ``event_id, corpus, file_name, action, event_time, arrival_time, text``
where ``action`` is 'upsert' (create or replace, with the whole new text) or
'delete'.  For each file (``corpus, file_name``) the *deciding* event is the
one with the latest ``event_time``, ties going to the larger ``event_id``;
arrival order does not matter and late events still apply.  A file is present
when its deciding event is an upsert.

The stream job is a Structured Streaming query whose micro-batches are applied
with ``foreachBatch``.  Everything a batch writes goes to folders named by the
batch id and is overwritten when a batch is replayed after a failure, and the
query's checkpoint records which batches are committed, so stopping and
restarting at any point gives the uninterrupted result.  Per batch it keeps:

* ``changes/batch_id=N``: the deciding event of every file the batch changed,
  deletes kept as tombstones so an older upsert arriving later cannot revive a
  deleted file;
* ``counts/batch_id=N``: term counts of the new version of each changed file
  (a present file without tokens, or a deleted file, leaves a marker row);
* ``vocab_deltas/batch_id=N``: +1 for each distinct term of a new version and
  -1 for each term of the version it replaced (retraction, read from that
  version's stored counts, so an old text is never tokenized again), and the
  change in each corpus's number of present files;
* ``scores/corpus=C``: the scores of each corpus the batch touched, replaced
  as a whole because a changed document count or frequency changes its rows;
* ``snapshots/batch_id=N``: every few batches, the deciding events (with
  tombstones), the current per-file counts and the summed vocabulary after
  batch N, so a batch reads the latest complete snapshot plus the few change
  batches after it rather than the whole history.

Only the new versions a batch brings are tokenized, once; unchanged files and
replaced texts are never read again.  The latest version of a file is found by a per-file aggregate over the
change log, so replays and restarts read exactly the committed history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from termweight.functions import tokens as tok
from termweight.operators import stats, weights

EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("corpus", StringType()),
    StructField("file_name", StringType()),
    StructField("action", StringType()),
    StructField("event_time", TimestampType()),
    StructField("arrival_time", TimestampType()),
    StructField("text", StringType()),
])

FILE_KEY = ["corpus", "file_name"]
FILE_COLUMNS = ["corpus", "file_name", "action", "text", "event_id", "event_time"]



def decision_order() -> F.Column:
    return F.struct("event_time", "event_id")


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with each ``event_id`` once (a redelivery repeats the whole row)."""
    return events.dropDuplicates(["event_id"])


def deciding_events(events: DataFrame) -> DataFrame:
    """``corpus, file_name, action, text, event_id, event_time`` of each file's deciding event."""
    order = decision_order()
    latest = events.groupBy(*FILE_KEY).agg(F.max_by(F.struct(*FILE_COLUMNS), order).alias("e"))
    return latest.select("e.*")


def present_files(decided: DataFrame) -> DataFrame:
    """``corpus, file_name, text, event_id, event_time`` of files whose deciding event is an upsert."""
    return (decided.where(F.col("action") == "upsert")
            .select("corpus", "file_name", F.coalesce(F.col("text"), F.lit("")).alias("text"),
                    "event_id", "event_time"))


def file_terms(files: DataFrame) -> DataFrame:
    """``corpus, doc_id, term``: whitespace tokens of whole file texts."""
    return tok.terms_of(files.withColumnRenamed("file_name", "doc_id"), "text", "whitespace",
                        ["corpus", "doc_id"])


def score_present(files: DataFrame) -> DataFrame:
    """Plain scores of present files (``corpus, file_name, text``), base 10; num_docs = present files."""
    num_docs = files.groupBy("corpus").agg(F.count(F.lit(1)).alias("num_docs"))
    return weights.score_tokens(file_terms(files), num_docs, 10.0)


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the Parquet event files that the path pattern ``source`` matches
    or that land in the folders it matches."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class CorpusState:
    """The stored state of the stream job under ``root``."""

    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _batches(self, name: str, schema: StructType, upto: int | None) -> DataFrame:
        full = StructType(schema.fields + [StructField("batch_id", LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self._path(name))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            df = self.spark.createDataFrame([], full)
        return df if upto is None else df.where(F.col("batch_id") <= upto)

    def _snapshot(self, upto: int | None) -> int | None:
        """Batch id of the latest complete snapshot at or before ``upto``."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(self._path("snapshots"))
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return None
        found = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if not name.startswith("batch_id="):
                continue
            batch = int(name.split("=", 1)[1])
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "vocab_deltas/_SUCCESS")
            if (upto is None or batch <= upto) and fs.exists(done):
                found.append(batch)
        return max(found) if found else None

    def _history(self, name: str, schema: StructType, upto: int | None) -> DataFrame:
        """Rows of log ``name`` up to batch ``upto``: the latest snapshot's rows (tagged with
        its batch id) and the batches after it."""
        later = self._batches(name, schema, upto)
        snap = self._snapshot(upto)
        if snap is None:
            return later
        base = (self.spark.read.schema(schema).parquet(f"{self._path('snapshots')}/batch_id={snap}/{name}")
                .withColumn("batch_id", F.lit(snap).cast("bigint")))
        return base.unionByName(later.where(F.col("batch_id") > snap))

    # ---- reading

    def decided(self, upto: int | None = None, files: DataFrame | None = None) -> DataFrame:
        """Each known file's deciding event after batch ``upto`` (all committed batches if
        None), for every file or only those in ``files`` (``corpus, file_name``)."""
        changes = self._history("changes", CHANGE_SCHEMA, upto)
        if files is not None:
            changes = changes.join(files, FILE_KEY, "left_semi")
        return deciding_events(changes.drop("batch_id"))

    def current_files(self, upto: int | None = None) -> DataFrame:
        return present_files(self.decided(upto))

    def current_counts(self, upto: int | None = None) -> DataFrame:
        """``corpus, doc_id, term, term_count`` of each present file's current version."""
        return self._count_rows(upto).select("corpus", F.col("file_name").alias("doc_id"),
                                             "term", "term_count")

    def _count_rows(self, upto: int | None) -> DataFrame:
        counts = self._history("counts", COUNT_SCHEMA, upto)
        latest = counts.groupBy(*FILE_KEY).agg(F.max("batch_id").alias("batch_id"))
        rows = counts.join(latest, FILE_KEY + ["batch_id"], "left_semi")
        return rows.where(F.col("term").isNotNull()).select(*COUNT_SCHEMA.fieldNames())

    def _vocab_sums(self, upto: int | None) -> DataFrame:
        deltas = self._history("vocab_deltas", DELTA_SCHEMA, upto)
        return deltas.groupBy("corpus", "term").agg(F.sum("delta").cast("bigint").alias("delta"))

    def vocabulary(self, upto: int | None = None) -> DataFrame:
        """``corpus, term, doc_freq, num_docs`` from the summed deltas."""
        sums = self._vocab_sums(upto).withColumnRenamed("delta", "n")
        num_docs = sums.where(F.col("term").isNull()).select("corpus", F.col("n").alias("num_docs"))
        terms = sums.where(F.col("term").isNotNull() & (F.col("n") > 0))
        return (terms.join(num_docs, "corpus", "inner")
                .select("corpus", "term", F.col("n").cast("bigint").alias("doc_freq"),
                        F.col("num_docs").cast("bigint").alias("num_docs")))

    def scores(self) -> DataFrame:
        """The maintained score table (corpora without present files hold only a marker row)."""
        table = self.spark.read.schema(SCORE_SCHEMA).parquet(self._path("scores"))
        return table.where(F.col("doc_id").isNotNull()).select(*weights.SCORE_COLUMNS)

    # ---- applying one micro-batch

    def apply(self, batch: DataFrame, batch_id: int, keep_scores: bool = True) -> None:
        """Applies one micro-batch of events; safe to repeat for the same ``batch_id``.

        Redelivered copies within the batch are dropped by ``event_id``; a copy
        arriving in a later batch meets its own earlier copy (or a newer event)
        as the file's deciding event, does not beat it, and changes nothing.
        """
        new = deciding_events(distinct_events(batch)).alias("n")
        before = self.decided(batch_id - 1, batch.select(*FILE_KEY).distinct()).alias("p")
        joined = new.join(before, FILE_KEY, "left")
        wins = (F.col("p.event_id").isNull()
                | (F.struct("n.event_time", "n.event_id") > F.struct("p.event_time", "p.event_id")))
        changed = joined.where(wins).select(
            *[F.col(k) for k in FILE_KEY],
            *[F.col(f"n.{c}").alias(c) for c in FILE_COLUMNS if c not in FILE_KEY],
            F.col("p.action").alias("old_action"))
        changed = changed.cache()
        try:
            self._write(changed.select(*FILE_COLUMNS), "changes", batch_id)
            # Retraction reads the replaced versions' stored counts, so it runs
            # before this batch's counts are written.
            replaced = self._count_rows(batch_id - 1).join(
                changed.where(F.col("old_action") == "upsert").select(*FILE_KEY), FILE_KEY, "left_semi")
            self._write(self._counts(changed), "counts", batch_id)
            new_counts = self._batches("counts", COUNT_SCHEMA, batch_id).where(F.col("batch_id") == batch_id)
            self._write(self._deltas(changed, new_counts, replaced), "vocab_deltas", batch_id)
            if keep_scores:
                self._rescore(changed.select("corpus").distinct(), batch_id)
            if (batch_id + 1) % self.snapshot_every == 0:
                self._write_snapshot(batch_id)
        finally:
            changed.unpersist()

    def _write_snapshot(self, batch_id: int) -> None:
        """Writes the state after ``batch_id``; the vocabulary is written last and its
        success marker makes the snapshot complete.

        A replayed batch finds its complete snapshot and leaves it: reads may already
        build on it, and the same events give the same state.
        """
        if self._snapshot(batch_id) == batch_id:
            return
        base = f"{self._path('snapshots')}/batch_id={batch_id}"
        self.decided(batch_id).select(*FILE_COLUMNS).write.mode("overwrite").parquet(f"{base}/changes")
        self._count_rows(batch_id).write.mode("overwrite").parquet(f"{base}/counts")
        (self._vocab_sums(batch_id).where(F.col("delta") != 0)
         .write.mode("overwrite").parquet(f"{base}/vocab_deltas"))

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self._path(name)}/batch_id={batch_id}")

    @staticmethod
    def _deltas(changed: DataFrame, new_counts: DataFrame, replaced: DataFrame) -> DataFrame:
        """+1 per term of each new version and -1 per term of the version it replaces,
        from stored per-file counts, plus the change in present files per corpus."""
        plus = new_counts.where(F.col("term").isNotNull()).select("corpus", "term", F.lit(1).alias("d"))
        minus = replaced.select("corpus", "term", F.lit(-1).alias("d"))
        docs_in = changed.where(F.col("action") == "upsert").select(
            "corpus", F.lit(None).cast("string").alias("term"), F.lit(1).alias("d"))
        docs_out = changed.where(F.col("old_action") == "upsert").select(
            "corpus", F.lit(None).cast("string").alias("term"), F.lit(-1).alias("d"))
        parts = plus.unionByName(minus).unionByName(docs_in).unionByName(docs_out)
        return parts.groupBy("corpus", "term").agg(F.sum("d").cast("bigint").alias("delta"))

    @staticmethod
    def _counts(changed: DataFrame) -> DataFrame:
        present = changed.where(F.col("action") == "upsert").select(
            "corpus", "file_name", F.coalesce(F.col("text"), F.lit("")).alias("text"))
        counts = stats.term_counts(file_terms(present)).withColumnRenamed("doc_id", "file_name")
        markers = changed.select("corpus", "file_name", F.lit(None).cast("string").alias("term"),
                                 F.lit(None).cast("bigint").alias("term_count"))
        return counts.select("corpus", "file_name", "term", "term_count").unionByName(markers)

    def _rescore(self, touched: DataFrame, batch_id: int) -> None:
        counts = self.current_counts(batch_id).join(touched, "corpus", "left_semi")
        vocab = self.vocabulary(batch_id).join(touched, "corpus", "left_semi")
        num_docs = vocab.select("corpus", "num_docs").distinct()
        freqs = weights.attach_doc_size(counts)
        cells = weights.attach_doc_frequency(freqs, vocab.drop("num_docs")).join(num_docs, "corpus")
        score = (weights.tf_expr(F.col("term_count"), F.col("doc_size"), 10.0)
                 * weights.icf_expr(F.col("doc_freq"), F.col("num_docs"), 10.0))
        rows = cells.select(*weights.SCORE_COLUMNS[:-1], score.alias("score"))
        markers = touched.select("corpus", *[F.lit(None).cast(f.dataType).alias(f.name)
                                             for f in SCORE_SCHEMA.fields if f.name != "corpus"])
        (rows.select(*SCORE_SCHEMA.fieldNames()).unionByName(markers)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("corpus").parquet(self._path("scores")))


CHANGE_SCHEMA = StructType([
    StructField("corpus", StringType()), StructField("file_name", StringType()),
    StructField("action", StringType()), StructField("text", StringType()),
    StructField("event_id", LongType()), StructField("event_time", TimestampType()),
])
COUNT_SCHEMA = StructType([
    StructField("corpus", StringType()), StructField("file_name", StringType()),
    StructField("term", StringType()), StructField("term_count", LongType()),
])
DELTA_SCHEMA = StructType([
    StructField("corpus", StringType()), StructField("term", StringType()),
    StructField("delta", LongType()),
])
SCORE_SCHEMA = StructType([
    StructField("corpus", StringType()), StructField("doc_id", StringType()),
    StructField("term", StringType()), StructField("term_count", LongType()),
    StructField("doc_size", LongType()), StructField("doc_freq", LongType()),
    StructField("num_docs", LongType()), StructField("score", DoubleType()),
])


def run_stream(spark: SparkSession, events: DataFrame, root: str, keep_scores: bool = True,
               trigger_once: bool = True, snapshot_every: int = 8):
    """Starts the stream job over streaming ``events``; state and checkpoint live under ``root``.

    No event is dropped for arriving late: redelivered events are removed by
    ``event_id`` inside each batch and are no-ops across batches, so the job
    keeps no per-event state.  With ``trigger_once`` the query processes
    everything available and stops; call again later to continue from the
    checkpoint.
    """
    state = CorpusState(spark, root, snapshot_every)

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id, keep_scores)

    writer = (events.writeStream.foreachBatch(apply)
              .option("checkpointLocation", f"{state.root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
