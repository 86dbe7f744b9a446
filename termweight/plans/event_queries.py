"""Jobs over the stream of file changes (``file_events``).

The streaming jobs run :mod:`termweight.streaming.file_state` over the event
table as a Structured Streaming source and return the maintained tables; run
again, they resume from their checkpoint.  The reports are batch queries over
the same events.  Days and hours are UTC, computed from epoch microseconds so
they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight import tables
from termweight.functions import tokens as tok
from termweight.operators import overlay, stats, versions
from termweight.plans import profiles, score_jobs, scoring
from termweight.session import workspace, written, written_or_none
from termweight.sources import corpus as src
from termweight.streaming import arrivals
from termweight.streaming import file_state as fs

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Events arriving more than this after they happened are late.
LATENESS_ALLOWANCE_MICROS = MICROS_PER_HOUR
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_UNTIL = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
FILE_VERSIONS = "file_versions"


def _events(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """Events with each ``event_id`` once, optionally only those matching ``where``.

    A redelivered event repeats the whole row, so filtering before removing
    copies gives the same rows and lets the filter reach the scan.
    """
    events = tables.load(spark, tables_dir, tables.FILE_EVENTS)
    if where is not None:
        events = events.where(where)
    return fs.distinct_events(events)


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def delay_micros() -> Column:
    return F.unix_micros(F.col("arrival_time")) - F.unix_micros(F.col("event_time"))


def _micros(moment: dt.datetime) -> int:
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


# ---------------------------------------------------------------- streaming jobs

def _stream_root(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    source = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return workspace(spark, job, source)


def event_source(tables_dir: str) -> str:
    """A path pattern for the event table, which may be one file or a folder of part files."""
    return f"{tables_dir}/{tables.FILE_EVENTS}.parque[t]"


def current_root(spark: SparkSession, source: str, root: str) -> str:
    """The folder under ``root`` with the state to continue from.

    A stream reads each event file once, by its path.  If a file that was read has since
    been replaced, its events are not those that were applied, so the state starts over in
    a new folder and every event is read again.  New files just continue the old state.
    """
    files = (spark.read.schema(fs.EVENT_SCHEMA).parquet(source)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                     F.col("_metadata.file_modification_time").alias("modified_at")).distinct())
    now = written(files, "event_files")
    version = 0
    while True:
        state = f"{root}/version={version}"
        seen = written_or_none(spark, f"{state}/event_files")
        if seen is None:
            break
        other = (F.col("s.size") != F.col("n.size")) | (F.col("s.modified_at") != F.col("n.modified_at"))
        if seen.alias("s").join(now.alias("n"), "path").where(other).isEmpty():
            break
        version += 1
    now.write.mode("overwrite").parquet(f"{state}/event_files")
    return state


def run_event_stream(spark: SparkSession, tables_dir: str, root: str,
                     keep_scores: bool) -> fs.CorpusState:
    """Runs the stream job over the event table until all available events are applied."""
    source = event_source(tables_dir)
    root = current_root(spark, source, root)
    _finish(fs.run_stream(spark, fs.event_stream(spark, source), root, keep_scores))
    return fs.CorpusState(spark, root)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def apply_file_events(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """``corpus, file_name, text, event_id, event_time``: the current files of every corpus."""
    root = _stream_root(spark, "apply_file_events", tables_dir, output_dir)
    state = run_event_stream(spark, tables_dir, root, keep_scores=False)
    return state.current_files()


def streaming_doc_frequencies(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """``corpus, term, doc_freq, num_docs`` over the present files, kept by retraction deltas."""
    root = _stream_root(spark, "streaming_doc_frequencies", tables_dir, output_dir)
    state = run_event_stream(spark, tables_dir, root, keep_scores=False)
    return state.vocabulary()


def streaming_scores(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Plain scores of every term of every present file, maintained per micro-batch."""
    root = _stream_root(spark, "streaming_scores", tables_dir, output_dir)
    state = run_event_stream(spark, tables_dir, root, keep_scores=True)
    return state.scores()


def resumed_stream_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``corpus, doc_id, term, score`` of every present file, continuing where an earlier run stopped.

    Progress and state are stored with every micro-batch.  A run that was stopped, or lost
    its machine in the middle of a batch, is started again by the same call: finished
    batches are not repeated, and the unfinished one replaces what it had written.
    """
    root = _stream_root(spark, "resumed_stream_scores", tables_dir, output_dir)
    state = run_event_stream(spark, tables_dir, root, keep_scores=True)
    return state.scores().select("corpus", "doc_id", "term", "score")


def score_arriving_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Plain scores of every file version in the event stream, against the corpora as last scanned.

    See :func:`termweight.streaming.arrivals.score_versions` for the columns.
    """
    source = event_source(tables_dir)
    root = current_root(spark, source, _stream_root(spark, "score_arriving_files", tables_dir, output_dir))
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    num_docs = written(scoring.num_docs(listing, profiles.PLAIN.num_docs_basis), "standing_sizes")
    counts = scoring.profile_counts(listing, lines, profiles.PLAIN)
    vocab = written(stats.doc_frequencies(counts, num_docs), "standing_vocabulary")
    _finish(arrivals.run_arrivals(fs.event_stream(spark, source), vocab, num_docs, root))
    return arrivals.arrival_scores(spark, root)


# ---------------------------------------------------------------- batch updates

def score_updated_corpora(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Plain scores of the scanned corpora after the changes that the event feed reports.

    The updated corpora are stored in ``output_dir`` as ``corpus_files.parquet`` and
    ``file_lines.parquet``, in the form every job reads, so it must not be the folder of the
    input.  Scores of removed files and corpora are replaced along with the others.
    """
    out = (output_dir or workspace(spark, "score_updated_corpora")).rstrip("/")
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    events = tables.load(spark, tables_dir, tables.FILE_EVENTS)
    changes = overlay.applied_changes(listing, events)
    tables.store(overlay.updated_listing(listing, changes), out, tables.CORPUS_FILES)
    entries = tables.load(spark, out, tables.CORPUS_FILES)
    tables.store(overlay.updated_lines(entries, lines, events), out, tables.FILE_LINES)
    new_lines = tables.load(spark, out, tables.FILE_LINES)
    covering = listing.select("corpus").union(events.select("corpus")).distinct()
    scores = scoring.score_corpora(entries, new_lines, profiles.PLAIN)
    return score_jobs.store_scores(scores, entries, profiles.PLAIN, out, covering)


# ---------------------------------------------------------------- batch reports

def files_as_of(spark: SparkSession, tables_dir: str,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The files of every corpus as known at ``as_of``: events that happened and arrived by then."""
    cutoff = F.timestamp_micros(F.lit(_micros(as_of)))
    known = _events(spark, tables_dir, (F.col("event_time") <= cutoff) & (F.col("arrival_time") <= cutoff))
    return fs.present_files(fs.deciding_events(known))


def file_version_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of every file in the event feed, when it was valid and how many lines it changed.

    Written to ``output_dir`` as ``file_versions.parquet``; see
    :func:`termweight.operators.versions.version_history` for the columns.
    """
    out = output_dir or workspace(spark, "file_version_history")
    tables.store(versions.version_history(_events(spark, tables_dir)), out, FILE_VERSIONS)
    return tables.load(spark, out, FILE_VERSIONS)


def reconcile_scan_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, file_name, status, newer``: files on which the last scan and the event feed disagree."""
    listing, lines = tables.listing_and_lines(spark, tables_dir)
    first = (listing.where(src.is_document(listing)).groupBy("corpus", "file_name")
             .agg(F.min(F.struct("file_id", "entry_kind", "modified_at")).alias("e")).select("corpus", "file_name", "e.*"))
    scanned = src.whole_texts(first, lines).select("file_id", "text").join(first, "file_id")
    return versions.scan_differences(scanned.select("corpus", "file_name", "modified_at", "text"),
                                     fs.deciding_events(_events(spark, tables_dir)))


def explain_score_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_AS_OF,
                          until: dt.datetime = DEFAULT_UNTIL) -> DataFrame:
    """``corpus, doc_id, term, old_score, new_score, cause``: weights that changed between two moments, and why.

    ``cause`` tells whether the file or term came or went, or whether the document's own
    text, the rest of its corpus or both changed the weight.
    """
    old, new = (written(files_as_of(spark, tables_dir, moment), "files_as_of") for moment in (since, until))
    return versions.score_changes(fs.score_present(old), fs.score_present(new), old, new)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``event_id, corpus, file_name, action, delay_seconds`` of events over an hour late."""
    late = _events(spark, tables_dir, delay_micros() > LATENESS_ALLOWANCE_MICROS)
    return late.select("event_id", "corpus", "file_name", "action",
                       (delay_micros() / F.lit(1_000_000.0)).alias("delay_seconds"))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, hour, action, events``: file events per corpus, UTC hour and action."""
    events = _events(spark, tables_dir)
    return (events.groupBy("corpus", utc_hour(F.col("event_time")).alias("hour"), "action")
            .agg(F.count(F.lit(1)).alias("events")))


def _on_time_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``event_id, day, term``: distinct cleaned terms of each on-time upserted version.

    Versions are grouped into tumbling one-day windows of ``event_time`` (epoch
    aligned, so UTC days); events arriving more than an hour after they
    happened are dropped.
    """
    events = _events(spark, tables_dir, (F.col("action") == "upsert") & F.col("text").isNotNull()
                     & (delay_micros() <= LATENESS_ALLOWANCE_MICROS))
    windowed = events.select("event_id", "text", F.window("event_time", "1 day").alias("w"))
    dated = windowed.select("event_id", "text", utc_day(F.col("w.start")).alias("day"))
    return tok.terms_of(dated, "text", "clean", ["event_id", "day"]).distinct()


def daily_term_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, term, versions``: on-time file versions per UTC day using each cleaned term."""
    return (_on_time_versions(spark, tables_dir).groupBy("day", "term")
            .agg(F.count(F.lit(1)).alias("versions")))


def daily_new_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, new_terms``: cleaned terms first seen in the stream on each UTC day."""
    first = _on_time_versions(spark, tables_dir).groupBy("term").agg(F.min("day").alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_terms"))
