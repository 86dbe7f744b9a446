"""The file-event stream job: stop and restart give the uninterrupted result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from termweight.plans import event_queries, score_jobs
from termweight.streaming import arrivals
from termweight.streaming import file_state as fs

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up change events: (event_id, corpus, file, action, happened, arrived, text).
EVENTS = [
    (1, "c", "a.txt", "upsert", 1, 1, "x y y"),
    (2, "c", "b.txt", "upsert", 2, 2, "y z"),
    (3, "c", "a.txt", "upsert", 3, 3, "x x w"),
    (3, "c", "a.txt", "upsert", 3, 3, "x x w"),          # redelivered copy
    (4, "c", "ghost.txt", "delete", 4, 4, None),          # delete of a file never created
    (5, "d", "q.txt", "upsert", 5, 5, ""),                # present but empty
    (6, "c", "b.txt", "delete", 6, 6, None),
    (7, "c", "b.txt", "upsert", 5, 30, "late older version"),  # late, older than the delete
    (8, "d", "r.txt", "upsert", 7, 8, "p q p"),
    (9, "c", "a.txt", "upsert", 9, 9, "w v"),
    (10, "c", "a.txt", "upsert", 9, 10, "same time larger id"),
    (3, "c", "a.txt", "upsert", 3, 3, "x x w"),          # another copy, much later in the feed
]

SCHEMA = "event_id bigint, corpus string, file_name string, action string, " \
         "event_time timestamp, arrival_time timestamp, text string"


def _rows(events):
    return [(i, c, f, a, _at(h), _at(r), t) for i, c, f, a, h, r, t in events]


def _land(spark, landing, chunk, index):
    spark.createDataFrame(_rows(chunk), SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{index:03d}")


def _run(spark, landing, root, snapshot_every=8):
    events = fs.event_stream(spark, landing + "/*", max_files_per_trigger=1)
    query = fs.run_stream(spark, events, root, snapshot_every=snapshot_every)
    query.awaitTermination()
    assert query.exception() is None
    return fs.CorpusState(spark, root, snapshot_every)


def _expected(spark):
    events = fs.distinct_events(spark.createDataFrame(_rows(EVENTS), SCHEMA))
    present = fs.present_files(fs.deciding_events(events))
    return present, fs.score_present(present)


@pytest.mark.parametrize("snapshot_every", [8, 2, 1])
def test_restarts_give_the_uninterrupted_result(spark, out_dir, snapshot_every):
    landing, root = f"{out_dir}/landing", f"{out_dir}/state"
    chunks = [EVENTS[0:3], EVENTS[3:6], EVENTS[6:9], EVENTS[9:]]
    _land(spark, landing, chunks[0], 0)
    _run(spark, landing, root, snapshot_every)
    for i, chunk in enumerate(chunks[1:], start=1):
        _land(spark, landing, chunk, i)
        state = _run(spark, landing, root, snapshot_every)
    state = _run(spark, landing, root, snapshot_every)   # nothing new: a restart changes nothing
    present, scores = _expected(spark)
    files = state.current_files()
    assert sorted(files.collect()) == sorted(present.collect())
    assert {(r.corpus, r.file_name) for r in files.collect()} == {
        ("c", "a.txt"), ("d", "q.txt"), ("d", "r.txt")}
    assert [r.text for r in files.where(F.col("file_name") == "a.txt").collect()] == ["same time larger id"]
    got = sorted(state.scores().collect())
    want = sorted(scores.select(*state.scores().columns).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:7] == w[:7] and abs(g.score - w.score) < 1e-15
    vocab = {(r.corpus, r.term): (r.doc_freq, r.num_docs) for r in state.vocabulary().collect()}
    assert vocab[("d", "p")] == (1, 2) and ("c", "y") not in vocab


def test_a_batch_replayed_after_its_snapshot_changes_nothing(spark, out_dir):
    state = fs.CorpusState(spark, f"{out_dir}/state", snapshot_every=1)
    batches = [spark.createDataFrame(_rows(chunk), SCHEMA) for chunk in (EVENTS[:5], EVENTS[5:])]
    for number, batch in enumerate(batches):
        state.apply(batch, number)
        once = sorted(state.scores().collect())
        for _ in range(2):
            state.apply(batch, number)
        assert sorted(state.scores().collect()) == once
    assert len(once) == _expected(spark)[1].count() > 0


def test_a_table_may_be_one_file_or_a_folder(spark, out_dir):
    events = spark.createDataFrame(_rows(EVENTS), SCHEMA)
    events.repartition(3).write.parquet(f"{out_dir}/folder/file_events.parquet")
    events.coalesce(1).write.parquet(f"{out_dir}/single")
    (Path(out_dir) / "file").mkdir()
    next(Path(out_dir, "single").glob("part-*")).rename(Path(out_dir) / "file" / "file_events.parquet")
    rows = [sorted(event_queries.apply_file_events(spark, f"{out_dir}/{kind}", f"{out_dir}/{kind}-state").collect())
            for kind in ("folder", "file")]
    assert rows[0] == rows[1] and len(rows[0]) == 3


def test_a_run_stopped_inside_a_batch_is_continued(spark, out_dir):
    """The stop is planted: the second batch writes part of its output and then fails."""
    landing, root = f"{out_dir}/landing", f"{out_dir}/state"
    for i in range(4):
        _land(spark, landing, EVENTS[3 * i:3 * i + 3], i)
    state = fs.CorpusState(spark, root)

    def stop_in_second(batch, batch_id):
        if batch_id == 1:
            fs.deciding_events(batch).write.mode("overwrite").parquet(f"{root}/changes/batch_id=1")
            raise RuntimeError("stopped inside the batch")
        state.apply(batch, batch_id)

    query = (fs.event_stream(spark, landing + "/*", max_files_per_trigger=1).writeStream.foreachBatch(stop_in_second)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    with pytest.raises(Exception, match="stopped inside the batch"):
        query.awaitTermination()
    found = _run(spark, landing, root).scores().select("corpus", "doc_id", "term", "term_count")
    assert sorted(found.collect()) == sorted(_expected(spark)[1].select(*found.columns).collect())


def test_a_replaced_event_file_is_read_again(spark, out_dir):
    source = f"{out_dir}/tables/file_events.parquet"
    for events in (EVENTS[:2], EVENTS):
        spark.createDataFrame(_rows(events), SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/new")
        Path(source).mkdir(parents=True, exist_ok=True)
        next(Path(out_dir, "new").glob("part-*")).rename(f"{source}/events.parquet")
        files = event_queries.apply_file_events(spark, f"{out_dir}/tables", f"{out_dir}/state")
        assert sorted(files.collect()) == sorted(fs.present_files(fs.deciding_events(
            spark.createDataFrame(_rows(events), SCHEMA))).collect())


@pytest.mark.parametrize("cuts", [[12], [1, 4, 9, 12]])
def test_arriving_versions_are_scored_once_however_the_stream_is_cut(spark, out_dir, cuts):
    vocab = spark.createDataFrame([("c", "x", 2), ("c", "y", 1)], "corpus string, term string, doc_freq bigint")
    num_docs = spark.createDataFrame([("c", 3)], "corpus string, num_docs bigint")
    first = 0
    for i, last in enumerate(cuts):
        _land(spark, f"{out_dir}/landing", EVENTS[first:last], i)
        first = last
        events = fs.event_stream(spark, f"{out_dir}/landing/*", max_files_per_trigger=1)
        arrivals.run_arrivals(events, vocab, num_docs, f"{out_dir}/state").awaitTermination()
    expected = []
    for event_id, corpus, name, action, *_, text in set(EVENTS):
        words = (text or "").split() if corpus == "c" and action == "upsert" else []
        for word in set(words):
            held = {"x": 2, "y": 1}.get(word, 0)
            score = math.log10(words.count(word) / len(words) + 1) * math.log10(4 / (held + 1))
            expected.append((event_id, corpus, name, word, words.count(word), len(words), held, 3, pytest.approx(score, abs=1e-12)))
    found = sorted(map(tuple, arrivals.arrival_scores(spark, f"{out_dir}/state").collect()))
    assert found == sorted(expected, key=lambda row: row[:4])
    unknown = spark.read.parquet(f"{out_dir}/state/unknown_corpora/*")
    assert sorted(r.event_id for r in unknown.collect()) == [5, 8]


def test_updated_corpora_lose_removed_files_and_take_newer_texts(spark, out_dir):
    listing = [(1, "c", "a.txt", "file", 10, None), (2, "c", "b.txt", "file", 10, _at(1)), (3, "c", "sub", "dir", None, None),
               (4, "c", "kept.txt", "file", 10, _at(100)), (5, "gone", "only.txt", "file", 10, _at(1))]
    lines = [(i, n, f"old{i} word") for i in (1, 2, 4, 5) for n in range(2)] * 2
    events = EVENTS + [(20, "c", "kept.txt", "delete", 50, 50, None), (21, "gone", "only.txt", "delete", 2, 2, None)]
    spark.createDataFrame(listing, "file_id bigint, corpus string, file_name string, entry_kind string, byte_size bigint, "
                          "modified_at timestamp").write.parquet(f"{out_dir}/in/corpus_files.parquet")
    spark.createDataFrame(lines, "file_id bigint, line_offset bigint, line string").write.parquet(f"{out_dir}/in/file_lines.parquet")

    def scores(rows):
        spark.createDataFrame(_rows(rows), SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/in/file_events.parquet")
        return sorted(event_queries.score_updated_corpora(spark, f"{out_dir}/in", f"{out_dir}/out").collect())

    plain = score_jobs.score_plain_corpora(spark, f"{out_dir}/in", f"{out_dir}/plain")
    assert scores([]) == sorted(plain.collect())
    found = scores(events)
    assert {(r.corpus, r.doc_id) for r in found} == {("c", "a.txt"), ("c", "kept.txt"), ("d", "r.txt")}
    assert {r.term for r in found if r.doc_id == "a.txt"} == {"same", "time", "larger", "id"}
    assert {(r.corpus, r.num_docs) for r in found} == {("c", 3), ("d", 2)}
    table = spark.read.parquet(f"{out_dir}/out/scores_table").where("doc_id is not null")
    assert table.where("corpus = 'gone'").count() == 0
    assert not [part for part in Path(f"{out_dir}/out/scores/corpus=gone").glob("part-*") if part.stat().st_size]
