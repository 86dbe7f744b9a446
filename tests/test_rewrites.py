"""Every writer replaces its earlier output, also for a corpus that lost all of its lines.

The listing and lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from termweight.plans import score_jobs

FILES = "file_id bigint, corpus string, file_name string, entry_kind string, byte_size bigint, modified_at timestamp"
LINES = "file_id bigint, line_offset bigint, line string"
JOBS = [score_jobs.score_plain_corpora, score_jobs.score_clean_corpora, score_jobs.write_word_count_stage,
        score_jobs.write_doc_size_stage, score_jobs.write_icf_stage, score_jobs.write_scores_file]


def _tables(spark, folder, lines):
    moment = dt.datetime(2026, 1, 1)
    files = [(1, "kept", "a.txt", "file", 1, moment), (2, "kept", "b.txt", "file", 1, moment),
             (3, "lost & found", "c.txt", "file", 1, moment), (4, "lost & found", "d.txt", "file", 1, moment)]
    spark.createDataFrame(files, FILES).write.parquet(f"{folder}/corpus_files.parquet")
    spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/file_lines.parquet")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_an_emptied_corpus_leaves_nothing_behind(spark, out_dir, job):
    lines = [(1, 0, "red blue"), (2, 0, "red"), (3, 0, "green tree"), (4, 0, "green")]
    _tables(spark, f"{out_dir}/before", lines)
    _tables(spark, f"{out_dir}/after", lines[:2])
    out = f"{out_dir}/out"
    first = job(spark, f"{out_dir}/before", out).collect()
    second = job(spark, f"{out_dir}/after", out).collect()
    assert {r.corpus for r in first} == {"kept", "lost & found"}
    assert sorted(map(str, second)) == sorted(str(r) for r in first if r.corpus == "kept")
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").text(out)
    assert not [r.value for r in text.collect() if "green" in r.value]
    assert [r.value for r in text.collect() if "red" in r.value]
