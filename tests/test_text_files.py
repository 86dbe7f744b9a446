"""Folders of text files score like the equivalent listing and line tables."""

from __future__ import annotations

import os

import pytest

from termweight.plans import corpus_queries, profiles, score_jobs, scoring
from termweight.sources import text_files

from corpus_rows import LINES_SCHEMA, LISTING_SCHEMA, corpus_tables, text_lines

# Made-up song-like files, with awkward names and an empty and a hidden file.
FILES = {
    "a b.txt": "Love me do\nyou know I love you\n",
    "c+d.txt": "  leading space\r\nand a CRLF line\r\n",
    "empty.txt": "",
    "été.TXT": "été rosé élan\n[Chorus]\n",
    "big.txt": "".join(f"line {i} of the long file\n" for i in range(3000)),
}
HIDDEN = {".DS_Store": "junk", "_SUCCESS": ""}


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_folder_scores_equal_table_scores(spark, out_dir):
    folder = os.path.join(out_dir, "songs")
    _write(folder, {**FILES, **HIDDEN})
    os.makedirs(os.path.join(folder, "sub"))
    listing, lines = text_files.read_text_corpora(spark, [folder], split_bytes=8192)
    extra = [(n, "file") for n in HIDDEN] + [("sub", "dir")]
    want_listing, want_lines = corpus_tables(spark, FILES, corpus="songs", extra_entries=extra)
    for profile in profiles.PROFILES.values():
        got = scoring.score_corpora(listing, lines, profile).drop("corpus").collect()
        want = scoring.score_corpora(want_listing, want_lines, profile).drop("corpus").collect()
        assert sorted(got) == sorted(want), profile.name


@pytest.mark.parametrize("split_bytes", [1, 7, 4096, 1 << 20])
def test_lines_have_their_true_positions_however_files_are_split(spark, out_dir, split_bytes):
    texts = {"big.txt": FILES["big.txt"][:2000 if split_bytes < 100 else None], "no end": "a\n\nbc\n\n\nlast é", "newline": "\n",
             "one long line": "x" * 5000}
    folder = os.path.join(out_dir, "long")
    _write(folder, texts)
    listing, lines = text_files.read_text_corpora(spark, [folder], split_bytes)
    rows = lines.join(listing, "file_id").collect()
    for name, text in texts.items():
        found = sorted((r.line_offset, r.line) for r in rows if r.file_name == name)
        assert found == text_lines(text), name


def test_equal_files_are_one_group_of_duplicates(spark, out_dir):
    folder = os.path.join(out_dir, "copies")
    _write(folder, {f"copy {i}.txt": "the same\ntwo lines\n" for i in range(40)} | {"other.txt": "the same\nlines\n"})
    groups = corpus_queries.duplicate_texts(*text_files.read_text_corpora(spark, [folder])).collect()
    assert len(groups) == 40 and {(r.group_first, r.group_size) for r in groups} == {("copy 0.txt", 40)}


def test_stored_corpora_score_like_their_tables(spark, out_dir):
    # Made-up entries: awkward names, one name twice, names no folder can hold, a folder and a hidden file.
    names = ["a b+c%20.txt", "Été*[1]?.TXT", "été*[1]?.TXT", "back\\slash:colon", "at@sign", "empty", "..", "a/b", "", ".hidden"]
    listing = [(i, "songs … %41", name, "file") for i, name in enumerate(names)]
    listing += [(50, "songs … %41", "sub", "dir"), (51, "songs … %41", "at@sign", "file"), (60, "other", "only", "dir")]
    lines = [(i, 10 * n, f"word{n} {name} again\r") for i, _, name, _ in listing for n in range(3) if name != "empty"] * 2
    entries = spark.createDataFrame(listing, LISTING_SCHEMA)
    text = spark.createDataFrame(lines, LINES_SCHEMA).repartition(5)
    entries.write.parquet(f"{out_dir}/corpus_files.parquet")
    text.write.parquet(f"{out_dir}/file_lines.parquet")
    for _ in range(2):
        found = score_jobs.score_text_folders(spark, out_dir, f"{out_dir}/scores")
    possible = entries.where("file_id not in (6, 7, 8, 51)")
    expected = scoring.score_corpora(possible, text, profiles.PLAIN)
    assert sorted(found.collect()) == sorted(expected.collect())
    assert found.select("doc_id").distinct().count() == 5
    rejected = spark.read.parquet(f"{out_dir}/scores/rejected_ids").collect()
    assert [tuple(r) for r in rejected] == [("songs … %41", "at@sign")]


def test_carriage_returns_are_kept(spark, out_dir):
    folder = os.path.join(out_dir, "crlf")
    _write(folder, {"w.txt": "one\r\ntwo\r\n"})
    _, lines = text_files.read_text_corpora(spark, [folder])
    assert sorted(r.line for r in lines.collect()) == ["one\r", "two\r"]
