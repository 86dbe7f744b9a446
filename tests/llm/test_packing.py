"""Packed sequences against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import time
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from termweight.llm.packing import best_fit, cut_lengths, drain_bins, pack_documents
from termweight.llm.queries import tokenizer_file

TEXTS = [None, "", " ", "  ", "a", "Hello  world", " lead and trail ", "tab\tand\n\nlines \n next", "it's 3.5% off!!",
         "x" * 3000, "word " * 2500, "many   spaces    here ", "éà ü ½ ² ٣ 漢字 <|endoftext|>",
         "<|endoftext|><|endoftext|> a <|endoftext|>b", "<|endoftext| > c", "a \x1cb   c\xa0d",
         "\n \n a", "b \t"] + [f"line {i} of number {i * 37}\n" * (i % 40) for i in range(200)]


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences_without_gaps(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_file()).collect():
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.length for r in own] == cut_lengths(len(ids), 1024)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for items in bins.values():
        end = 0
        for r in sorted(items, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    total = sum(r.length for own in pieces.values() for r in own)
    assert len(bins) <= -(-total // 1024) + 1


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    lengths = np.array([7, 6, 4, 3, 9])
    packed = drain_bins([[0], [1], [2, 3], [4]], lengths, 10)
    assert len(packed) == 3 == len(best_fit(lengths, 10))
    assert sorted(i for b in packed for i in b) == list(range(5))


def test_exchanges_keep_every_piece_and_never_need_more_bins():
    rng = np.random.default_rng(3)
    for low, high in [(1, 100), (20, 60), (34, 52), (51, 99)]:
        lengths = rng.integers(low, high, 400)
        first = best_fit(lengths, 100)
        packed = drain_bins(first, lengths, 100)
        assert sorted(i for b in packed for i in b) == list(range(400))
        assert max(lengths[b].sum() for b in packed) <= 100 and len(packed) <= len(first)


def test_many_pieces_that_cannot_share_a_bin_take_seconds():
    lengths = np.concatenate([np.full(50_000, 600), np.random.default_rng(5).integers(513, 1024, 50_000)])
    started = time.perf_counter()
    assert len(drain_bins(best_fit(lengths, 1024), lengths, 1024)) == len(lengths)
    assert time.perf_counter() - started < 20


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0


def test_the_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file().startswith(os.environ["TOKENIZER_DIR"])
