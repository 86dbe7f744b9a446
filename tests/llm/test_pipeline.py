"""The corpus pipeline from end to end. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from termweight.llm.repeated_passages import remove_repeated_passages

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def test_every_stage_takes_effect(spark, out_dir):
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    leak, shared = say(40), say(70)
    texts = {i: say(120) for i in range(40)}
    texts[50] = texts[3]
    texts[51] = texts[4] + " more"
    texts[52], texts[53] = say(60) + " " + shared + " " + say(60), say(60) + " " + shared + " " + say(60)
    texts[54] = say(50) + " " + leak + " " + say(50)
    texts[55], texts[56], texts[57] = None, "123 456", ""
    rows = [(i, t, "xx", None, len(t or "")) for i, t in texts.items()]
    rows += [(None, texts[5], "xx", None, 0), (None, texts[6] + " more", "xx", None, 0)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")

    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, out_dir)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    left = {r.doc_id: r for r in docs.collect()}
    assert docs.count() == len(left)
    assert set(left) == set(range(40)) | {52, 53}
    assert all(left[i].text == texts[i] for i in range(40))
    assert sorted(shared in left[i].text for i in (52, 53)) == sorted(shared[20:-20] in left[i].text for i in (52, 53)) == [False, True]
    assert all(left[i].n_chars == len(left[i].text) for i in (52, 53))
    packed = corpus_pipeline.run(spark, out_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)


def test_one_place_of_every_passage_stays(spark):
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passages = [say(80) for _ in range(6)]
    texts = [" ".join([say(30), *rng.sample(passages, 2), say(30)]) for _ in range(20)] + [say(10) + "\n" + "all rights reserved " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for local_phrases in (20_000, 2):
        kept = {r.doc_id: r.text for r in remove_repeated_passages(docs, local_phrases=local_phrases).collect()}
        middles = [p[100:-100] for p in passages if any(p in t for t in texts)]
        assert [sum(m in t for t in kept.values()) for m in middles] == [1] * len(middles)
        assert all(kept[i].startswith(t[:100]) and kept[i].endswith(t[-100:]) for i, t in enumerate(texts[:-1]))
        assert 1 <= kept[20].count("all rights reserved") <= 2


def test_stages_take_empty_tables(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, out_dir).count() == 0
