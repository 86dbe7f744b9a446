"""Benchmark passages in documents, verbatim and with changed values. All texts are made up for the tests."""

from __future__ import annotations

from termweight.llm.decontamination import benchmark_passages

QUESTION = ("If a train leaves the station at 9 hours and Alice rides it for 120 miles, then walks home "
            "another 3 miles, how long after 9 does Alice arrive?")
CHANGED = QUESTION.replace("9", "7").replace("Alice", "Boris").replace("120", "88").replace("miles", "km")
INCONSISTENT = QUESTION.replace("after 9 does Alice", "after 5 does Carol")
BEFORE, AFTER = "some ordinary words come before it and then ", " while other words follow it closely."


def test_passages_are_found_and_clean_documents_left_alone(spark):
    docs = [(1, BEFORE + QUESTION + AFTER), (2, BEFORE + CHANGED + AFTER), (3, INCONSISTENT[-60:]), (4, None), (5, ""),
            (6, "| 12 | 34 | 56 " * 50), (7, BEFORE + AFTER), (1, BEFORE + QUESTION + AFTER), (None, QUESTION),
            (8, " ".join(QUESTION.split()[:9])), (9, "filler " * 30000 + QUESTION)]
    items = [(10, QUESTION), (11, "short item"), (12, None), (None, QUESTION), (13, "one two three four five six seven eight nine")]
    found = benchmark_passages(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, window int"),
                               spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, slots int"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 10), (2, 10), (9, 10)]


def test_a_value_must_keep_its_counterpart(spark):
    item = "the red box holds 4 balls and the blue box holds 4 balls plus one more"
    docs = [(1, item.replace("4", "6")), (2, item.replace("4", "6", 1))]
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


def pairs(spark, docs, items):
    found = benchmark_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                               spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_short_items_are_found_whole(spark):
    items = ["Which of the seven lamps in the hall burns longest?", "Add 12 34 56 78 90 11 and then halve the sum",
             "What is the boiling point of zinc?", "Name 3 rivers", "Did Ada Bob Cy Dee Eve Flo Gus Hal win?"]
    docs = [f"Chapter two{gap}{item} And more follows" for gap in ("\n", " ", ". ") for item in items]
    docs += [item.lower() for item in items]
    assert pairs(spark, docs, items) == [(i, i % 5) for i in range(20)]
    others = ["Ada is the boiling point of zinc", "Name 4 rivers", "which of the seven lamps in the hall", "Name\n3", ""]
    assert pairs(spark, others, items) == []


def test_items_of_one_or_two_words_flag_no_document(spark):
    assert pairs(spark, ["They said yes to it.", "Yes", "It is true"], ["Yes", "is true", "it is true"]) == [(2, 2)]


def test_one_edited_value_does_not_hide_a_long_passage(spark):
    item = ("A baker sells 5 rolls to every guest before noon and keeps the rest of them in a large basket under "
            "the old wooden table until the evening when 5 children come by")
    assert pairs(spark, [item.replace("5", "8", 1), item.replace("5", "8")], [item]) == [(0, 0), (1, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(docs, items).count() == 0
