"""Leaked and re-parameterised questions, made up for the test, among clean documents."""

import random

from millpulse.llm.decontamination import find_leaks


def test_finds_leaks_and_only_those(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    prose = lambda n: " ".join(word() for _ in range(n))
    question = "A train leaves at noon and Anna drives {} km to meet {} who waits {} hours, so how far does {} go in {} km steps?"
    items = [(1, question.format("12", "Bert", "3.5", "Bert", "12")), (2, prose(40)), (3, "too short"), (4, None), (5, prose(9)),
             (None, prose(30)), (2, prose(20))]
    other = question.format("99", "Carla", "4", "Carla", "99")
    uneven = question.format("99", "Carla", "4", "Doris", "98")
    docs = [(10, prose(50) + ". " + items[0][1] + " " + prose(9)), (11, prose(5) + " " + other), (12, prose(30) + uneven),
            (13, prose(300)), (14, None), (15, ""), (16, items[1][1].upper()), (17, "1 2 3 4 5 6 7 8 9 " * 50),
            (18, "x\n" + items[4][1]), (19, " ".join(items[1][1].split()[12:28])), (None, items[0][1]), (10, prose(3))]
    docs = spark.createDataFrame([(t, "x", i) for i, t in docs], "text string, hash string, doc_id long").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.reworded) for r in find_leaks(docs, benchmark).collect()}
    assert found - {(16, 2, True), (16, 2, False)} == {(10, 1, False), (11, 1, True), (18, 5, False), (19, 2, False)}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 == find_leaks(docs.limit(0), benchmark).count()


def test_finds_a_question_that_many_items_ask(spark):
    """Both questions are made up for the test."""
    asked = "A baker sells {} loaves in the morning and gives {} of them back before the shop closes again"
    copied = "Which of these rivers runs through the old town before it joins the sea near the harbour"
    benchmark = spark.createDataFrame(
        [(i, asked.format(i + 20, i + 50)) for i in range(15)] + [(i, copied) for i in range(20, 35)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so " + asked.format(23, 53)), (2, asked.format(7, 8)), (3, "so " + copied)],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.reworded) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, i, i != 3) for i in range(15)} | {(2, i, True) for i in range(15)} | {(3, i, False) for i in range(20, 35)}


def test_finds_copies_of_short_items_and_of_rows_of_figures(spark):
    """All questions are made up for the test."""
    figures = "Add {} kg 500 g 3 kg 250 g 7 kg 125 g 9 kg 40 g"
    benchmark = spark.createDataFrame([(1, figures.format(12)), (2, "Who built the stone bridge?"), (3, "7 times 8")],
                                      "item_id long, text string")
    docs = [(1, "Homework: " + figures.format(12)), (2, figures.format(12).replace("3 kg", "4 kg").replace("7 kg", "8 kg")),
            (3, "He asked who built the stone bridge, and who built the stone bridge knew"), (4, "who built the bridge"),
            (5, "7 times 8"), (6, "7 times 9")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(1, 1, False), (3, 2, False), (5, 3, False)}


def test_one_edited_value_does_not_hide_a_copy(spark):
    """Both questions are made up for the test."""
    long = ("The miller fills 12 sacks and 12 jars with flour before the carter comes up from the village to take "
            "them all down to the market by the river")
    two = "A farmer picks {} apples from the tree and then gives {} pears to the children of the school"
    benchmark = spark.createDataFrame([(1, long), (2, two.format(3, 5))], "item_id long, text string")
    docs = spark.createDataFrame([(1, long.replace("12 jars", "13 jars")), (2, two.format(4, 4))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.reworded) for r in find_leaks(docs, benchmark).collect()} == {(1, 1, True), (2, 2, True)}
