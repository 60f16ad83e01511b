"""Repeat removal against a brute-force search of all windows."""

import random
import re

import pytest

from millpulse.llm.repeats import remove_repeats


def brute_force(rows, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (doc_id, _), w in zip(rows, words):
        for i in range(len(w) - length + 1):
            key = tuple(w[i:i + length])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("length", [13, 4])
def test_equals_brute_force(spark, length):
    # Texts made up for the test: random words with shared passages of many lengths.
    rng = random.Random(length)
    word = lambda: rng.choice(["a", "b", "Ça", "dd", "e.", "日本"]) * rng.randint(1, 3)
    passages = [[word() for _ in range(n)] for n in (3, 5, 12, 13, 14, 26, 40, 90)]
    texts = [None, "", " ", "a", "a " * 40, "a " * 12, "a\n" * 13, "x" * 50_000]
    for _ in range(60):
        parts = [[word() for _ in range(rng.choice([0, 1, 5, 30, 200]))] + rng.choice(passages)
                 for _ in range(rng.randint(0, 5))]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(w for p in parts for w in p))
    texts += texts[8:14]
    rng.shuffle(texts)
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)] + [(-50, texts[20]), (6, texts[21])]
    docs = spark.createDataFrame([(t, "x", i) for i, t in rows], "text string, values string, doc_id long")
    got = remove_repeats(docs.repartition(4), length).collect()
    found = sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in got)
    assert found == brute_force(rows, length)


def test_odd_tables(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(map(str, range(20)))
    rows = remove_repeats(spark.createDataFrame([(None, text), (4, text)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept_text for r in rows} == {4: text, None: ""}
