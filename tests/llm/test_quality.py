"""Quality rules: counts against a brute-force version, and the promise on good documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millpulse.llm.quality import MEASURES, RULES, apply_quality_rules, binomial_tail, choose_cutoffs, measure_texts


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated), len(re.findall("[a-zA-Z]", text)), len(re.findall("[A-Z]", text)))


def test_measures_equal_brute_force(spark):
    rng = random.Random(5)  # made-up texts
    texts = [None, "", "\n", " \n \n", "a", "a\na", "a\n\na\n", "a \na", "x " * 30, "w" * 90_000, "日本 é\r\n日本 é\r\n#$"]
    for _ in range(120):
        lines = [" ".join(rng.choice(["A", "b", "c#", "É|", "日"]) for _ in range(rng.randint(0, 9))) for _ in range(5)]
        texts.append(rng.choice(["\n", "\n\n", " \n"]).join(rng.choice(lines) for _ in range(rng.randint(0, 40))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: tuple(r[m] for m in MEASURES) for r in measure_texts(docs.repartition(3)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n, count, rate", [(10, 0, 0.3), (300, 2, 0.02), (5000, 80, 0.02), (40, 39, 0.99)])
def test_binomial_tail(n, count, rate):
    exact = sum(math.comb(n, k) * rate**k * (1 - rate)**(n - k) for k in range(count + 1))
    assert binomial_tail(n, count, rate) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_follow_the_evidence(spark):
    rng = random.Random(8)
    rows = []
    for stratum, n in (("many", 6000), ("few", 60), ("shifted", 3000)):
        for i in range(n):
            holdout = i % 2 == 1
            scale = 3.0 if stratum == "shifted" and holdout else 1.0  # the suggested cutoffs don't hold there
            rows.append((stratum, [scale * rng.random(), *[0.0] * (len(RULES) - 1)], holdout))
    found = {r.stratum: r for r in choose_cutoffs(spark.createDataFrame(rows, "stratum string, values array<double>, holdout boolean")).collect()}
    assert found["few"].cutoffs is None and found["shifted"].cutoffs is None
    many = found["many"]
    assert 0.98 < many.cutoffs[0] < 1 and many.rejected == sum(
        s == "many" and h and v[0] > many.cutoffs[0] for s, v, h in rows)
    assert binomial_tail(many.n, many.rejected, 0.02) <= 0.05 / 3


def test_rejects_junk_and_keeps_good_documents(spark):
    rng = random.Random(2)  # made-up texts; every fifth is full of symbols
    rows, labels = [], []
    for i in range(3000):
        junk = i % 5 == 0
        text = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) + ("%%" if junk else "") for _ in range(25))
        rows.append((i, text, None))
        if i % 3:
            labels.append((i, 0 if junk else 1))
    labels += [(1, 0), (None, 1), (99_999, 1), (2, None)]
    rows += [(None, None, "de"), (5000, "", "de"), (5001, "too short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = apply_quality_rules(docs, spark.createDataFrame(labels, "doc_id long, quality int"), F.col("lang"), F.expr("n_words < 20"))
    kept = {r.doc_id: r.kept for r in out.collect()}
    assert not any(kept[i] for i in (None, 5000, 5001))
    assert not any(kept[i] for i in range(0, 3000, 5))
    assert sum(kept[i] for i in range(3000) if i % 5) > 0.97 * 2400


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert apply_quality_rules(docs, labels, F.lit("x"), F.lit(False)).count() == 0
    one = spark.createDataFrame([(1, "%%")], "doc_id long, text string")
    assert [r.kept for r in apply_quality_rules(one, labels, F.lit("x"), F.lit(False)).collect()] == [True]
