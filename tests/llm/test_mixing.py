"""Token budgets and draws against plain versions and the laws they keep."""

import random

import pytest
from pyspark.sql import functions as F

from millpulse.llm.mixing import leaf_budgets, mix_sources


def shared(amount, children):
    """Share by weight, giving up children that are full one after another."""
    out, left = {}, dict(children)
    while left:
        x = amount / sum(w for w, _ in left.values())
        full = [c for c, (w, cap) in left.items() if cap <= w * x]
        if not full:
            return out | {c: w * x for c, (w, _) in left.items()}
        for c in full:
            out[c] = left.pop(c)[1]
            amount -= out[c]
    return out


def test_budgets_follow_the_tree(spark):
    rng = random.Random(4)
    leaves = [(d, s, rng.choice([1, 5, 50, 500])) for d in "abc" for s in "wxyz"]
    weights = {"d": {"a": 5.0, "b": 0.5}, "s": {"x": 3.0, "z": 0.0}}
    used = [r for r in leaves if r[1] != "z"]
    for budget in (10, 300, 10_000):
        top = shared(min(budget, sum(r[2] for r in used)), {d: (weights["d"].get(d, 1), sum(r[2] for r in used if r[0] == d)) for d in "abc"})
        want = {(d, s): v for d in "abc" for s, v in
                shared(top[d], {r[1]: (weights["s"].get(r[1], 1), r[2]) for r in used if r[0] == d}).items()}
        got = leaf_budgets(spark.createDataFrame(leaves, "d string, s string, capacity long"), ["d", "s"], weights, budget)
        assert {(r.d, r.s): r.budget for r in got.collect()} == {k: pytest.approx(v) for k, v in want.items()}


def test_draws_spend_the_budget(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["de", "en", "en", "en", None]), "s%d" % (i % 3), 9) for i in range(900)]
    rows += [(None, None, "de", "s0", 9), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    weights = {"lang": {"de": 6.0, "en": 3.0}}
    out = mix_sources(docs, ["lang", "source"], weights, share=0.8, max_epochs=3, seed=1)
    assert out.columns == ["doc_id", "text", "lang", "source", "epoch"]
    size = F.size(F.filter(F.split("text", " "), lambda w: w != ""))
    spent = {(r.lang or "", r.source): r.n for r in
             out.groupBy("lang", "source").agg(F.sum(F.when(F.col("text").isNotNull(), size)).alias("n")).collect()}
    leaves = [(l or "", s, 3 * sum(len(r[1].split()) for r in rows if r[1] and (r[2], r[3]) == (l, s)))
              for l in ("de", "en", None) for s in ("s0", "s1", "s2")]
    budget = 0.8 * sum(x[2] for x in leaves) / 3
    want = leaf_budgets(spark.createDataFrame(leaves, "lang string, source string, capacity long"), ["lang", "source"], weights, budget)
    for r in want.collect():
        assert r.budget - 100 < spent[r.lang, r.source] <= r.budget + 1e-6
    # Every whole pass has all documents of the leaf, and no document misses a pass before its last.
    passes = out.where("doc_id is not null and doc_id != 3").groupBy("doc_id").agg(F.max("epoch").alias("m"), F.count("*").alias("n"))
    assert passes.where("n != m + 1").count() == 0
    again = mix_sources(docs.repartition(7), ["lang", "source"], weights, share=0.8, max_epochs=3, seed=1)
    assert sorted(map(str, again.collect())) == sorted(map(str, out.collect()))
    assert mix_sources(docs.limit(0), ["lang"], weights).count() == 0


def test_leaves_without_words_are_drawn_once(spark):
    rows = [(i, "a b c", "en") for i in range(20)] + [(30, None, "de"), (31, "", "de"), (32, " ", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = mix_sources(docs, ["lang"], {"lang": {"fr": 0.0}}, share=1.0, max_epochs=3)
    assert sorted((r.doc_id, r.epoch) for r in out.where("lang != 'en'").collect()) == [(30, 0), (31, 0)]
