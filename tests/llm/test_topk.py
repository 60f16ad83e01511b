"""Exact top-k search against a brute-force version."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from millpulse.llm.topk import _accumulate, _by_term, top_k


@pytest.mark.parametrize("block", [2048, 3])
def test_equals_brute_force(spark, block):
    rng = random.Random(1)
    rows = [(i * 3, [rng.choice([0.0, rng.uniform(-1, 1)]) for _ in range(rng.choice([8, 8, 5]))]) for i in range(80)]
    rows += [(400 + i, rows[5][1]) for i in range(20)]  # ties
    rows += [(500, None), (501, [None, 1.0]), (502, [math.nan]), (503, [math.inf]), (504, []), (505, [0.0] * 8)]
    rows += [rows[7], (None, [1.0])]
    df = spark.createDataFrame([(v, 1.0, i) for i, v in rows], "embedding array<float>, score double, vec_id long")
    got = top_k(df.where("vec_id % 2 = 0"), df.repartition(4), 10, block)

    ok = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows
          if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in ok if i % 2 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ok[q], v)), i) for i, v in ok.items() if i != q)[:10]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    one = spark.createDataFrame([(1, [1.0])], none.schema)
    assert [top_k(*pair).count() for pair in ((none, none), (none, one), (one, none), (one, one))] == [0] * 4


@pytest.mark.parametrize("largest, kind", [(300, np.int32), (2**26, np.int64)])
def test_terms_that_many_rows_hold_are_added_as_whole_lines(largest, kind):
    """A few zeros among a term's weights don't cause scattered sums. Scores take 32 bits where
    that is enough for every sum."""
    rng = np.random.default_rng(1)
    filled = np.array([1.0, 0.9, 0.5, 0.1, 0.02, 0.0, 0.9, 0.1])
    queries, rows = (rng.integers(-largest, largest, (n, 8), endpoint=True) * (rng.random((n, 8)) < filled) for n in (70, 300))
    asked, found = (_by_term(pa.array(x.tolist(), pa.list_(pa.int64()))) for x in (queries, rows))
    assert [at is None for at, _ in found[1]] == [True, True, True, False, False, False, True, False]
    scores = _accumulate(asked, found, 70, 300)
    assert scores.dtype == kind and (scores == queries @ rows.T).all()


def test_equal_and_repeated_vectors(spark):
    """Many equal scores, among them all zeros: the smallest ids are found, each once."""
    rows = [(i % 700, [0.0, 0.0] if i % 3 == 0 and i % 700 % 3 == 0 else [1.0, 0.5]) for i in range(1400)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    best = {i: max(v for j, v in rows if j == i) for i in range(700)}
    got = top_k(df.where("vec_id in (0, 1, 650)"), df.repartition(3), 4).collect()
    want = []
    for q in (0, 1, 650):
        order = sorted((-sum(int(1024 * a) * int(1024 * b) for a, b in zip(best[q], v)), i) for i, v in best.items() if i != q)
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(order[:4])]
    assert sorted(map(tuple, got)) == want
