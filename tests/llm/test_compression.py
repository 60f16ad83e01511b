"""Vector compression against k-means that compares every part with every entry."""

import numpy as np
import pytest

from millpulse.llm.compression import build_tree, compress_vectors, owners


def brute_force(rows, parts, entries, rounds):
    kept = sorted((i, np.floor(4096 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows)
    x = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books, codes, error = [], [], 0
    for p in range(parts):
        own, book = x[:, p], x[:entries, p].copy()
        for step in range(rounds + 1):
            squares = ((own[:, None] - book) ** 2).sum(2)
            nearest = squares.argmin(1)
            for e in range(len(book)) if step < rounds else ():
                if (nearest == e).any():
                    book[e] = own[nearest == e].sum(0) // (nearest == e).sum()
        books.append(book)
        codes.append(nearest)
        error = error + squares.min(1)
    return {i: (tuple(c), int(e)) for (i, _), c, e in zip(kept, np.array(codes).T, error)}, np.array(books)


@pytest.mark.parametrize("kind", ["spread", "clusters", "copies"])
def test_equals_brute_force(spark, kind):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 24)) * 0.2
    if kind == "clusters":
        x = x[rng.integers(0, 12, 900)] + rng.normal(size=(900, 24)) * 0.005
    if kind == "copies":
        x = np.round(x[rng.integers(0, 9, 900)], 1)
        x[:500] = x[0]
    rows = [(int(i), [float(v) for v in row]) for i, row in zip(rng.permutation(900) * 3, x)]
    table = spark.createDataFrame([(v, i, "x") for i, v in rows], "embedding array<float>, vec_id long, codes string")
    got = compress_vectors(table.repartition(3), parts=4, entries=10, rounds=5)
    codes, books = brute_force(rows, 4, 10, 5)
    assert np.array_equal(got.codebooks, books)
    assert {r.vec_id: (tuple(r.codes), r.error) for r in got.codes.collect()} == codes


def test_balls_hold_their_points_and_skip_most(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(3000, 6)) * 50 + rng.integers(0, 9, (3000, 1)) * 4000 + 2000).astype(np.int64)
    tree = build_tree(points)
    assert sorted(tree.row) == list(range(3000)) and np.array_equal(points[tree.row], tree.points)
    for a, b, total, centre, radius in zip(tree.start, tree.end, tree.total, tree.centre, tree.radius):
        assert np.array_equal(tree.points[a:b].sum(0), total)
        assert np.sqrt(((tree.points[a:b] - centre) ** 2).sum(1)).max() <= radius * (1 + 1e-12)
    # One entry in each of the nine clusters.
    balls, _, at, _ = owners(tree, points[np.unique(points[:, 0] // 4000, return_index=True)[1]])
    assert len(balls) < 100 and len(at) < 300


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label string"
    none = compress_vectors(spark.createDataFrame([], schema), keep=["label"])
    assert none.codes.count() == 0 and none.codebooks.size == 0
    rows = [(1, [0.5, 1.0], "a"), (1, [0.5, 1.0], None), (None, [1e30, -1e30], "a"), (2, [0.25], "b"), (3, None, "b"),
            (4, [float("nan"), 1.0], "b"), (5, [None, 1.0], "b"), (6, [], "c")]
    got = compress_vectors(spark.createDataFrame(rows, schema), parts=2, keep=["label"]).codes.collect()
    assert sorted((r.vec_id or 0, r.label or "", r.error) for r in got) == [(0, "a", 0), (1, "", 0), (1, "a", 0), (2, "b", 0), (6, "c", 0)]
    assert all(len(r.codes) == 2 for r in got)
