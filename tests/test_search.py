"""Search over more queries than fit one block, and ranks of many equal scores."""

from __future__ import annotations

import numpy as np

from millpulse.operators import search
from millpulse.operators.search import rank_hits, score_pairs


def test_any_number_of_queries_is_scored(spark):
    vectors = [(i, [float(i % 5), 1.0]) for i in range(40)]
    corpus = spark.createDataFrame(vectors, "status_log_id long, embedding array<float>")
    queries = spark.createDataFrame(vectors[:23], "query_id long, embedding array<float>")
    whole = sorted(map(tuple, score_pairs(corpus, queries, 0.5).collect()))
    assert {q for q, _, _ in whole} == set(range(23))
    assert sorted(map(tuple, score_pairs(corpus, queries, 0.5, query_block=5).collect())) == whole


def test_equal_vectors_score_equally_in_any_batch(spark):
    rng = np.random.default_rng(3)
    kinds = rng.normal(size=(9, 64)).astype(np.float32)
    rows = [(i, [float(x) for x in kinds[int(rng.integers(9))]]) for i in range(700)]
    corpus = spark.createDataFrame(rows, "status_log_id long, embedding array<float>").coalesce(1)
    queries = spark.createDataFrame([(i, [float(x) for x in kinds[i]]) for i in range(5)], "query_id long, embedding array<float>")
    results = []
    for size in (10_000, 7, 100):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            results.append(sorted(map(tuple, score_pairs(corpus, queries, None).collect())))
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert results[0] == results[1] == results[2]
    same = dict(rows)
    assert len({(q, tuple(same[v]), s) for q, v, s in results[0]}) == 5 * 9


def test_ranks_with_equal_scores(spark):
    rows = [(q, i, 0.0 if q == 1 else (i % 7) / 7) for q in (1, 2, 3) for i in range(500 if q == 1 else 40)]
    ranked = rank_hits(spark.createDataFrame(rows, "query_id long, status_log_id long, similarity double").repartition(6))
    got = {(r.query_id, r.status_log_id): (r.rank, r.hits) for r in ranked.collect()}
    for q in (1, 2, 3):
        order = sorted((r for r in rows if r[0] == q), key=lambda r: (-r[2], r[1]))
        assert [got[q, i] for _, i, _ in order] == [(n, len(order)) for n in range(1, len(order) + 1)]


def test_index_with_few_lists_holds_every_vector(spark, monkeypatch):
    monkeypatch.setattr(search, "MOST_LISTS", 4)
    monkeypatch.setattr(search, "FITTED_PER_LIST", 20)
    vectors = np.random.default_rng(4).normal(size=(400, 8))
    corpus = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "status_log_id long, embedding array<float>")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[:6])], "query_id long, embedding array<float>")
    # All lists are searched, so nothing may be missing although the centroids come from a part of the vectors.
    got = search.approx_similar_reasons(queries, corpus, 10, 8, n_probe=4).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, search.top_k_similar(queries, corpus, 10).collect()))
