"""Exact top-k search by inner product: exhaustive term-at-a-time accumulation.

A vector is a row of (term, weight) postings, one term per component that isn't zero.
For a tile of queries and a block of candidates, every term's weighted postings are
added to a dense array of scores. Partition selection then picks each query's best rows of
the block, and the blocks' picks are merged.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpulse.session import ensure_checkpoint_dir

SCALE = 1024
QUERY_BLOCK = 2048  # queries that are broadcast at once
QUERY_TILE = 256  # queries scored at once, few enough that the scores stay in a processor's cache
ROW_BLOCK = 2048  # candidates scored at once; the scores take QUERY_TILE * ROW_BLOCK * 4 bytes, rarely 8
# Components beyond this are cut to it, so that sums stay within 64 bits.
LARGEST = 2**26


def _postings(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, row, weight) of every component that isn't zero, by term."""
    values, offsets = vectors.values, vectors.offsets.to_numpy()
    weight = values.to_numpy(zero_copy_only=False).astype(np.int64)[offsets[0]:offsets[-1]]
    length = np.diff(offsets)
    row = np.repeat(np.arange(len(length)), length)
    term = np.arange(len(weight)) - np.repeat(offsets[:-1] - offsets[0], length)
    used = np.flatnonzero(weight)
    used = used[np.argsort(term[used], kind="stable")]
    return term[used], row[used], weight[used]


def _by_term(vectors: pa.Array) -> tuple[float, list[tuple[np.ndarray | None, np.ndarray]]]:
    """The length of the longest vector, and every term's rows and weights. A term that many
    rows hold has None and the weights of all rows, zeros too: adding up whole lines is faster
    than scattering."""
    term, row, weight = _postings(vectors)
    longest = math.sqrt(np.bincount(row, weight.astype(float) ** 2).max(initial=0))
    bounds = np.searchsorted(term, np.arange((term[-1] if len(term) else -1) + 2))
    terms = []
    for start, end in itertools.pairwise(bounds):
        rows, weights = row[start:end], weight[start:end]
        if 4 * len(rows) > len(vectors):
            line = np.zeros(len(vectors), np.int64)
            line[rows] = weights
            rows, weights = None, line
        terms.append((rows, weights))
    return longest, terms


def _accumulate(queries: tuple[float, list], candidates: tuple[float, list], n: int, m: int) -> np.ndarray:
    """Scores of ``n`` queries with ``m`` candidates, both by term."""
    (longest, asked), (other, found) = queries, candidates
    # No sum is larger than the product of the two lengths.
    kind = np.int32 if longest * other < 2**30 else np.int64
    scores, products = np.zeros((n, m), kind), np.empty((n, m), kind)
    for (mine, weight), (theirs, weights) in zip(asked, found):
        if mine is None and theirs is None:
            scores += np.multiply.outer(weight.astype(kind), weights.astype(kind), out=products)
        elif len(weight) and len(weights):
            at = np.ix_(np.arange(n) if mine is None else mine, np.arange(m) if theirs is None else theirs)
            scores[at] += np.multiply.outer(weight, weights).astype(kind)
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Query, vec_id and score of every query's ``k`` best ids other than its own, and of what
    ties with the last of them."""
    others = queries[:, None] != ids
    picked = others
    if len(ids) > k:
        ranked = np.where(others, scores, np.iinfo(scores.dtype).min)
        picked = others & (scores >= np.partition(ranked, len(ids) - k, axis=1)[:, [len(ids) - k]])
    query, at = np.divmod(np.flatnonzero(picked), len(ids))
    return [queries[query], ids[at], scores[query, at].astype(np.int64)]


def _merged(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best rows of every query from several blocks' picks."""
    query, vec_id, score = rows
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    order = order[np.arange(len(order)) - first < k]
    return [x[order] for x in rows]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of every query with all candidates.

    Both tables have vec_id and embedding. A component x counts as floor(1024 * x), so
    scores are exact integers. Returns query_id, rank (from 1), vec_id and score; ties go
    to the smaller vec_id. A query never finds its own vec_id. With fewer than ``k``
    other vectors, all are returned.

    Vectors that are NULL or hold a NULL or non-finite component take no part, nor do rows
    with a NULL vec_id. Missing components of shorter vectors count as 0. A repeated
    vec_id is one vector, the greatest in array order. Other columns are ignored.

    Queries are taken in blocks of about ``query_block``: each one is broadcast and meets
    every candidate in one pass, so no pair is shuffled.
    """
    ensure_checkpoint_dir(queries.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        cut = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
        return df.where(F.col("vec_id").isNotNull() & whole).select(F.col("vec_id").cast("long"), cut.alias("weights"))

    def unique(df: DataFrame) -> DataFrame:
        return df.groupBy("vec_id").agg(F.max("weights").alias("weights"))

    asked = unique(usable(queries)).checkpoint()
    blocks = max(1, math.ceil(asked.count() / query_block))
    rows = unique(usable(candidates))
    if blocks > 1:
        rows = rows.checkpoint()

    def scored(block: list) -> DataFrame:
        block = sorted(block)
        tiles = [(np.array([r.vec_id for r in tile], np.int64), _by_term(pa.array([r.weights for r in tile], pa.list_(pa.int64()))))
                 for tile in (block[i:i + QUERY_TILE] for i in range(0, len(block), QUERY_TILE))]
        shared = queries.sparkSession.sparkContext.broadcast(tiles)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles = shared.value
            none = [np.zeros(0, np.int64)] * 3
            best = [none for _ in tiles]  # query, vec_id and score of the task's best rows so far
            for whole in batches:
                for start in range(0, whole.num_rows, ROW_BLOCK):
                    batch = whole.slice(start, ROW_BLOCK)
                    vec_ids, candidates = batch["vec_id"].to_numpy(), _by_term(batch["weights"])
                    for i, (ids, asked) in enumerate(tiles):
                        found = _best(_accumulate(asked, candidates, len(ids), len(vec_ids)), vec_ids, ids, k)
                        best[i] = _merged([np.concatenate(x) for x in zip(best[i], found)], k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(none, *best)], ["query_id", "vec_id", "score"])

        return rows.mapInArrow(run, "query_id long, vec_id long, score long")

    best = None
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).collect()
        found = scored(block)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
