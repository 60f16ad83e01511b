"""Similarity search over status-change reason vectors.

Exact search scores every query against every corpus vector, as the dashboard
does. Queries are broadcast in blocks of a fixed size; the corpus is scored
where it lies, in Arrow batches with NumPy matrix products (``mapInPandas``),
and only pairs that pass the threshold leave the scan. Metadata joins happen
after scoring, on the surviving hits, which ``rank_hits`` ranks.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpulse.functions.text import normalise_reason
from millpulse.operators.status import DEFAULT_AS_OF, status_intervals
from millpulse.plans.ranking import in_order
from millpulse.session import ensure_checkpoint_dir

QUERY_BLOCK = 1024  # queries that are broadcast and scored at once
SCORED_ROWS = 256  # vectors scored at once, so that their scores stay in cache

SCORE_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("status_log_id", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
])


def search_corpus(embeddings: DataFrame, logs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Every vector with its log entry's time, transition, reason and machine name.
    Vectors without an entry and entries of unknown machines drop out."""
    entries = logs.select(F.col("id").alias("status_log_id"), "equipment_id", "ts",
                          F.concat(F.col("old_status"), F.lit(" → "), F.col("new_status")).alias("transition"),
                          "reason")
    names = equipment.select(F.col("id").alias("equipment_id"), "name")
    return (
        embeddings.join(entries, "status_log_id").join(names, "equipment_id")
        .select("status_log_id", "equipment_id", "name", "ts", "transition", "reason", "embedding")
    )


def _query_blocks(queries: DataFrame, size: int) -> list[DataFrame]:
    """``queries`` in blocks of about ``size`` rows."""
    blocks = math.ceil(queries.count() / size)
    if blocks <= 1:
        return [queries]
    return [queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == i) for i in range(blocks)]


def _query_matrix(queries: DataFrame, id_col: str = "query_id") -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Valid query vectors of one block, by length: {dim: (ids, float64 matrix)}."""
    rows = queries.select(id_col, "embedding").collect()
    by_dim: dict[int, list[tuple[int, list[float]]]] = {}
    for r in rows:
        v = r["embedding"]
        if v is None:
            continue
        arr = np.asarray(v, dtype=np.float64)
        if np.isnan(arr).any():
            continue
        by_dim.setdefault(len(arr), []).append((r[id_col], arr))
    return {d: (np.array([i for i, _ in items], dtype=np.int64),
                np.vstack([a for _, a in items]) if items else np.zeros((0, d)))
            for d, items in by_dim.items()}


def _cosine_block(c: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Cosine of every row of ``c`` with every row of ``q``; a zero vector scores 0.

    Every pair's products are added up in the order of the components, so equal vectors
    score equally, whichever rows share their block."""
    def squares(x: np.ndarray) -> np.ndarray:
        return sum((v * v for v in x.T), np.zeros(len(x)))

    sims = np.zeros((len(c), len(q)))
    for start in range(0, len(c), SCORED_ROWS):
        dots = sims[start:start + SCORED_ROWS]
        for x, y in zip(c[start:start + SCORED_ROWS].T, q.T):
            dots += np.multiply.outer(x, y)
    denom = np.multiply.outer(np.sqrt(squares(c)), np.sqrt(squares(q)))
    return np.divide(sims, denom, out=np.zeros_like(sims), where=denom > 0)


Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # query ids, vector ids, their similarities


def _score_blocks(corpus: DataFrame, queries: DataFrame, use: Callable[[Block], pd.DataFrame], schema: T.StructType | str,
                  query_block: int = QUERY_BLOCK) -> DataFrame:
    """What ``use`` makes of the similarities of a batch of vectors with a block of queries.

    A pair is scored when both vectors have the same length and no NaN. Any number of
    queries is scored, about ``query_block`` in each pass over the corpus."""
    parts = [_score_block(corpus, block, use, schema) for block in _query_blocks(queries, query_block)]
    return reduce(DataFrame.unionByName, parts)


def _score_block(corpus: DataFrame, queries: DataFrame, use: Callable[[Block], pd.DataFrame],
                 schema: T.StructType | str) -> DataFrame:
    """``_score_blocks`` for one block of queries, which is broadcast."""
    shared = corpus.sparkSession.sparkContext.broadcast(_query_matrix(queries))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            vectors = pdf["embedding"].to_numpy()
            lengths = np.fromiter((-1 if v is None else len(v) for v in vectors), np.int64, len(vectors))
            for dim, (query_ids, matrix) in shared.value.items():
                own = np.flatnonzero(lengths == dim)
                if not len(own):
                    continue
                rows = np.vstack([np.asarray(vectors[i], np.float64) for i in own])
                whole = ~np.isnan(rows).any(axis=1)
                if whole.any():
                    yield use((query_ids, pdf["status_log_id"].to_numpy()[own[whole]], _cosine_block(rows[whole], matrix).T))

    return corpus.select("status_log_id", "embedding").mapInPandas(score, schema)


def score_pairs(corpus: DataFrame, queries: DataFrame, threshold: float | None = 0.0,
                per_query_limit: int | None = None, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, status_log_id, similarity) for every scored pair with
    ``similarity >= threshold`` (all scored pairs when ``threshold`` is None).

    With ``per_query_limit`` each batch keeps only its best pairs per query (by
    similarity, then id), a partial top-k that the caller finishes."""
    def pairs(block: Block) -> pd.DataFrame:
        query_ids, ids, sims = block
        q, v = np.nonzero(np.ones_like(sims, bool) if threshold is None else sims >= threshold)
        out = pd.DataFrame({"query_id": query_ids[q], "status_log_id": ids[v], "similarity": sims[q, v]})
        if per_query_limit is None:
            return out
        return (out.sort_values(["query_id", "similarity", "status_log_id"], ascending=[True, False, True])
                .groupby("query_id", sort=False).head(per_query_limit))

    return _score_blocks(corpus, queries, pairs, SCORE_SCHEMA, query_block)


def rank_hits(hits: DataFrame, group: str = "query_id", score: str = "similarity",
              tiebreak: str = "status_log_id") -> DataFrame:
    """Add ``rank`` (1.., by ``score`` descending then ``tiebreak`` ascending) within
    each ``group``, and ``hits``, the group's size.

    A row's rank is its place in the order of all hits less the place of its group's first
    row, so neither a large group nor many equal scores have to fit into one task."""
    placed = in_order(hits, [F.col(group), F.col(score).desc(), F.col(tiebreak)], "_place")
    groups = placed.groupBy(group).agg(F.min("_place").alias("_first"), F.count("*").alias("hits"))
    return (
        placed.join(groups, group)
        .withColumn("rank", (F.col("_place") - F.col("_first") + 1).cast("int"))
        .drop("_place", "_first")
    )


def semantic_search(queries: DataFrame, corpus: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Hits with cosine similarity at or above ``threshold``, best first per query,
    with percent, machine, time, transition, reason and the query's hit count."""
    ensure_checkpoint_dir(corpus.sparkSession)
    meta = corpus.select("status_log_id", "name", "ts", "transition", "reason")
    hits = score_pairs(corpus, queries, threshold).checkpoint()
    return (
        rank_hits(hits).join(meta, "status_log_id")
        .select("query_id", "rank", "status_log_id", "similarity",
                F.round(F.col("similarity") * 100, 1).alias("percent"),
                "name", "ts", "transition", "reason", "hits")
    )


def top_k_similar(queries: DataFrame, corpus: DataFrame, k: int = 5, threshold: float = 0.0) -> DataFrame:
    """The ``k`` most similar scored vectors per query among those at or above
    ``threshold``; each batch keeps its own top ``k`` before the shuffle."""
    hits = score_pairs(corpus, queries, threshold, per_query_limit=k)
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("status_log_id").asc())
    return (
        hits.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "status_log_id", "similarity")
    )


def evaluate_retrieval(cases: DataFrame, queries: DataFrame, corpus: DataFrame,
                       min_similarity: float = 0.55) -> DataFrame:
    """Per labelled case: best rank and similarity of the expected reason among the
    query's hits (threshold 0), and whether both meet their limits.

    First, only vectors with an expected text are scored, to find each case's best hit. Its rank
    is one more than the number of hits ahead of it, which the tasks count without listing them."""
    ensure_checkpoint_dir(corpus.sparkSession)
    asked = queries.join(cases.select("query_id").distinct(), "query_id", "left_semi")
    wanted = cases.select("case_id", "query_id", F.col("expected_reason").alias("reason"))
    expected = corpus.join(wanted.select("reason").distinct(), "reason", "left_semi")
    best = (
        wanted.join(score_pairs(expected, asked, 0.0).join(expected.select("status_log_id", "reason"), "status_log_id"),
                    ["query_id", "reason"])
        .groupBy("case_id", "query_id").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "status_log_id")).alias("_best"))
        .select("case_id", "query_id", (-F.col("_best.s")).alias("similarity"), F.col("_best.status_log_id").alias("id")).checkpoint()
    )
    out = cases.join(best.drop("query_id", "id").join(_places(corpus, asked, best), "case_id"), "case_id", "left")
    rank_ok = F.coalesce(F.col("best_rank") <= F.col("max_rank"), F.lit(False))
    score_ok = F.coalesce(F.col("similarity") >= F.lit(min_similarity), F.lit(False))
    return out.select("case_id", "query_id", "best_rank", "similarity", rank_ok.alias("rank_ok"), score_ok.alias("score_ok"),
                      (rank_ok & score_ok).alias("passed"))


def _places(corpus: DataFrame, queries: DataFrame, marked: DataFrame) -> DataFrame:
    """(case_id, best_rank): the rank among its query's hits of every hit in ``marked``
    (case_id, query_id, similarity, id), a table of labelled cases."""
    marks: dict[int, list[tuple[int, float, int]]] = {}
    for r in marked.collect():
        marks.setdefault(r.query_id, []).append((r.case_id, r.similarity, r.id))

    def ahead(block: Block) -> pd.DataFrame:
        rows = []
        for query, sims in zip(block[0], block[2]):
            for case, similarity, hit in marks.get(int(query), []):
                rows.append((case, int(((sims > similarity) | ((sims == similarity) & (block[1] <= hit))).sum())))
        return pd.DataFrame(rows, columns=["case_id", "n"])

    return _score_blocks(corpus, queries, ahead, "case_id long, n long").groupBy("case_id").agg(
        F.sum("n").cast("int").alias("best_rank"))


def tune_search_threshold(cases: DataFrame, queries: DataFrame, corpus: DataFrame, steps: int = 20) -> DataFrame:
    """For ``steps`` thresholds from 0 up to 1: how many labelled cases succeed and how many
    hits all searches have. Tasks count hits between two thresholds; no pair leaves them."""
    spark = corpus.sparkSession
    bounds = np.array([i / steps for i in range(steps)])

    def count(block: Block) -> pd.DataFrame:
        reached = np.searchsorted(bounds, block[2].ravel(), side="right")  # thresholds that a pair meets
        n = np.bincount(reached[reached > 0] - 1, minlength=steps)
        return pd.DataFrame({"step": np.flatnonzero(n), "n": n[n > 0]})

    between = _score_blocks(corpus, queries, count, "step int, n long").groupBy("step").agg(F.sum("n").alias("_hits"))
    found = evaluate_retrieval(cases, queries, corpus).where("rank_ok").select("similarity")
    rows = spark.createDataFrame([(i, float(b)) for i, b in enumerate(bounds)], "step int, _bound double")
    at_least = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per step
    passed = rows.join(found, F.col("similarity") >= F.col("_bound")).groupBy("step").agg(F.count("*").alias("passed"))
    totals = cases.agg(F.count("*").alias("cases")).join(queries.agg(F.count("*").alias("_queries")))
    return (
        rows.join(between, "step", "left").withColumn("hits", F.sum(F.coalesce("_hits", F.lit(0))).over(at_least))
        .join(passed, "step", "left").join(F.broadcast(totals))
        .select(F.col("_bound").cast("decimal(3,2)").alias("threshold"), "cases", F.coalesce("passed", F.lit(0)).alias("passed"),
                "hits", F.try_divide("hits", "_queries").alias("hits_per_query"))
    )


def nearest_in_blocks(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096) -> DataFrame:
    """The ``k`` most similar candidates of every query, for two tables (id, embedding) that
    both grow: (query_id, rank, id, similarity), ties to the smaller id.

    Both tables are dealt into blocks, and every pair of blocks is a task of bounded size
    that keeps its own best ``k`` per query. A zero vector takes no part, nor does one
    with a NULL or NaN."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)) & F.exists(x, lambda v: v != 0)
    # New aliases, as both tables may come from one.
    queries, candidates = (t.where(usable).select(F.col("id").alias("id"), x.alias("embedding")) for t in (queries, candidates))
    n_queries, n_candidates = (max(1, math.ceil(t.count() / block_rows)) for t in (queries, candidates))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def matrices(pdf: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        by_length = pdf.groupby(pdf["embedding"].map(len))
        return {n: (g["id"].to_numpy(), np.vstack(g["embedding"]).astype(np.float64)) for n, g in by_length}

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        theirs, out = matrices(right), []
        for length, (query_ids, matrix) in matrices(left).items():
            if length not in theirs:
                continue
            ids, rows = theirs[length]
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], rows[order]
            for query, sims in zip(query_ids, _cosine_block(matrix, rows)):
                top = np.argsort(-sims, kind="stable")[:k]  # ids ascend, so ties go to the smaller one
                out.append(pd.DataFrame({"query_id": query, "id": ids[top], "similarity": sims[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "similarity": []})

    found = (
        dealt(queries, "_q", n_queries, "_c", n_candidates).groupBy("_q", "_c")
        .cogroup(dealt(candidates, "_c", n_candidates, "_q", n_queries).groupBy("_q", "_c"))
        .applyInPandas(best, "query_id long, id long, similarity double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("similarity"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "similarity")


def similar_past_faults(logs: DataFrame, embeddings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """For every machine now in fault: the ``k`` past faults of the fleet with the most similar
    reasons, how long each lasted, and what ended it."""
    ensure_checkpoint_dir(logs.sparkSession)
    faults = status_intervals(logs, as_of, detail=True).where(F.col("status") == "fault").checkpoint()
    vectors = embeddings.select(F.col("status_log_id").alias("id"), "embedding")

    def with_vectors(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("log_id").alias("id")).join(vectors, "id")

    now, past = faults.where("next_status is null"), faults.where("next_status != 'fault'")
    found = nearest_in_blocks(with_vectors(now), with_vectors(past), k)
    return (
        found.withColumnsRenamed({"query_id": "log_id", "id": "past_log_id"})
        .join(now.select("log_id", "equipment_id"), "log_id")
        .join(past.select(F.col("log_id").alias("past_log_id"), F.col("equipment_id").alias("past_equipment_id"), "reason", "minutes",
                          F.col("next_status").alias("ended_by"), F.col("next_reason").alias("ended_reason")), "past_log_id")
        .select("log_id", "rank", "equipment_id", "past_log_id", "past_equipment_id", "similarity", "reason", "minutes",
                "ended_by", "ended_reason")
    )


def find_noisy_reasons(queries: DataFrame, corpus: DataFrame, k: int = 5, bucket_rows: int = 20_000,
                       query_block: int = QUERY_BLOCK) -> DataFrame:
    """For every normalised reason that any search scores: its number of vectors, how many
    searches have it among their ``k`` best reasons, and its mean similarity to all of them. A
    reason that is near to everything should be reworded or left out.

    A reason is as similar to a search as its best vector. Searches with a zero vector don't
    count. Equal vectors of a reason are scored once, and all of a reason's vectors meet in one
    task, which passes on sums and its own best reasons instead of pairs."""
    ensure_checkpoint_dir(corpus.sparkSession)
    x = F.col("embedding")

    def whole(vector: Column) -> Column:
        return F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v))

    searches = queries.where(whole(x) & F.exists(x, lambda v: v != 0)).select("query_id", "embedding")
    n_searches = searches.count()
    texts = (
        corpus.where(whole(x) & F.col("reason").isNotNull()).groupBy("reason", "embedding").agg(F.count("*").alias("n"))
        .withColumn("reason", normalise_reason(F.col("reason"))).where("reason != ''")
        .groupBy("reason", "embedding").agg(F.sum("n").alias("n"))
        .join(searches.select(F.size("embedding").alias("_size")).distinct(), F.size("embedding") == F.col("_size"), "left_semi").checkpoint()
    )
    buckets = math.ceil(texts.count() / bucket_rows) or 1

    def scorer(shared: Broadcast) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def score(bucket: pd.DataFrame) -> pd.DataFrame:
            # In code point order. As objects, so that one long text doesn't widen all others.
            reasons, which = np.unique(bucket["reason"].to_numpy(object), return_inverse=True)
            total, scored = np.zeros(len(reasons)), np.zeros(len(reasons), np.int64)
            near: list[list[dict]] = [[] for _ in reasons]
            lengths = bucket["embedding"].map(len).to_numpy()
            best = []
            for length, (query_ids, matrix) in shared.value.items():
                own = np.flatnonzero(lengths == length)
                if not len(own):
                    continue
                own = own[np.argsort(which[own], kind="stable")]
                present, first = np.unique(which[own], return_index=True)
                sims = _cosine_block(np.vstack(bucket["embedding"].to_numpy()[own]).astype(np.float64), matrix)
                sims = np.maximum.reduceat(sims, first)
                total[present] += sims.sum(1)
                scored[present] += len(query_ids)
                best += [(q, s, present) for q, s in zip(query_ids, sims.T)]
            for query, sims, present in best:
                for i in np.argsort(-sims, kind="stable")[:k]:
                    near[present[i]].append({"query_id": int(query), "similarity": float(sims[i])})
            entries = np.bincount(which, bucket["n"]).astype(np.int64)
            return pd.DataFrame({"reason": reasons, "entries": entries, "total": total, "scored": scored, "near": near})
        return score

    blocks = []
    for block in _query_blocks(searches, query_block):
        shared = corpus.sparkSession.sparkContext.broadcast(_query_matrix(block))
        blocks.append(texts.groupBy(F.pmod(F.xxhash64("reason"), F.lit(buckets))).applyInPandas(
            scorer(shared), "reason string, entries long, total double, scored long, near array<struct<query_id: long, similarity: double>>"))
    found = reduce(DataFrame.unionByName, blocks).checkpoint()
    order = Window.partitionBy("query_id").orderBy(F.desc("similarity"), "reason")
    hits = (
        found.select("reason", F.inline("near")).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
        .groupBy("reason").agg(F.count("*").alias("searches"))
    )
    return (
        found.groupBy("reason").agg(F.max("entries").alias("entries"), F.sum("total").alias("_total"), F.sum("scored").alias("_scored"))
        .join(hits, "reason", "left").withColumn("searches", F.coalesce("searches", F.lit(0)))
        .select("reason", "entries", "searches", (F.col("searches") / F.lit(n_searches)).alias("share"),
                F.try_divide("_total", "_scored").alias("avg_similarity"))
    )


def enrich_reason_text(logs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Reason text prefixed with the machine's name and type, for embedding."""
    names = equipment.select(F.col("id").alias("equipment_id"), "name", "equipment_type")
    return (
        logs.where(F.col("reason").isNotNull()).join(names, "equipment_id")
        .select(F.col("id").alias("status_log_id"),
                F.concat(F.col("name"), F.lit(" "), F.col("equipment_type"), F.lit(": "),
                         F.col("reason")).alias("text"))
    )


def _vector_places(docs: DataFrame, queries: DataFrame, keyword: DataFrame, reach: int) -> DataFrame:
    """(query_id, status_log_id, cosine, _rv): similarity and rank among all vectors, for the
    ``reach`` most similar vectors of every query and for the ``reach`` best rows of ``keyword``."""
    pair = ["query_id", "status_log_id"]
    parts = []
    for block in _query_blocks(queries, QUERY_BLOCK):
        order = Window.partitionBy("query_id").orderBy(F.desc("similarity"), "status_log_id")
        top = (
            score_pairs(docs, block, None, per_query_limit=reach).withColumn("best_rank", F.row_number().over(order))
            .where(F.col("best_rank") <= reach).checkpoint()
        )
        others = keyword.where(F.col("_rk") <= reach).select(*pair).join(block.select("query_id"), "query_id", "left_semi").join(
            top, pair, "left_anti")
        named = docs.join(others.select("status_log_id").distinct(), "status_log_id", "left_semi")
        marked = score_pairs(named, block, None).join(others, pair).select(
            F.monotonically_increasing_id().alias("case_id"), "query_id", "similarity", F.col("status_log_id").alias("id")).checkpoint()
        placed = marked.join(_places(docs, block, marked), "case_id").withColumnRenamed("id", "status_log_id")
        parts.append(top.unionByName(placed.drop("case_id")))
    return reduce(DataFrame.unionByName, parts).withColumnsRenamed({"similarity": "cosine", "best_rank": "_rv"})


def hybrid_search(queries: DataFrame, corpus: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75,
                  rrf_k: int = 60) -> DataFrame:
    """Reciprocal rank fusion of BM25 keyword relevance and vector similarity.

    Documents are corpus rows with a reason. BM25 is computed with Spark joins
    over (document, term) frequencies, like an inverted index; the vector list is
    every scored pair. Each list is ranked (ties by id) and a document's fused
    score sums ``1 / (rrf_k + rank)`` over the lists holding it; the ``k`` best
    per query are returned.
    """
    from millpulse.functions.text import tokens

    docs = corpus.where(F.col("reason").isNotNull()).select("status_log_id", "reason", "embedding")
    doc_terms = docs.select("status_log_id", F.explode(tokens(F.col("reason"))).alias("term"))
    tf = doc_terms.groupBy("status_log_id", "term").agg(F.count("*").alias("tf"))
    dl = doc_terms.groupBy("status_log_id").agg(F.count("*").alias("dl"))
    stats = docs.agg(F.count("*").alias("n")).first()
    n_docs = stats["n"]
    total_terms = dl.agg(F.sum("dl")).first()[0] or 0
    avgdl = total_terms / n_docs if n_docs else 0.0
    dfreq = tf.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    qterms = queries.select("query_id", F.explode(F.array_distinct(tokens(F.col("query_text")))).alias("term"))
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("dl") / F.lit(avgdl if avgdl else 1.0))
    weight = idf * F.col("tf") * F.lit(k1 + 1.0) / (F.col("tf") + norm)
    bm25 = (
        qterms.join(dfreq, "term").join(tf, "term").join(dl, "status_log_id")
        # Summed in a fixed order, so that documents with equal text tie exactly.
        .groupBy("query_id", "status_log_id").agg(F.sort_array(F.collect_list(weight)).alias("_weights"))
        .select("query_id", "status_log_id",
                F.aggregate("_weights", F.lit(0.0), lambda total, w: total + w).alias("bm25"))
        .where(F.col("bm25") > 0)
    )
    keyword = rank_hits(bm25, score="bm25").withColumnRenamed("rank", "_rk").drop("hits").checkpoint()
    # The k-th best of a list scores at least 1 / (rrf_k + k). Two later places than this sum up to less.
    reach = rrf_k + 2 * k
    vector = _vector_places(docs, queries, keyword, reach)
    fused_score = (F.coalesce(F.lit(1.0) / (F.lit(rrf_k) + F.col("_rk")), F.lit(0.0))
                   + F.coalesce(F.lit(1.0) / (F.lit(rrf_k) + F.col("_rv")), F.lit(0.0)))
    both = keyword.join(vector, ["query_id", "status_log_id"], "full").where(
        (F.col("_rk") <= reach) | F.col("_rv").isNotNull()).withColumn("fused", fused_score)
    w = Window.partitionBy("query_id").orderBy(F.col("fused").desc(), F.col("status_log_id").asc())
    return (
        both.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "status_log_id", "bm25", "cosine", "fused")
    )


MOST_LISTS = 512  # the work of k-means outside its tasks grows with the square of their number
FITTED_PER_LIST = 64  # vectors per list that the centroids are learned from


def approx_similar_reasons(queries: DataFrame, corpus: DataFrame, k: int = 10, dim: int = 64,
                           n_lists: int | None = None, n_probe: int | None = None,
                           seed: int = 11) -> DataFrame:
    """Approximate top-``k`` neighbours per query with an inverted-file index.

    Spark ML k-means splits the valid unit vectors into ``n_lists`` lists (about the square
    root of the corpus size, up to ``MOST_LISTS``). Its centroids are learned from about
    ``FITTED_PER_LIST`` vectors per list; every vector is then put into a list. Each query
    scores exactly only the vectors of its ``n_probe`` nearest lists, found against the
    centroids (n_lists x dim values). Returned similarities are exact cosines.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from millpulse.operators.vectors import valid_unit_vectors

    unit = valid_unit_vectors(corpus.select("status_log_id", "embedding"), dim)
    n = unit.count()
    if n == 0:
        return score_pairs(corpus, queries, 0.0).limit(0).withColumn("rank", F.lit(1)).select(
            "query_id", "rank", "status_log_id", "similarity")
    lists = n_lists or min(MOST_LISTS, max(1, int(round(math.sqrt(n)))))
    probes = n_probe or max(1, int(math.ceil(lists * 0.15)))
    feats = unit.select("status_log_id", array_to_vector("unit").alias("features"))
    one_in = max(1, n // (lists * FITTED_PER_LIST))
    fitted = feats.where(F.pmod(F.xxhash64("status_log_id"), F.lit(one_in)) == 0)
    model = KMeans(k=lists, seed=seed, maxIter=30).fit(fitted if one_in > 1 else feats)
    centers = np.vstack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    placed = model.transform(feats).select("status_log_id", F.col("prediction").alias("list"))

    query_ids, matrix = _query_matrix(queries).get(dim, (np.zeros(0, np.int64), np.zeros((0, dim))))
    nearest = np.argsort(-_cosine_block(matrix, centers), axis=1, kind="stable")[:, :probes]
    asking = [np.flatnonzero((nearest == i).any(axis=1)) for i in range(len(centers))]
    shared = corpus.sparkSession.sparkContext.broadcast((query_ids, matrix, asking))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors, asking = shared.value
        for pdf in batches:
            found = [pd.DataFrame({"query_id": ids[:0], "status_log_id": ids[:0], "similarity": np.zeros(0)})]
            for number, rows in pdf.groupby("list"):
                asked = asking[number]
                if len(asked):
                    sims = _cosine_block(np.vstack(rows["embedding"]).astype(np.float64), vectors[asked])
                    row, query = np.nonzero(sims >= 0)
                    found.append(pd.DataFrame({"query_id": ids[asked[query]], "status_log_id": rows["status_log_id"].to_numpy()[row],
                                               "similarity": sims[row, query]}))
            # Each batch keeps its own best, as no others can be among the best of all.
            yield (pd.concat(found).sort_values(["query_id", "similarity", "status_log_id"], ascending=[True, False, True])
                   .groupby("query_id", sort=False).head(k))

    scored = placed.join(corpus.select("status_log_id", "embedding"), "status_log_id").where(F.size("embedding") == dim).mapInPandas(
        score, SCORE_SCHEMA)
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("status_log_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "status_log_id", "similarity")
    )
