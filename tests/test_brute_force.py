"""Queries without reference SQL, checked against brute-force versions, exact round
trips or their laws on the sf0.01 fleet."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millpulse import jobs
from millpulse.functions.text import tokenize
from millpulse.plans.sequence import ROLE, carry_max, chunk_window, id_chunk, time_chunk, with_halo
from millpulse.sources.tables import Fleet


def test_halo_lag_matches_whole_key_window(spark):
    # Made-up sequences: key 1 is hot and spans many chunks, ties on ts are broken by id.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else int(rng.integers(2, 6))
        minute = int(rng.integers(0, 60 * 24 * 3))
        rows.append((i + 1, key, pd.Timestamp("2026-03-01") + pd.Timedelta(minutes=minute), float(i % 7)))
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["id", "k", "ts", "v"]))
    df = df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    keys, order = ["k"], ["ts", "id"]
    framed = with_halo(df, keys, order, time_chunk("ts", "hour"), ["v"], before=5, after=1)
    w = chunk_window(keys, order)
    got = (framed.withColumns({"p": F.lag("v", 5).over(w), "n": F.lead("ts").over(w),
                               "a": F.avg("v").over(w.rowsBetween(-5, 0))})
           .where(F.col(ROLE) == 0).select("id", "p", "n", "a").toPandas().sort_values("id"))
    ww = Window.partitionBy("k").orderBy("ts", "id")
    want = (df.withColumns({"p": F.lag("v", 5).over(ww), "n": F.lead("ts").over(ww),
                            "a": F.avg("v").over(ww.rowsBetween(-5, 0))})
            .select("id", "p", "n", "a").toPandas().sort_values("id"))
    pd.testing.assert_frame_equal(got.reset_index(drop=True), want.reset_index(drop=True))

    scanned = carry_max(df, keys, ["id"], id_chunk("id", 64), "ts", "m").select("id", "m").toPandas()
    naive = df.withColumn("m", F.max("ts").over(
        Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1))).select("id", "m").toPandas()
    merged = scanned.merge(naive, on="id")
    assert ((merged.m_x == merged.m_y) | (merged.m_x.isna() & merged.m_y.isna())).all()


def test_top_reasons_brute_force(spark, sf001):
    logs = pd.read_parquet(f"{sf001}/status_logs.parquet")
    logs = logs[logs.reason.notna()].copy()
    logs["key"] = logs.reason.map(lambda t: unicodedata.normalize("NFKC", t).strip().lower())
    logs = logs[logs.key != ""]
    g = logs.groupby(["new_status", "key"]).agg(n=("id", "size"), machines=("equipment_id", "nunique")).reset_index()
    want = []
    for status, part in g.groupby("new_status"):
        part = sorted(part.itertuples(index=False), key=lambda r: (-r.n, r.key))[:10]
        want += [(status, i + 1, r.key, r.n, r.machines) for i, r in enumerate(part)]
    got = [tuple(r) for r in jobs.top_reasons(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_profile_and_approx_profile(spark, sf001):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf001}/sensor_readings.parquet")
    exact = {r.column_name: r for r in jobs.profile_table(spark, sf001).collect()}
    approx = {r.column_name: r for r in jobs.approx_profile_table(spark, sf001).collect()}
    assert list(exact) == table.column_names
    for c in table.column_names:
        col = table.column(c)
        is_float = col.type in ("double", "float") or str(col.type) in ("double", "float")
        n_nan = int(pc.sum(pc.is_nan(col)).as_py() or 0) if is_float else 0
        assert exact[c].n_rows == len(col)
        assert exact[c].n_null == col.null_count
        assert exact[c].n_nan == n_nan
        values = [v for v in col.to_pylist() if v is not None]
        distinct = len({v for v in values if not (isinstance(v, float) and math.isnan(v))}) + (1 if n_nan else 0)
        assert exact[c].n_distinct == distinct
        assert abs(approx[c].approx_distinct - distinct) <= 0.05 * distinct
        assert approx[c].min_value == exact[c].min_value and approx[c].max_value == exact[c].max_value


def test_approx_quantiles_rank_rule(spark, sf001):
    got = jobs.approx_sensor_quantiles(spark, sf001).toPandas()
    readings = pd.read_parquet(f"{sf001}/sensor_readings.parquet")
    types = pd.read_parquet(f"{sf001}/equipment.parquet")[["id", "equipment_type"]]
    long = readings.melt(id_vars=["equipment_id", "ts"], value_vars=["temperature", "vibration", "rpm",
                                                                     "power_kw", "pressure"],
                         var_name="param").dropna(subset=["value"])
    long = long.merge(types, left_on="equipment_id", right_on="id", how="left")
    long["day"] = long.ts.dt.date
    groups = {k: np.sort(v.value.to_numpy()) for k, v in long.groupby(["equipment_type", "day", "param"], dropna=False)}
    assert len(groups) == len(got)
    for r in got.itertuples(index=False):
        key = (r.equipment_type if isinstance(r.equipment_type, str) else np.nan, r.day, r.param)
        vals = groups.get(key)
        if vals is None:
            vals = next(v for k, v in groups.items() if k[1:] == key[1:] and not isinstance(k[0], str))
        assert r.n == len(vals)
        for q, got_v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            lo, hi = np.searchsorted(vals, got_v, "left") + 1, np.searchsorted(vals, got_v, "right")
            assert got_v in vals
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * len(vals) or lo <= target <= hi


def _cos(a, b):
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 0.0 if na == 0 or nb == 0 else float(a @ b / (na * nb))


def test_hybrid_search_brute_force(spark, sf001):
    f = Fleet(spark, sf001)
    corpus = jobs.search_corpus(spark, sf001).where("reason IS NOT NULL").toPandas()
    queries = f.search_queries.toPandas()
    docs = {r.status_log_id: Counter(tokenize(r.reason)) for r in corpus.itertuples()}
    n = len(docs)
    avgdl = sum(sum(c.values()) for c in docs.values()) / n
    df = Counter(t for c in docs.values() for t in c)
    vecs = {r.status_log_id: np.asarray(r.embedding, dtype=float) for r in corpus.itertuples()}
    want = []
    for q in queries.itertuples():
        qv = np.asarray(q.embedding, dtype=float)
        terms = set(tokenize(q.query_text))
        bm = {}
        for d, c in docs.items():
            dl = sum(c.values())
            s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * dl / avgdl))
                    for t in terms if t in c)
            if s > 0:
                bm[d] = s
        cos = {d: _cos(qv, v) for d, v in vecs.items()
               if len(v) == len(qv) and not np.isnan(v).any() and not np.isnan(qv).any()}
        rk = {d: i + 1 for i, d in enumerate(sorted(bm, key=lambda d: (-bm[d], d)))}
        rv = {d: i + 1 for i, d in enumerate(sorted(cos, key=lambda d: (-cos[d], d)))}
        fused = {d: (1 / (60 + rk[d]) if d in rk else 0) + (1 / (60 + rv[d]) if d in rv else 0) for d in set(rk) | set(rv)}
        best = sorted(fused, key=lambda d: (-fused[d], d))[:10]
        want += [(q.query_id, i + 1, d) for i, d in enumerate(best)]
    got = [(r.query_id, r.rank, r.status_log_id) for r in jobs.hybrid_search(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def _valid_units(spark, sf001):
    emb = pd.read_parquet(f"{sf001}/status_log_embeddings.parquet")
    out = {}
    for r in emb.itertuples():
        v = np.asarray(r.embedding, dtype=float)
        if len(v) == 64 and not np.isnan(v).any() and np.any(v != 0):
            out[r.status_log_id] = v / np.linalg.norm(v)
    return out


def test_near_duplicates_brute_force(spark, sf001):
    units = _valid_units(spark, sf001)
    ids = sorted(units)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    m = np.vstack([units[i] for i in ids])
    sims = m @ m.T
    for a in range(len(ids)):
        for b in np.nonzero(sims[a, a + 1:] >= 0.95)[0]:
            ra, rb = find(ids[a]), find(ids[a + 1 + b])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    fam = {i: find(i) for i in ids}
    sizes = Counter(fam.values())
    want = sorted((i, fam[i], sizes[fam[i]]) for i in ids)
    got = sorted(tuple(r) for r in jobs.near_duplicate_reasons(spark, sf001).collect())
    assert got == want


def test_reason_clusters_laws(spark, sf001):
    units = _valid_units(spark, sf001)
    got = jobs.reason_clusters(spark, sf001).toPandas()
    assert sorted(got.status_log_id) == sorted(units)
    assert got.cluster.between(0, 15).all()
    members = defaultdict(list)
    for r in got.itertuples():
        members[r.cluster].append(units[r.status_log_id])
    centroids = {c: np.mean(v, axis=0) for c, v in members.items()}
    for r in got.itertuples():
        x = units[r.status_log_id]
        d = {c: np.linalg.norm(x - m) for c, m in centroids.items()}
        assert math.isclose(r.distance, d[r.cluster], abs_tol=1e-6)
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_approx_similar_reasons_recall(spark, sf001):
    from millpulse.operators import search

    f = Fleet(spark, sf001)
    corpus = search.search_corpus(f.status_log_embeddings, f.status_logs, f.equipment)
    truth = search.top_k_similar(f.search_queries, corpus, 10, 0.0).toPandas()
    approx = jobs.approx_similar_reasons(spark, sf001).toPandas()
    recalls = []
    for q, part in truth.groupby("query_id"):
        found = set(approx[approx.query_id == q].status_log_id)
        recalls.append(len(found & set(part.status_log_id)) / len(part))
    assert np.mean(recalls) >= 0.9
    assert approx.groupby("query_id").size().max() <= 10


@pytest.mark.parametrize("name", ["enrich_reason_text", "embed_search_queries", "embed_status_reasons"])
def test_text_jobs_cover_every_row(spark, sf001, name):
    f = Fleet(spark, sf001)
    df = getattr(jobs, name)(spark, sf001)
    if name == "embed_search_queries":
        assert df.count() == f.search_queries.count()
        assert df.where(F.size("embedding") != 64).count() == 0
    elif name == "embed_status_reasons":
        assert df.count() == f.status_logs.where("reason IS NOT NULL").count()
    else:
        assert df.count() > 0
