"""Comparisons of locations, shared stops, slow drifts, fault prediction and noisy reasons,
against brute force over the fleet tables and over small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millpulse import jobs
from millpulse.functions.text import place_key, reason_key
from millpulse.operators.drifts import _excess, find_slow_drifts
from millpulse.operators.limits import threshold_breach_episodes
from millpulse.operators.locations import shared_stops
from millpulse.operators.readings import ID_PARTS, chart_points, sensor_series
from millpulse.operators.search import find_noisy_reasons
from millpulse.plans.sequence import CHUNK, time_chunk
from millpulse.schemas import PARAMS
from millpulse.sources.tables import Fleet

START = dt.datetime(2026, 3, 1)
READING = "id long, equipment_id long, ts timestamp_ntz, " + ", ".join(f"{p} double" for p in PARAMS)


def test_location_report(spark, sf001):
    f = Fleet(spark, sf001)
    place = {m.id: place_key(m.location) for m in f.equipment.collect()}
    want = defaultdict(lambda: [0, 0.0, 0.0, 0, 0, None])
    for where in place.values():
        want[where][0] += 1
    for r in jobs.status_intervals(spark, sf001).collect():
        if r.equipment_id in place:
            want[place[r.equipment_id]][1 if r.status == "running" else 2] += r.minutes
    for r in f.status_logs.where("ts < '2026-04-01'").collect():
        if r.equipment_id in place:
            want[place[r.equipment_id]][3] += r.old_status == "running" != r.new_status
            want[place[r.equipment_id]][4] += r.new_status == "fault"
    for r in f.production_counts.where("ts < '2026-04-01' and quantity is not null").collect():
        if r.equipment_id in place:
            figures = want[place[r.equipment_id]]
            figures[5] = (figures[5] or 0) + r.quantity
    rows = jobs.location_report(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        machines, run, down, stops, faults, made = want[r.location]
        assert (r.machines, r.stops, r.faults, r.production) == (machines, stops, faults, made)
        np.testing.assert_allclose([r.running_minutes, r.down_minutes], [run, down], rtol=1e-9)
        assert r.utilisation == (pytest.approx(run / (run + down)) if run + down else None)


def test_shared_stops(spark):
    rng = random.Random(4)
    places = {1: "Plant 1", 2: " plant  1", 3: "ｐｌａｎｔ 1", 4: "Plant 2", 5: "PLANT 2 ", 6: None}
    machines = spark.createDataFrame(list(places.items()), "id long, location string")
    logs = [(i, rng.randint(1, 7), START + dt.timedelta(minutes=10 * rng.randint(0, 900), seconds=rng.choice([0, 0, 1])),
             rng.choice(["running", "running", "fault"]), rng.choice(["stopped", "fault", "running"]), rng.choice(["jam", "power", None]))
            for i in range(900)]
    logs += [(i + 1000, *r[1:]) for i, r in enumerate(logs[:20])]
    table = spark.createDataFrame(logs, "id long, equipment_id long, ts timestamp_ntz, old_status string, new_status string, reason string")
    want = {}
    for where, size in (("plant 1", 3), ("plant 2", 2)):
        stops = sorted((r for r in logs if place_key(places.get(r[1])) == where and r[3] == "running" != r[4]), key=lambda r: r[2])
        groups = [[stops[0]]]
        for r in stops[1:]:
            if r[2] - groups[-1][-1][2] > dt.timedelta(minutes=10):
                groups.append([])
            groups[-1].append(r)
        for g in groups:
            ids = sorted({r[1] for r in g})
            if len(ids) > 1:
                want[where, g[0][2]] = (g[-1][2], len(g), len(ids), len(ids) / size, ids, sorted({r[5] for r in g} - {None}))
    got = {(r[0], r[1]): tuple(r[2:]) for r in shared_stops(table, machines).collect()}
    assert len(want) > 20 and got == want


def _drifts(rows, param):
    """Drifts of one machine's parameter, one value after another."""
    used = [(r[2], r[0], r[3 + PARAMS.index(param)]) for r in rows if any(v != 0 for v in r[3:])]
    used = sorted(x for x in used if x[2] is not None and not math.isnan(x[2]))
    usual = statistics.median(v for _, _, v in used) if used else 0
    spread = 1.4826 * statistics.median(abs(v - usual) for _, _, v in used) if used else 0
    if not spread:
        return
    excess, run = 0.0, []
    for ts, i, value in [*used, (None, None, -math.inf)]:
        excess += max(-3, min(3, (value - usual) / spread)) - 1
        if excess < 1e-6 or ts is None:
            excess = 0.0
            alarms = [x for x in run if x[3] >= 9]
            if alarms:
                end = max(range(len(run)), key=lambda j: (round(run[j][3], 9), -j))
                yield run[0][1], run[0][0], alarms[0][0], run[end][0], end + 1, statistics.fmean(x[2] for x in run[:end + 1]), usual
            run = []
        else:
            run.append((ts, i, value, excess))


def _check_drifts(got, rows):
    want = {}
    for machine in {r[1] for r in rows}:
        for param in ("temperature", "vibration"):
            for d in _drifts([r for r in rows if r[1] == machine], param):
                want[machine, param, d[0]] = d[1:]
    found = {(r.equipment_id, r.param, r.start_id): tuple(r)[3:] for r in got.collect()}
    assert found.keys() == want.keys()
    for key, row in found.items():
        assert row[:4] == want[key][:4]
        np.testing.assert_allclose(row[4:], want[key][4:], rtol=1e-9)
    return len(want)


def test_slow_drifts_across_hours(spark):
    rng = random.Random(5)
    rows = []
    for machine in range(1, 5):
        for i in range(600):
            level = 2.5 * (i % 90 > 70)  # hours of raised values
            heat = rng.choice([0.0, math.nan, None]) if rng.random() < 0.05 else 40 + round(rng.gauss(level, 1), 1)
            shake = 2.0 if machine == 4 else round(rng.gauss(2, 0.3), 2)
            row = [heat, shake, 1.0, 1.0, None] if rng.random() > 0.05 else [0.0] * 5
            rows.append((machine * 1000 + i, machine, START + dt.timedelta(minutes=7 * (i + rng.randint(0, 2))), *row))
    assert _check_drifts(find_slow_drifts(spark.createDataFrame(rows, READING).repartition(5)), rows) > 5


def test_only_hours_around_an_alarm_are_gone_through_again(spark):
    steps = [(1, "temperature", START + dt.timedelta(minutes=15 * i), i, 1.5 if i // 4 in (2, 10, 11) else -1.0) for i in range(80)]
    table = spark.createDataFrame(steps, "equipment_id long, param string, ts timestamp_ntz, id long, step double")
    rows = _excess(table.withColumn(CHUNK, time_chunk("ts")), alarm=9.0).collect()
    # Hour 2 gets to 6 only; hours 10 and 11 get to 12, which is used up in hour 14.
    assert sorted(r.id for r in rows) == list(range(40, 60))
    assert max(r.excess for r in rows) == 12.0


def test_slow_drifts_of_the_fleet(spark, sf001):
    rows = [tuple(r) for r in Fleet(spark, sf001).sensor_readings.select("id", "equipment_id", "ts", *PARAMS).collect()]
    _check_drifts(jobs.find_slow_drifts(spark, sf001), rows)


def test_thinned_chart_stays_as_it_is(spark, sf001):
    once = jobs.chart_points(spark, sf001).where("param = 'temperature'")
    again = once.select("id", "equipment_id", "ts", *[F.col("value").alias(p) for p in PARAMS])
    assert sorted(chart_points(again).where("param = 'temperature'").collect(), key=lambda r: r.id) == sorted(
        once.collect(), key=lambda r: r.id)


def test_fault_prediction_is_the_best_fit(spark, sf001):
    report = {(r.equipment_id, r.day): r for r in jobs.daily_operations_report(spark, sf001).collect()}
    bands = {(r.equipment_id, r.day, r.param): r for r in jobs.daily_band_counts(spark, sf001).collect()}

    def features(machine, day):
        r, out = report[machine, day], []
        for p in PARAMS:
            b = bands.get((machine, day, p))
            n = b.n_normal + b.n_warning + b.n_critical if b else 0
            out.append((b.n_warning + b.n_critical) / n if n else 0.0)
        return [r.utilisation or 0.0, r.stops, r.faults, *out]

    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(31)]
    machines = sorted({m for m, _ in report})
    x = np.array([features(m, d) for m in machines for d in days[:-1]], float)
    y = np.array([report[m, d].faults > 0 for m in machines for d in days[1:]], float)
    mean, spread = x.mean(0), np.where(np.ptp(x, 0) > 0, x.std(0), np.inf)
    x = np.c_[np.ones(len(x)), (x - mean) / spread]
    w, ridge = np.zeros(9), np.diag([0.0] + [0.01] * 8)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    today = np.array([features(m, days[-1]) for m in machines], float)
    want = dict(zip(machines, 1 / (1 + np.exp(-np.c_[np.ones(len(today)), (today - mean) / spread] @ w))))
    rows = jobs.predict_faults(spark, sf001).orderBy("rank").collect()
    assert [(r.id, r["rank"]) for r in rows] == [(r.id, i + 1) for i, r in enumerate(sorted(rows, key=lambda r: (-r.risk, r.id)))]
    np.testing.assert_allclose([r.risk for r in rows], [want[r.id] for r in rows], atol=1e-7)


def _noisy(searches, corpus, k):
    score, entries = {}, defaultdict(int)
    usable = {q: np.array(v) for q, v in searches if v is not None and not np.isnan(v).any() and np.any(v)}
    for reason, v in corpus:
        key = reason_key(reason)
        if not key or v is None or np.isnan(v).any():
            continue
        hits = [q for q in usable if len(usable[q]) == len(v)]
        entries[key] += bool(hits)
        for q in hits:
            lengths = np.linalg.norm(v) * np.linalg.norm(usable[q])
            s = round(float(np.dot(v, usable[q]) / lengths), 12) if lengths else 0.0
            score[q, key] = max(score.get((q, key), -2), s)
    best = defaultdict(int)
    for q in usable:
        for _, key in sorted((-s, r) for (p, r), s in score.items() if p == q)[:k]:
            best[key] += 1
    return {key: (n, best[key], best[key] / len(usable), np.mean([s for (_, r), s in score.items() if r == key]))
            for key, n in entries.items() if n}


def _check_noisy(got, want):
    found = {r.reason: tuple(r)[1:] for r in got.collect()}
    assert found.keys() == want.keys()
    assert {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in want.items()}
    np.testing.assert_allclose([v[2:] for v in found.values()], [want[k][2:] for k in found], atol=1e-9)


def test_noisy_reasons(spark, sf001):
    f = Fleet(spark, sf001)
    searches = [(r.query_id, r.embedding) for r in f.search_queries.collect()]
    corpus = [(r.reason, r.embedding) for r in jobs.search_corpus(spark, sf001).collect()]
    _check_noisy(jobs.find_noisy_reasons(spark, sf001), _noisy(searches, corpus, 5))


def test_noisy_reasons_in_many_blocks(spark):
    rng = np.random.default_rng(6)
    searches = [(i, rng.normal(size=rng.choice([3, 4])).tolist()) for i in range(40)] + [(50, [0.0] * 3), (51, None), (52, [math.nan] * 3)]
    corpus = [(str(rng.choice(["Pump", "pump ", "belt", "ｂｅｌｔ", "fan", "door", "oil", "", "é", "z"])), rng.normal(size=rng.choice([3, 4, 5])).tolist())
              for _ in range(150)] + [(None, [1.0] * 3), ("fan", [0.0] * 3), ("fan", [math.nan] * 3), ("oil", None)]
    got = find_noisy_reasons(spark.createDataFrame(searches, "query_id long, embedding array<double>"),
                             spark.createDataFrame(corpus, "reason string, embedding array<double>"), 2, bucket_rows=30, query_block=15)
    _check_noisy(got, _noisy(searches, corpus, 2))


def test_noisy_reasons_keep_their_whole_text(spark):
    # Made up for the test: one reason is much longer than the others, and one ends with a NUL.
    reasons = ["stop", "stop\0", "long " * 20_000 + "stop"]
    corpus = spark.createDataFrame([(i, r, [1.0, float(i)]) for i, r in enumerate(reasons)], "status_log_id long, reason string, embedding array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<float>")
    rows = find_noisy_reasons(queries, corpus, 1).collect()
    assert sorted((r.reason, r.entries, r.searches) for r in rows) == sorted((r, 1, int(r == "stop")) for r in reasons)


def test_breach_episodes_shuffle_whole_readings(spark):
    """Readings become five rows each only after the shuffle; odd rows count as ever."""
    start = dt.datetime(2026, 1, 1, 10, 30)
    at = [start + dt.timedelta(hours=h) for h in range(6)]
    table = spark.createDataFrame([
        (1, 1, at[0], 60.0), (1, 1, at[0], 60.0), (2, 1, at[1], math.nan), (3, 1, at[2], 95.0), (4, 1, at[3], 10.0),
        (5, 1, at[4], 70.0), (6, None, at[0], 55.0), (7, 1, None, 61.0), (8, 9, at[5], 85.0), (9, 2, at[0], None)],
        "id long, equipment_id long, ts timestamp_ntz, temperature double")
    readings = table.select("*", *[F.lit(None).cast("double").alias(p) for p in ("vibration", "rpm", "power_kw", "pressure")])
    equipment = spark.createDataFrame([(1, "press"), (2, "press")], "id long, equipment_type string")
    limits = spark.createDataFrame([("press", "temperature", 60.0, 90.0, None)],
                                   "equipment_type string, param string, warning double, critical double, gauge_max double")
    got = threshold_breach_episodes(readings, equipment, limits)
    assert {tuple(r) for r in got.drop("param").collect()} == {
        (1, 7, None, at[2], 4, 95.0, True), (1, 5, at[4], at[4], 1, 70.0, False),
        (None, 6, at[0], at[0], 1, 55.0, False), (9, 8, at[5], at[5], 1, 85.0, True)}
    assert threshold_breach_episodes(readings.limit(0), equipment, limits).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("param#" in line and CHUNK in line for line in shuffles)


def test_sensor_series_leaves_most_readings_where_they_are(spark):
    """Only readings that may be selected are shuffled, and none after it became five rows; odd
    rows count as ever."""
    early, late = START, START + dt.timedelta(hours=1)
    readings = spark.createDataFrame(
        [(i, machine, ts, 1.0 * i, math.nan, None, 0.0, 5.0) for i, machine, ts in [
            (1, 1, early), (2, 1, early), (3, 1, late), (3, 1, late), (4, 2, early), (4, 2, late), (5, None, early),
            (6, 1, None), (-7, 3, late), (3 + ID_PARTS, 1, late), (4 + ID_PARTS, 9, late)]], READING)
    selections = spark.createDataFrame(
        [(1, 1, early), (2, 1, early), (3, 1, late), (4, 2, early), (5, None, early), (6, 1, None), (7, 3, late), (8, 8, late)],
        "selection_id long, equipment_id long, ts timestamp_ntz")
    got = sensor_series(readings, selections)
    rows = got.where("param = 'temperature'").collect()
    assert sorted((r.id, r.value, r.is_selected) for r in rows) == [
        (-7, -7.0, True), (1, 1.0, True), (2, 2.0, False), (3, 3.0, True), (3, 3.0, True), (4, 4.0, True), (4, 4.0, True),
        (5, 5.0, False), (6, 6.0, False), (3 + ID_PARTS, 3.0 + ID_PARTS, False), (4 + ID_PARTS, 4.0 + ID_PARTS, False)]
    assert got.count() == 55 and got.where("value is null").count() == 22
    assert sensor_series(readings, selections.limit(0)).where("not is_selected").count() == 55
    assert sensor_series(readings.limit(0), selections).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.index("Exchange") and "LeftAnti, BuildRight" in plan
    # The selected times are looked up only for readings in their parts.
    assert "xxhash64(equipment_id" in plan
