"""Helpers for sequences and medians, and jobs without reference SQL, against brute force."""

from __future__ import annotations

import datetime as dt
import random
import re
import statistics
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from millpulse import jobs
from millpulse.functions.text import reason_key
from millpulse.operators.events import _medians_before
from millpulse.operators.search import nearest_in_blocks
from millpulse.plans.medians import exact_medians
from millpulse.plans.sequence import flagged_runs, in_force, overlaps, time_chunk
from millpulse.schemas import PARAMS
from millpulse.sources.tables import Fleet

START = dt.datetime(2026, 3, 1)


def test_exact_medians_of_many_values_and_ties(spark):
    rng = random.Random(1)
    groups = {"many": [rng.gauss(0, 1) for _ in range(30_000)], "ties": [float(rng.randint(0, 3)) for _ in range(9_999)],
              "one": [5.0], "two": [1.0, 4.0], "equal": [2.5] * 1000, "far": [-1e300, -5.0, 0.0, 1e-300, 7.0, float("inf")]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    got = exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m").collect()
    assert {r.k: r.m for r in got} == {k: statistics.median(v) for k, v in groups.items()}


def test_runs_and_states_across_chunks(spark):
    rng = random.Random(3)
    rows, changes = [], []
    for key in range(4):
        for i in range(300):
            ts = START + dt.timedelta(minutes=rng.choice([1, 7, 200]) * rng.randint(0, 90))
            rows.append((key, ts, 1000 * key + i, rng.choice([True, True, True, False, None])))
        changes += [(key, START + dt.timedelta(minutes=rng.randint(1, 9000)), i, f"s{i}") for i in range(60 * (key > 0))]
        changes += [(key, c[1], c[2] + 100, c[3] + "b") for c in changes[-5:]]
    table = spark.createDataFrame(rows, "k int, ts timestamp_ntz, id long, flag boolean").repartition(5)
    want = []
    for key in range(4):
        run = []
        for r in [*sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])), (key, None, None, False)]:
            if r[3]:
                run.append(r)
            elif run:
                want.append((key, run[0][2], run[-1][2], len(run), max(x[2] for x in run)))
                run = []
    got = flagged_runs(table, ["k"], ["ts", "id"], time_chunk("ts"), F.col("flag"), {"top": F.col("id")})
    assert sorted((r.k, r["first"].id, r["last"].id, r.n_rows, r.top) for r in got.collect()) == sorted(want)

    states = spark.createDataFrame(changes, "k int, ts timestamp_ntz, seq long, state string").repartition(3)
    found = {r.id: r.state for r in in_force(table, states, ["k"], "ts", ["seq"], ["state"]).collect()}
    for key, ts, rid, _ in rows:
        past = [c for c in changes if c[0] == key and c[1] <= ts]
        assert found[rid] == (max(past, key=lambda c: (c[1], c[2]))[3] if past else None)


def test_nearest_in_blocks(spark):
    rng = np.random.default_rng(2)
    kinds = rng.normal(size=(12, 8)).round(1)
    rows = [(i, [float(x) for x in kinds[rng.integers(12)]]) for i in range(200)] + [(300, [0.0] * 8), (301, [1.0, 2.0]), (302, None)]
    table = spark.createDataFrame(rows, "id long, embedding array<double>")
    got = {}
    for r in nearest_in_blocks(table.where("id % 7 = 0 or id > 299"), table, 4, block_rows=30).collect():
        got[r.query_id, r["rank"]] = r.id
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:200]}
    for q in range(0, 200, 7):
        order = sorted(unit, key=lambda i: (-round(float(unit[q] @ unit[i]), 9), i))[:4]
        assert [got[q, n] for n in range(1, 5)] == order
    assert got[301, 1] == 301 and not any(q in (300, 302) for q, _ in got)


def test_downtime_by_reason(spark, sf001):
    rows = jobs.downtime_by_reason(spark, sf001).orderBy("rank").collect()
    want = defaultdict(lambda: [0, set(), 0.0])
    logs = {r.id: r.reason for r in Fleet(spark, sf001).status_logs.collect()}
    for r in jobs.status_intervals(spark, sf001).collect():
        if r.status != "running":
            entry = want[reason_key(logs[r.log_id]) or None]
            entry[0], entry[2] = entry[0] + 1, entry[2] + r.minutes
            entry[1].add(r.equipment_id)
    total = sum(w[2] for w in want.values())
    order = sorted(want, key=lambda k: (-round(want[k][2], 6), k is None, k or ""))
    assert [r.reason for r in rows] == order and [r["rank"] for r in rows] == list(range(1, len(order) + 1))
    so_far = 0.0
    for r in rows:
        n, machines, minutes = want[r.reason]
        so_far += minutes
        assert (r.intervals, r.machines) == (n, len(machines))
        np.testing.assert_allclose([r.minutes, r.share, r.cumulative_share], [minutes, minutes / total, so_far / total], rtol=1e-9)


def test_logged_machine_names(spark, sf001):
    rows = jobs.verify_log_machines(spark, sf001).collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in jobs.load_status_logs(spark, sf001).select("id").collect())
    machines = jobs.load_equipment(spark, sf001).collect()
    name = {m.id: m.name for m in machines}
    for r in rows:
        same = r.logged_name is not None and reason_key(r.logged_name) == reason_key(name[r.equipment_id])
        others = [m.id for m in machines if m.source_file == r.source_file and m.name is not None
                  and reason_key(m.name) == reason_key(r.logged_name)]
        assert (r.machine_name, r.matches) == (name[r.equipment_id], same)
        assert r.suggested_id == (others[0] if not same and len(others) == 1 else None)


def test_overlaps_are_found_without_pairing_all_ranges(spark):
    rng = random.Random(12)

    def ranges():
        at, out = START, []
        for _ in range(400):
            begin = at + dt.timedelta(minutes=rng.choice([0, 0, 1, 90]))
            at = begin + dt.timedelta(minutes=rng.choice([0, 1, 5, 70, 200]))
            out.append((begin, at))
        return out

    left, right = {k: ranges() for k in (1, 2, 3)}, {k: ranges() for k in (2, 3, 4)}
    want = [(k, max(a, c), min(b, d), i) for k in (2, 3) for i, (a, b) in enumerate(left[k]) for c, d in right[k] if max(a, c) < min(b, d)]
    schema = "k long, start_ts timestamp_ntz, end_ts timestamp_ntz"
    got = overlaps(spark.createDataFrame([(k, a, b, i) for k in left for i, (a, b) in enumerate(left[k])], schema + ", i long"),
                   spark.createDataFrame([(k, a, b) for k in right for a, b in right[k]], schema), ["k"])
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_faults_of_one_hour_share_the_readings_before_them(spark):
    rng = random.Random(6)
    rows = [(k, START + dt.timedelta(seconds=rng.randint(0, 20_000)), *[rng.choice([None, rng.gauss(5, 1)]) for _ in PARAMS])
            for k in (1, 2) for _ in range(300)]
    faults = [(10 * k + i, k, START + dt.timedelta(seconds=1700 * i)) for k in (1, 2, 3) for i in range(10)]
    readings = spark.createDataFrame(rows, "equipment_id long, ts timestamp_ntz, " + ", ".join(f"{p} double" for p in PARAMS))
    got = _medians_before(spark.createDataFrame(faults, "log_id long, equipment_id long, start_ts timestamp_ntz"), readings, 60)
    found = {r.log_id: r for r in got.collect()}
    for log, machine, at in faults:
        for i, p in enumerate(PARAMS, 2):
            seen = [r[i] for r in rows if r[0] == machine and at - dt.timedelta(hours=1) <= r[1] < at and r[i] is not None]
            if log in found:
                assert (found[log][f"n_{p}"], found[log][f"m_{p}"]) == (len(seen), statistics.median(seen) if seen else None)
            assert log in found or not seen


def test_repeated_readings_are_not_added_up_before_they_are_dealt_out(spark, sf001, capsys):
    jobs.dedupe_sensor_readings(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning(equipment_id" in plan and "Aggregate" not in plan


def test_unlogged_stops_sort_the_readings_once(spark, sf001, capsys):
    jobs.unlogged_stops(spark, sf001).explain()
    assert len(re.findall(r"Sort \[equipment_id#\w+ ASC NULLS FIRST, _chunk#\w+ ASC NULLS FIRST, ts", capsys.readouterr().out)) == 1
