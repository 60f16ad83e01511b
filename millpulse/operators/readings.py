"""Sensor readings: latest values, lookups, series, availability and sequence checks.

NaN measures count as NULL everywhere (an unusable value); 0 is a real value
(an idle machine). Per-machine "latest" and "first n" use aggregates or
window-group limits, which Spark evaluates partially before the shuffle;
sequence work (gaps, moving averages, arrival lateness) uses the chunked
windows of ``millpulse.plans.sequence`` so the busiest machine is spread over
many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpulse.functions.columns import (
    MICROS_PER_MINUTE,
    clean_measures,
    nan_to_null,
    param_label,
    unpivot_params,
)
from millpulse.plans.sequence import (
    ROLE,
    carry_max,
    chunk_window,
    id_chunk,
    time_chunk,
    with_halo,
)
from millpulse.schemas import PARAMS

READING_COLS = ["id", "equipment_id", "ts", *PARAMS]
ID_PARTS = 1 << 18  # bounds what every task is told about selected readings to a few MB


def is_idle() -> Column:
    """All five measures are 0; a missing one leaves it open."""
    idle = F.lit(True)
    for p in PARAMS:
        idle = idle & F.coalesce(F.col(p) == 0, F.lit(False))
    return idle


def sensor_history(readings: DataFrame) -> DataFrame:
    """All readings, NaN as NULL, in (machine, time, id) order."""
    return clean_measures(readings.select(*READING_COLS)).orderBy("equipment_id", "ts", "id")


def latest_readings(readings: DataFrame) -> DataFrame:
    """The newest whole reading (highest ts, then id) of every machine, NULLs kept.
    A map-side-combined aggregate: one row per machine leaves each task."""
    row = F.struct(*[F.col(c) for c in ["id", "ts", *PARAMS]])
    latest = readings.groupBy("equipment_id").agg(F.max_by(row, F.struct("ts", "id")).alias("_r"))
    out = latest.select("equipment_id", *[F.col(f"_r.{c}").alias(c) for c in ["id", "ts", *PARAMS]])
    return clean_measures(out)


def preview_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` readings of every machine by (ts, id), numbered from 1.
    Filtering on ``row_number`` lets Spark cut each group to ``n`` rows before the shuffle."""
    w = Window.partitionBy("equipment_id").orderBy("ts", "id")
    return (
        clean_measures(readings.select(*READING_COLS))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("equipment_id", F.col("rank").cast("int").alias("rank"), "id", "ts", *PARAMS)
    )


def readings_at(readings: DataFrame, selections: DataFrame) -> DataFrame:
    """For each selection: the machine's reading at exactly the selected time (lowest id),
    otherwise its latest reading. Machines without readings give no row."""
    row = F.struct(*[F.col(c) for c in ["id", "ts", *PARAMS]])
    sel = selections.select("selection_id", "equipment_id", F.col("ts").alias("_sel_ts"))
    exact = (
        sel.where(F.col("_sel_ts").isNotNull())
        .join(readings.select("equipment_id", F.col("ts").alias("_sel_ts"), row.alias("_r")),
              ["equipment_id", "_sel_ts"])
        .groupBy("selection_id").agg(F.min_by("_r", F.col("_r.id")).alias("_exact"))
    )
    latest = (
        readings.groupBy("equipment_id").agg(F.max_by(row, F.struct("ts", "id")).alias("_latest"))
    )
    joined = (
        sel.join(latest, "equipment_id")
        .join(exact, "selection_id", "left")
        .withColumn("matched", F.col("_exact").isNotNull())
        .withColumn("_r", F.coalesce("_exact", "_latest"))
    )
    out = joined.select(
        "selection_id", "equipment_id", "matched",
        F.col("_r.id").alias("reading_id"), F.col("_r.ts").alias("ts"),
        *[F.col(f"_r.{p}").alias(p) for p in PARAMS],
    )
    return clean_measures(out)


def available_sensors(readings: DataFrame) -> DataFrame:
    """Per machine and parameter: ``available`` (some value non-NULL and some value NULL
    or non-zero), ``has_signal`` (some value non-NULL and non-zero) and ``n_values``."""
    aggs = []
    for p in PARAMS:
        v = nan_to_null(p)
        aggs += [
            F.bool_or(v.isNotNull()).alias(f"{p}__present"),
            F.bool_or(v.isNull() | (v != 0)).alias(f"{p}__not_zero"),
            F.bool_or(v.isNotNull() & (v != 0)).alias(f"{p}__signal"),
            F.count(v).alias(f"{p}__n"),
        ]
    per_machine = readings.groupBy("equipment_id").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(p).alias("param"),
            (F.col(f"{p}__present") & F.col(f"{p}__not_zero")).alias("available"),
            F.coalesce(F.col(f"{p}__signal"), F.lit(False)).alias("has_signal"),
            F.col(f"{p}__n").alias("n_values"),
        )
        for p in PARAMS
    ])
    return per_machine.select("equipment_id", F.inline(rows))


READINGS_IN_WINDOW_SQL = """
SELECT r.id, r.equipment_id, r.ts,
       nanvl(r.temperature, NULL) AS temperature, nanvl(r.vibration, NULL) AS vibration,
       nanvl(r.rpm, NULL) AS rpm, nanvl(r.power_kw, NULL) AS power_kw,
       nanvl(r.pressure, NULL) AS pressure
FROM {sensor_readings} r
LEFT SEMI JOIN {machines} m ON r.equipment_id = m.equipment_id
WHERE r.ts >= :from_ts AND r.ts < :to_ts
ORDER BY r.equipment_id, r.ts, r.id
"""


def readings_in_window(readings: DataFrame, machines: DataFrame,
                       from_ts: dt.datetime, to_ts: dt.datetime) -> DataFrame:
    """Readings of the machines in ``machines`` (column ``equipment_id``) with
    ``from_ts <= ts < to_ts``. Times are bound as query parameters, not spliced into
    the SQL text, and the time filter reaches the Parquet scan."""
    from millpulse.sources.sql import run_sql

    return run_sql(
        readings.sparkSession, READINGS_IN_WINDOW_SQL,
        args={"from_ts": from_ts, "to_ts": to_ts},
        views={"sensor_readings": readings,
               "machines": machines.select("equipment_id").distinct()},
    )


def selected_points(readings: DataFrame, selections: DataFrame) -> DataFrame:
    """Ids of readings picked by a selection: lowest id at an exactly selected time.
    Where selections are too many to broadcast, only readings in their parts are shuffled."""
    picks = (selections.where(F.col("ts").isNotNull())
             .select("equipment_id", "ts").distinct())
    part = F.pmod(F.xxhash64("equipment_id", "ts"), F.lit(ID_PARTS)).alias("_part")
    return (
        readings.select("id", "equipment_id", "ts", part)
        .join(F.broadcast(picks.select(part).distinct()), "_part", "left_semi")
        .join(picks, ["equipment_id", "ts"], "left_semi")
        .groupBy("equipment_id", "ts").agg(F.min("id").alias("id"))
        .select("id")
    )


def sensor_series(readings: DataFrame, selections: DataFrame) -> DataFrame:
    """Five labelled (ts, value) rows per reading, NULL gaps kept, with the
    dashboard-selected point flagged.

    The ids of selected points fall into few of ``ID_PARTS`` parts. Only readings of these parts
    are shuffled to look for selected ones; all others stay where they are."""
    picked = selected_points(readings, selections).withColumn("is_selected", F.lit(True))
    part = F.pmod("id", F.lit(ID_PARTS)).alias("_part")
    parts = F.broadcast(picked.select(part).distinct())
    clean = clean_measures(readings.select(*READING_COLS, part))
    maybe = clean.join(parts, "_part", "left_semi").join(picked, "id", "left")
    others = clean.join(parts, "_part", "left_anti")
    return (
        unpivot_params(maybe.unionByName(others, allowMissingColumns=True), ["id", "equipment_id", "ts", "is_selected"])
        .select("id", "equipment_id", "ts", "param", param_label("param").alias("label"),
                "value", F.coalesce("is_selected", F.lit(False)).alias("is_selected"))
    )


def dedupe_sensor_readings(readings: DataFrame) -> DataFrame:
    """One row per set of readings equal in machine, time and all five measures
    (NULL equal to NULL, NaN as NULL): the lowest id, with the set size as ``copies``.

    Hardly any reading is repeated, so adding up before readings are dealt out would only hold
    all of a task's input in memory. They are dealt out by machine and time, and sorted."""
    clean = clean_measures(readings.select(*READING_COLS)).repartition("equipment_id", "ts")
    same = Window.partitionBy("equipment_id", "ts", *PARAMS).orderBy("id")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        clean.withColumns({"_place": F.row_number().over(same), "copies": F.count("*").over(whole)})
        .where("_place = 1").select(*READING_COLS, "copies")
    )


def check_duplicate_readings(readings: DataFrame) -> DataFrame:
    """(machine, ts) pairs with several readings: count, distinct measure tuples,
    whether they conflict and the ids. Duplicate keys are found with a combined
    count first, so only their rows are gathered."""
    dup_keys = (readings.groupBy("equipment_id", "ts").count()
                .where(F.col("count") > 1).select("equipment_id", "ts"))
    clean = clean_measures(readings.select(*READING_COLS))
    values = F.struct(*PARAMS)
    return (
        clean.join(dup_keys, ["equipment_id", "ts"], "left_semi")
        .groupBy("equipment_id", "ts")
        .agg(F.count("*").alias("n_rows"),
             F.count_distinct(values).alias("n_distinct_values"),
             F.sort_array(F.collect_list("id")).alias("ids"))
        .select("equipment_id", "ts", "n_rows", "n_distinct_values",
                (F.col("n_distinct_values") > 1).alias("conflict"), "ids")
    )


def reading_gaps(readings: DataFrame, gap_minutes: float = 60.0, chunk_unit: str = "hour") -> DataFrame:
    """Silences longer than ``gap_minutes`` between consecutive readings of a machine."""
    keys, order = ["equipment_id"], ["ts", "id"]
    framed = with_halo(readings, keys, order, time_chunk("ts", chunk_unit), [], before=1)
    prev_ts = F.lag("ts").over(chunk_window(keys, order))
    micros = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("ts"))
    return (
        framed.withColumn("gap_start", prev_ts)
        .where((F.col(ROLE) == 0) & F.col("gap_start").isNotNull())
        .withColumn("_micros", micros)
        .where(F.col("_micros") > F.lit(int(gap_minutes * MICROS_PER_MINUTE)))
        .select("equipment_id", "gap_start", F.col("ts").alias("gap_end"),
                (F.col("_micros").cast("double") / F.lit(MICROS_PER_MINUTE)).alias("minutes"))
    )


def late_readings_report(readings: DataFrame, late_minutes: float = 10.0,
                         id_chunk_width: int = 1 << 20) -> DataFrame:
    """Readings that arrived (in id order) more than ``late_minutes`` behind the newest
    time already received from the same machine. A prefix maximum over arrival
    order, scanned per id chunk so one busy machine is split across tasks."""
    keys, order = ["equipment_id"], ["id"]
    scanned = carry_max(readings.select("id", "equipment_id", "ts"), keys, order,
                        id_chunk("id", id_chunk_width), "ts", "max_seen_ts")
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("max_seen_ts"))
    return (
        scanned.where(F.col("max_seen_ts").isNotNull())
        .withColumn("_micros", micros)
        .where(F.col("_micros") > F.lit(int(late_minutes * MICROS_PER_MINUTE)))
        .select("id", "equipment_id", "ts", "max_seen_ts",
                (F.col("_micros").cast("double") / F.lit(MICROS_PER_MINUTE)).alias("lateness_minutes"))
    )


def moving_average_anomalies(readings: DataFrame, param: str = "temperature", window: int = 6,
                             factor: float = 1.5, chunk_unit: str = "hour") -> DataFrame:
    """Readings whose ``param`` exceeds ``factor`` × the mean of the machine's last
    ``window`` readings (itself included; NULLs skipped, zeros counted)."""
    keys, order = ["equipment_id"], ["ts", "id"]
    clean = readings.select("id", "equipment_id", "ts", nan_to_null(param).alias(param))
    framed = with_halo(clean, keys, order, time_chunk("ts", chunk_unit), [param],
                       before=window - 1)
    avg = F.avg(param).over(chunk_window(keys, order).rowsBetween(-(window - 1), 0))
    return (
        framed.withColumn("moving_avg", avg)
        .where((F.col(ROLE) == 0) & F.col(param).isNotNull()
               & (F.col(param) > F.lit(factor) * F.col("moving_avg")))
        .select("id", "equipment_id", "ts", param, "moving_avg",
                F.try_divide(F.col(param), F.col("moving_avg")).alias("ratio"))
    )


def daily_sensor_stats(readings: DataFrame) -> DataFrame:
    """Mean and maximum of each measure per machine and calendar day (NaN as NULL,
    zeros counted), with the number of readings."""
    aggs = []
    for p in PARAMS:
        v = nan_to_null(p)
        aggs += [F.avg(v).alias(f"avg_{p}"), F.max(v).alias(f"max_{p}")]
    return (
        readings.groupBy("equipment_id", F.to_date("ts").alias("day"))
        .agg(F.count("*").alias("n_readings"), *aggs)
    )


def chart_points(readings: DataFrame) -> DataFrame:
    """Every machine's series thinned for drawing: per parameter and clock hour the first,
    last, lowest and highest value, each point once. An hour without any value keeps its first
    reading with the value NULL, so that charts show the gap. Thinning the result again
    changes nothing.

    One aggregate over the wide rows finds the points of all parameters."""
    at = F.struct("ts", "id")
    picks, points = [F.min(at).alias("_any")], []
    for p in PARAMS:
        value = nan_to_null(p)

        def pick(name: str, how, *order: Column) -> Column:
            return how(F.when(value.isNotNull(), F.struct(*order, value.alias("value")))).alias(f"_{name}_{p}")

        # Ties of the lowest and highest value go to the earliest reading.
        picks += [pick("first", F.min, F.col("ts"), F.col("id")), pick("last", F.max, F.col("ts"), F.col("id")),
                  pick("low", F.min, value.alias("_by"), F.col("ts"), F.col("id")),
                  pick("high", F.min, (-value).alias("_by"), F.col("ts"), F.col("id"))]
        kept = F.array_distinct(F.filter(F.array(*[
            F.when(F.col(f"_{name}_{p}").isNotNull(), F.struct(*[F.col(f"_{name}_{p}.{c}").alias(c) for c in ("id", "ts", "value")]))
            for name in ("first", "last", "low", "high")]), lambda x: x.isNotNull()))
        gap = F.array(F.struct(F.col("_any.id").alias("id"), F.col("_any.ts").alias("ts"), F.lit(None).cast("double").alias("value")))
        points.append(F.struct(F.lit(p).alias("param"), F.when(F.size(kept) > 0, kept).otherwise(gap).alias("points")))
    return (
        readings.groupBy("equipment_id", F.date_trunc("hour", "ts").alias("_hour")).agg(*picks)
        .select("equipment_id", F.inline(F.array(*points)))
        .select("equipment_id", "param", F.inline("points"))
        .select("id", "param", "equipment_id", "ts", "value")
    )
