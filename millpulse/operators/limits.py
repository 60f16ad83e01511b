"""Warning and critical limits: attaching them to readings, banding values, gauges
and the dashboard built on them.

The limits table has at most one row per (machine type, parameter), so it is
broadcast. Readings are joined to their machine type once per reading, before
the unpivot into one row per parameter, so the wide fact table is shuffled (or
broadcast-joined, when the machine table is small enough) only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpulse.functions.columns import band, clean_measures, status_colour, unpivot_params
from millpulse.operators.readings import READING_COLS, available_sensors, latest_readings, readings_at
from millpulse.operators.status import update_equipment_status
from millpulse.plans.sequence import flagged_runs, time_chunk
from millpulse.schemas import DEFAULT_CRITICAL, DEFAULT_WARNING, GAUGE_FACTOR

# Warning limit, critical limit and gauge end where one set serves all machines.
FLEET_LIMITS = {
    "temperature": (80.0, 120.0, 300.0),
    "vibration": (3.0, 5.0, 10.0),
    "rpm": (1500.0, 2000.0, 3000.0),
    "power_kw": (30.0, 40.0, 50.0),
}


def _limits(limits: DataFrame) -> DataFrame:
    # One row per (type, parameter): a bounded table, safe to broadcast.
    return F.broadcast(limits.select(
        F.col("equipment_type").alias("_lt"), F.col("param").alias("_lp"),
        F.col("warning").alias("_w"), F.col("critical").alias("_c"), F.col("gauge_max").alias("_g")))


def with_limits(long: DataFrame, limits: DataFrame, default_warning: float = DEFAULT_WARNING,
                default_critical: float = DEFAULT_CRITICAL) -> DataFrame:
    """Add warning, critical, gauge_max and limits_source to rows carrying
    ``equipment_type`` and ``param``."""
    lim = _limits(limits)
    joined = long.join(lim, (F.col("equipment_type") == F.col("_lt")) & (F.col("param") == F.col("_lp")),
                       "left")
    configured = F.col("_lt").isNotNull()
    critical = F.when(configured, F.col("_c")).otherwise(F.lit(default_critical))
    return (
        joined.withColumns({
            "warning": F.when(configured, F.col("_w")).otherwise(F.lit(default_warning)),
            "critical": critical,
            "gauge_max": F.coalesce(F.when(configured, F.col("_g")), critical * F.lit(GAUGE_FACTOR)),
            "limits_source": F.when(configured, F.lit("configured")).otherwise(F.lit("default")),
        })
        .drop("_lt", "_lp", "_w", "_c", "_g")
    )


def typed_readings(readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """Readings (NaN as NULL) with their machine's type, NULL for unknown machines."""
    types = equipment.select(F.col("id").alias("equipment_id"), "equipment_type")
    return clean_measures(readings.select(*READING_COLS)).join(types, "equipment_id", "left")


def attach_thresholds(readings: DataFrame, equipment: DataFrame, limits: DataFrame,
                      partition_by: Sequence[Column | str] = ()) -> DataFrame:
    """One row per reading and parameter with the limits that apply to it.

    For windows over the result, ``partition_by`` shuffles whole readings by columns that all of
    a window's rows share, before each becomes one row per parameter."""
    typed = typed_readings(readings, equipment)
    if partition_by:
        # Spark would size the tasks by the readings, not by the rows that each becomes. So there
        # is a fixed number of partitions, twice the usual one to leave room for those rows.
        usual = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        typed = typed.repartition(2 * usual, *partition_by)
    long = unpivot_params(typed, ["id", "equipment_id", "ts", "equipment_type"], keep_partitioning=bool(partition_by))
    return with_limits(long, limits).select(
        "id", "equipment_id", "ts", "param", "value", "equipment_type",
        "warning", "critical", "gauge_max", "limits_source")


def classify_readings(readings: DataFrame, equipment: DataFrame, limits: DataFrame,
                      partition_by: Sequence[Column | str] = ()) -> DataFrame:
    """Every reading value in its normal, warning or critical band (NULL for NULL).
    ``partition_by`` is that of ``attach_thresholds``."""
    return attach_thresholds(readings, equipment, limits, partition_by).select(
        "id", "equipment_id", "ts", "param", "value", "warning", "critical",
        band("value", "warning", "critical").alias("band"))


def gauge_values(readings: DataFrame, equipment: DataFrame, limits: DataFrame) -> DataFrame:
    """Gauges of each machine's latest reading: available sensors with a value that is
    neither NULL nor 0, with limits and band."""
    latest = latest_readings(readings)
    avail = available_sensors(readings).where("available").select("equipment_id", "param")
    long = unpivot_params(latest, ["equipment_id", "id", "ts"])
    shown = (
        long.where(F.col("value").isNotNull() & (F.col("value") != 0))
        .join(avail, ["equipment_id", "param"], "left_semi")
        .join(equipment.select(F.col("id").alias("equipment_id"), "equipment_type"),
              "equipment_id", "left")
    )
    return with_limits(shown, limits).select(
        "equipment_id", "param", F.col("id").alias("reading_id"),
        F.translate(F.substring(F.col("ts").cast("string"), 1, 16), " ", "T").alias("minute"),
        "value", "warning", "critical", "gauge_max",
        band("value", "warning", "critical").alias("band"))


def selection_gauges(readings: DataFrame, selections: DataFrame,
                     limits: Mapping[str, tuple[float, float, float]] = FLEET_LIMITS) -> DataFrame:
    """Gauges for every picked machine and time, with one set of limits (warning,
    critical, gauge_max per parameter) for the whole fleet. Missing values show as 0
    with ``no_data`` set; machines without readings have all gauges as well."""
    picked = readings_at(readings, selections).select("selection_id", "reading_id", *limits)
    gauges = F.array(*[
        F.struct(F.lit(p).alias("param"), F.col(p).alias("_value"), F.lit(w).alias("warning"),
                 F.lit(c).alias("critical"), F.lit(g).alias("gauge_max"))
        for p, (w, c, g) in limits.items()])
    return (
        selections.select("selection_id", "equipment_id").join(picked, "selection_id", "left")
        .select("selection_id", "equipment_id", "reading_id", F.inline(gauges))
        .select("selection_id", "param", "equipment_id", "reading_id",
                F.coalesce("_value", F.lit(0.0)).alias("value"), F.col("_value").isNull().alias("no_data"),
                "warning", "critical", "gauge_max", band("_value", "warning", "critical").alias("band"))
    )


def worst_band() -> Column:
    """The worst band that any of a machine's gauges is in, from their counts; NULL without gauges."""
    return (F.when(F.col("n_critical") > 0, "critical").when(F.col("n_warning") > 0, "warning")
            .when(F.col("n_gauges") > 0, "normal"))


def equipment_dashboard(equipment: DataFrame, logs: DataFrame, readings: DataFrame,
                        limits: DataFrame) -> DataFrame:
    """Per machine: details, derived status and colour, latest reading time and the
    number of gauges in each band."""
    derived = update_equipment_status(equipment, logs)
    latest_ts = latest_readings(readings).select("equipment_id", F.col("ts").alias("latest_ts"))
    gauges = gauge_values(readings, equipment, limits).groupBy("equipment_id").agg(
        F.count("*").alias("n_gauges"),
        F.count_if(F.col("band") == "warning").alias("n_warning"),
        F.count_if(F.col("band") == "critical").alias("n_critical"))
    out = (
        derived.join(latest_ts, derived["id"] == latest_ts["equipment_id"], "left").drop("equipment_id")
        .join(gauges, derived["id"] == gauges["equipment_id"], "left").drop("equipment_id")
    )
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_gauges", "n_warning", "n_critical")}
    return out.withColumns(n).select(
        "id", "name", "equipment_type", "location", "status",
        status_colour("status").alias("colour"), "latest_ts", *n, worst_band().alias("worst_band"))


def threshold_breach_episodes(readings: DataFrame, equipment: DataFrame, limits: DataFrame,
                              chunk_unit: str = "hour") -> DataFrame:
    """Maximal runs of warning-or-critical values per machine and parameter (NULL
    values skipped), with first id, time span, length, peak and whether they went
    critical."""
    chunk = time_chunk("ts", chunk_unit)
    banded = classify_readings(readings, equipment, limits, ["equipment_id", chunk]).where("value is not null")
    runs = flagged_runs(banded, ["equipment_id", "param"], ["ts", "id"], chunk,
                        F.col("band").isin("warning", "critical"),
                        {"peak_value": F.col("value"), "reached_critical": F.col("band") == "critical"})
    return runs.select("equipment_id", "param", F.col("first.id").alias("start_id"), F.col("first.ts").alias("start_ts"),
                       F.col("last.ts").alias("end_ts"), F.col("n_rows").alias("n_readings"), "peak_value", "reached_critical")


def daily_band_counts(readings: DataFrame, equipment: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings per machine, day and parameter in each band, and with no value."""
    banded = classify_readings(readings, equipment, limits)
    return banded.groupBy("equipment_id", F.to_date("ts").alias("day"), "param").agg(
        F.count_if(F.col("band") == "normal").alias("n_normal"),
        F.count_if(F.col("band") == "warning").alias("n_warning"),
        F.count_if(F.col("band") == "critical").alias("n_critical"),
        F.count_if(F.col("value").isNull()).alias("n_null"))
