"""The daily operations report and its Markdown export."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpulse.functions.columns import MICROS_PER_MINUTE
from millpulse.operators.production import daily_production
from millpulse.operators.readings import daily_sensor_stats
from millpulse.operators.status import split_at_midnight, status_intervals

REPORT_COLUMNS = ["equipment_id", "day", "running_minutes", "down_minutes", "fault_minutes",
                  "utilisation", "stops", "faults", "production", "avg_temperature",
                  "max_temperature", "avg_vibration", "max_vibration"]


def _minutes(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("double") / F.lit(MICROS_PER_MINUTE)


def daily_operations_report(equipment: DataFrame, logs: DataFrame, readings: DataFrame,
                            production: DataFrame | None, first_day: dt.date, last_day: dt.date,
                            as_of: dt.datetime) -> DataFrame:
    """Per machine and day from ``first_day`` to ``last_day``: running, down and fault
    minutes, utilisation, stops, faults, production and temperature and vibration
    statistics.

    Intervals are built over the whole log (so the status carried into a day at
    midnight counts) and spread over the days they touch with
    ``explode(sequence(...))``, then clipped to ``[day, next day)``. Every machine
    gets every day, through the same ``sequence`` rather than a cross join.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    grid = equipment.select(F.col("id").alias("equipment_id"),
                            F.explode(F.sequence(lo, hi)).alias("day"))

    clipped = split_at_midnight(status_intervals(logs, as_of), first_day, last_day)
    time_in = clipped.groupBy("equipment_id", "day").agg(
        F.sum(F.when(F.col("status") == "running", F.col("day_micros"))).alias("_run"),
        F.sum(F.when(F.col("status") != "running", F.col("day_micros"))).alias("_down"),
        F.sum(F.when(F.col("status") == "fault", F.col("day_micros"))).alias("_fault"),
    )

    events = (
        logs.where((F.to_date("ts") >= lo) & (F.to_date("ts") <= hi))
        .groupBy("equipment_id", F.to_date("ts").alias("day"))
        .agg(F.count_if((F.col("old_status") == "running") & (F.col("new_status") != "running")).alias("stops"),
             F.count_if(F.col("new_status") == "fault").alias("faults"))
    )
    sensors = daily_sensor_stats(readings.where((F.to_date("ts") >= lo) & (F.to_date("ts") <= hi))).select(
        "equipment_id", "day", "avg_temperature", "max_temperature", "avg_vibration", "max_vibration")

    out = grid.join(time_in, ["equipment_id", "day"], "left").join(events, ["equipment_id", "day"], "left")
    if production is not None:
        made = daily_production(production.where((F.to_date("ts") >= lo) & (F.to_date("ts") <= hi)))
        out = out.join(made.select("equipment_id", "day", F.col("quantity").alias("production")),
                       ["equipment_id", "day"], "left")
    else:
        out = out.withColumn("production", F.lit(None).cast("long"))
    out = out.join(sensors, ["equipment_id", "day"], "left")

    running, down = _minutes(F.col("_run")), _minutes(F.col("_down"))
    return out.select(
        "equipment_id", "day",
        running.alias("running_minutes"), down.alias("down_minutes"),
        _minutes(F.col("_fault")).alias("fault_minutes"),
        F.when(running + down > 0, running / (running + down)).alias("utilisation"),
        F.coalesce("stops", F.lit(0)).cast("long").alias("stops"),
        F.coalesce("faults", F.lit(0)).cast("long").alias("faults"),
        "production", "avg_temperature", "max_temperature", "avg_vibration", "max_vibration",
    )


def _fmt(c: str, spec: str = "%.1f") -> F.Column:
    return F.coalesce(F.format_string(spec, F.col(c)), F.lit("-"))


def report_lines(report: DataFrame) -> DataFrame:
    """Markdown lines of the report: per day a title and table header (ordinal 0-1)
    and one table row per machine (ordinal 2, ordered by machine)."""
    header = (
        report.select("day").distinct()
        .select("day", F.explode(F.array(
            F.struct(F.lit(0).alias("_part"), F.format_string("# Daily operations report %s\n", F.col("day").cast("string")).alias("value")),
            F.struct(F.lit(1).alias("_part"), F.lit(
                "| machine | running min | down min | fault min | utilisation | stops | faults "
                "| production | avg temp | max temp | avg vib | max vib |\n"
                "|---|---|---|---|---|---|---|---|---|---|---|---|").alias("value")),
        )).alias("_l"))
        .select("day", F.col("_l._part").alias("_part"), F.lit(None).cast("long").alias("equipment_id"),
                F.col("_l.value").alias("value"))
    )
    row = F.concat_ws(" | ",
                      F.col("equipment_id").cast("string"), _fmt("running_minutes"), _fmt("down_minutes"),
                      _fmt("fault_minutes"), _fmt("utilisation", "%.3f"),
                      F.col("stops").cast("string"), F.col("faults").cast("string"),
                      F.coalesce(F.col("production").cast("string"), F.lit("-")),
                      _fmt("avg_temperature"), _fmt("max_temperature"),
                      _fmt("avg_vibration", "%.2f"), _fmt("max_vibration", "%.2f"))
    body = report.select("day", F.lit(2).alias("_part"), "equipment_id",
                         F.concat(F.lit("| "), row, F.lit(" |")).alias("value"))
    return header.unionByName(body)


def _existing_days(spark, path: str) -> set[str]:
    """Days that already have a report under ``path`` (file listing only)."""
    from pyspark.errors import AnalysisException

    try:
        files = spark.read.format("binaryFile").load(path).select("path")
    except AnalysisException:
        return set()
    days = files.select(F.regexp_extract("path", r"day=(\d{4}-\d{2}-\d{2})", 1).alias("d")).distinct()
    return {r.d for r in days.collect() if r.d}


def write_daily_report(report: DataFrame, path: str, on_exists: str = "overwrite") -> DataFrame:
    """Write one Markdown document per day under ``path/day=YYYY-MM-DD/``.

    A day's lines are range-partitioned by (day, part, machine), so a day with many
    machines is written by several tasks as ordered part files; reading a day's
    parts in name order gives the document. When a day already has a report:
    ``overwrite`` replaces just those days (dynamic partition overwrite),
    ``beside`` writes the whole report to a new sibling folder, and ``refuse``
    raises before writing anything. Returns (day, location, lines, action).
    """
    if on_exists not in ("overwrite", "beside", "refuse"):
        raise ValueError(f"on_exists must be overwrite, beside or refuse, not {on_exists!r}")
    spark = report.sparkSession
    lines = report_lines(report)
    clash = _existing_days(spark, path) & {
        r.d for r in report.select(F.col("day").cast("string").alias("d")).distinct().collect()}
    target, action = path, "written"
    if clash:
        if on_exists == "refuse":
            raise FileExistsError(f"reports already exist for {sorted(clash)} under {path}")
        if on_exists == "beside":
            target, action = f"{path.rstrip('/')}-{uuid.uuid4().hex[:12]}", "beside"
        else:
            action = "overwritten"
    ordered = (
        lines.withColumn("day", F.col("day").cast("string"))
        .repartition("day")  # one file per day
        .sortWithinPartitions("day", "_part", "equipment_id")
        .select("day", "value")
    )
    conf_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, "dynamic")
    try:
        ordered.write.mode("overwrite" if action == "overwritten" else "append").partitionBy("day").text(target)
    finally:
        if previous is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous)
    written = spark.read.text(target).where(F.col("day").cast("string").isin(
        [r.d for r in report.select(F.col("day").cast("string").alias("d")).distinct().collect()]))
    return (written.groupBy(F.col("day").cast("date").alias("day")).agg(F.count("*").alias("lines"))
            .select("day", F.format_string("%s/day=%s", F.lit(target), F.col("day").cast("string")).alias("location"),
                    "lines", F.lit(action).alias("action")))
