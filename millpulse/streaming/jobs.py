"""Live views run over a fleet folder's tables read as streams.

Each job streams one table (every Parquet file of it), runs the live view to
completion with an ``availableNow`` trigger and returns the view's current
result. Output and checkpoints go to a new run folder in the shared folder
unless a folder is given; running again with the same folder resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millpulse.schemas import SENSOR_READINGS, STATUS_LOGS, WORKBOOK_FILES
from millpulse.session import run_folder
from millpulse.sources.tables import Fleet, table_path
from millpulse.streaming import live


def _source(root: str, name: str) -> str:
    # A glob matching the table's Parquet dataset, so a single file or a folder both stream.
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def _folder(spark: SparkSession, job: str, out: str | None) -> str:
    return out or run_folder(spark, job)


def stream_current_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream_current_status", out)
    src = live.read_stream(spark, _source(root, "status_logs"), STATUS_LOGS)
    live.start_changelog(live.current_status_updates(src), out, f"{out}/_checkpoint").awaitTermination()
    return live.read_changelog(spark, out, ["equipment_id"], live.CURRENT_STATUS_SCHEMA)


def stream_latest_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream_latest_readings", out)
    src = live.read_stream(spark, _source(root, "sensor_readings"), SENSOR_READINGS)
    live.start_changelog(live.latest_reading_updates(src), out, f"{out}/_checkpoint").awaitTermination()
    return live.read_changelog(spark, out, ["equipment_id"], live.LATEST_READING_SCHEMA)


def stream_daily_sensor_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream_daily_sensor_stats", out)
    src = live.read_stream(spark, _source(root, "sensor_readings"), SENSOR_READINGS)
    live.start_changelog(live.daily_stats_updates(src), out, f"{out}/_checkpoint").awaitTermination()
    return live.read_changelog(spark, out, ["equipment_id", "day"], live.DAILY_STATS_SCHEMA)


def stream_threshold_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream_threshold_alerts", out)
    f = Fleet(spark, root)
    src = live.read_stream(spark, _source(root, "sensor_readings"), SENSOR_READINGS)
    alerts = live.threshold_alerts(src, f.equipment, f.sensor_limits)
    live.start_append(alerts, f"{out}/alerts", f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/alerts")


def stream_status_dwell(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream_status_dwell", out)
    src = live.read_stream(spark, _source(root, "status_logs"), STATUS_LOGS)
    live.start_status_dwell(src, out, f"{out}/_checkpoint").awaitTermination()
    return live.read_status_dwell(spark, out)


def stream_moving_average_anomalies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream_moving_average_anomalies", out)
    src = live.read_stream(spark, _source(root, "sensor_readings"), SENSOR_READINGS)
    live.start_append(live.moving_average_anomalies_live(src), f"{out}/anomalies",
                      f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/anomalies")


def stream_fault_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream_fault_alerts", out)
    f = Fleet(spark, root)
    src = live.read_stream(spark, _source(root, "status_logs"), STATUS_LOGS)
    live.start_append(live.fault_alerts_live(src, f.equipment), f"{out}/alerts",
                      f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/alerts")


def stream_equipment_dashboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream_equipment_dashboard", out)
    f = Fleet(spark, root)
    updates = live.dashboard_updates(
        live.read_stream(spark, _source(root, "sensor_readings"), SENSOR_READINGS),
        live.read_stream(spark, _source(root, "status_logs"), STATUS_LOGS), f.equipment, f.sensor_limits)
    live.start_changelog(updates, out, f"{out}/_checkpoint").awaitTermination()
    return live.read_dashboard(spark, out, f.equipment)


def stream_workbook_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from millpulse.streaming.ingest import read_ingest_log, start_workbook_ingest

    out = _folder(spark, "stream_workbook_ingest", out)
    src = live.read_stream(spark, _source(root, "workbook_files"), WORKBOOK_FILES)
    start_workbook_ingest(src, out, f"{out}/_checkpoint").awaitTermination()
    return read_ingest_log(spark, out)
