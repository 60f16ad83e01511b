"""Ready-to-run fleet jobs: each reads the tables of one fleet folder and returns
its result as a DataFrame.

``root`` is a folder holding one Parquet dataset per table (see
``millpulse.sources.tables``). Parameters that the jobs fix here (as-of time,
windows, thresholds) are the defaults of the operators they call; use the
operators directly for other values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millpulse.operators import (
    catalog, drifts, events, limits, locations, prediction, production, quality, readings, reports, search, status, vectors)
from millpulse.sources import workbooks
from millpulse.sources.tables import Fleet

# The reporting month of the fleet data and the instant its intervals end at.
REPORT_FIRST_DAY = dt.date(2026, 3, 1)
REPORT_LAST_DAY = dt.date(2026, 3, 31)
AS_OF = dt.datetime(2026, 4, 1)
# The dashboard's parameterised time range.
WINDOW_FROM = dt.datetime(2026, 3, 10)
WINDOW_TO = dt.datetime(2026, 3, 17)


def _fleet(spark: SparkSession, root: str) -> Fleet:
    return Fleet(spark, root)


# --- machine status ---------------------------------------------------------

def current_status(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return status.current_status(f.equipment, f.status_logs)


def check_status_consistency(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return status.check_status_consistency(f.equipment, f.status_logs)


def status_intervals(spark: SparkSession, root: str) -> DataFrame:
    return status.status_intervals(_fleet(spark, root).status_logs, AS_OF)


def status_dwell(spark: SparkSession, root: str) -> DataFrame:
    return status.status_dwell(_fleet(spark, root).status_logs, AS_OF)


def status_dwell_by_day_and_type(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return status.status_dwell_by_day_and_type(f.status_logs, f.equipment, AS_OF)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return status.status_distribution(f.equipment, f.status_logs)


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return status.fleet_kpis(f.equipment, f.status_logs)


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return status.status_transition_counts(f.status_logs, f.equipment)


def fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    return status.fault_episodes(_fleet(spark, root).status_logs, AS_OF)


def repair_metrics(spark: SparkSession, root: str) -> DataFrame:
    return status.repair_metrics(_fleet(spark, root).status_logs, AS_OF)


def downtime_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return status.downtime_by_reason(_fleet(spark, root).status_logs, AS_OF)


def top_reasons(spark: SparkSession, root: str) -> DataFrame:
    return status.top_reasons(_fleet(spark, root).status_logs)


def check_status_chain(spark: SparkSession, root: str) -> DataFrame:
    return status.check_status_chain(_fleet(spark, root).status_logs)


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return status.status_history(_fleet(spark, root).status_logs)


def named_status_history(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return status.named_status_history(f.status_logs, f.equipment)


# --- readings and status together ----------------------------------------------

def fault_precursors(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return events.fault_precursors(f.status_logs, f.sensor_readings, 60, AS_OF)


def unlogged_stops(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return events.unlogged_stops(f.sensor_readings, f.status_logs, AS_OF)


def daily_energy_report(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return events.daily_energy_report(f.sensor_readings, f.status_logs, f.production_counts, AS_OF)


def learn_fault_limits(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return events.learn_fault_limits(f.sensor_readings, f.status_logs, f.equipment, f.sensor_limits, 60, AS_OF)


def predict_faults(spark: SparkSession, root: str) -> DataFrame:
    """The risk of a fault on the day after the reporting month."""
    f = _fleet(spark, root)
    return prediction.predict_faults(f.equipment, f.status_logs, f.sensor_readings, f.sensor_limits,
                                     REPORT_FIRST_DAY, REPORT_LAST_DAY, AS_OF)


# --- locations ----------------------------------------------------------------

def location_report(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return locations.location_report(f.equipment, f.status_logs, f.production_counts, AS_OF)


def shared_stops(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return locations.shared_stops(f.status_logs, f.equipment, 10)


# --- catalog ----------------------------------------------------------------

def list_equipment(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_equipment(_fleet(spark, root).equipment)


def find_equipment(spark: SparkSession, root: str) -> DataFrame:
    return catalog.find_equipment(_fleet(spark, root).equipment)


# --- readings ---------------------------------------------------------------

def sensor_history(spark: SparkSession, root: str) -> DataFrame:
    return readings.sensor_history(_fleet(spark, root).sensor_readings)


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings.latest_readings(_fleet(spark, root).sensor_readings)


def preview_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings.preview_readings(_fleet(spark, root).sensor_readings, 5)


def readings_at(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return readings.readings_at(f.sensor_readings, f.reading_selections)


def available_sensors(spark: SparkSession, root: str) -> DataFrame:
    return readings.available_sensors(_fleet(spark, root).sensor_readings)


def readings_in_window(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return readings.readings_in_window(f.sensor_readings, f.reading_selections,
                                       WINDOW_FROM, WINDOW_TO)


def sensor_series(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return readings.sensor_series(f.sensor_readings, f.reading_selections)


def dedupe_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings.dedupe_sensor_readings(_fleet(spark, root).sensor_readings)


def check_duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings.check_duplicate_readings(_fleet(spark, root).sensor_readings)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    return readings.reading_gaps(_fleet(spark, root).sensor_readings, 60.0)


def late_readings_report(spark: SparkSession, root: str) -> DataFrame:
    return readings.late_readings_report(_fleet(spark, root).sensor_readings, 10.0)


def moving_average_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return readings.moving_average_anomalies(_fleet(spark, root).sensor_readings,
                                             "temperature", 6, 1.5)


def find_slow_drifts(spark: SparkSession, root: str) -> DataFrame:
    return drifts.find_slow_drifts(_fleet(spark, root).sensor_readings)


def chart_points(spark: SparkSession, root: str) -> DataFrame:
    return readings.chart_points(_fleet(spark, root).sensor_readings)


def daily_sensor_stats(spark: SparkSession, root: str) -> DataFrame:
    return readings.daily_sensor_stats(_fleet(spark, root).sensor_readings)


def daily_production(spark: SparkSession, root: str) -> DataFrame:
    return production.daily_production(_fleet(spark, root).production_counts)


def update_equipment_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Derive each machine's status from its log and publish the equipment table in
    place of the old one in a versioned store (a new run folder in the shared
    folder unless ``store`` is given). Returns the published table."""
    from millpulse.session import run_folder
    from millpulse.sources.store import TableStore

    f = _fleet(spark, root)
    target = TableStore(spark, store or run_folder(spark, "update_equipment_status"))
    target.publish({"equipment": status.update_equipment_status(f.equipment, f.status_logs)},
                   sort_by={"equipment": ("id",)})
    return target.read("equipment")


# --- limits and dashboard ---------------------------------------------------

def attach_thresholds(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return limits.attach_thresholds(f.sensor_readings, f.equipment, f.sensor_limits)


def classify_readings(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return limits.classify_readings(f.sensor_readings, f.equipment, f.sensor_limits)


def gauge_values(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return limits.gauge_values(f.sensor_readings, f.equipment, f.sensor_limits)


def selection_gauges(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return limits.selection_gauges(f.sensor_readings, f.reading_selections)


def equipment_dashboard(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return limits.equipment_dashboard(f.equipment, f.status_logs, f.sensor_readings, f.sensor_limits)


def threshold_breach_episodes(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return limits.threshold_breach_episodes(f.sensor_readings, f.equipment, f.sensor_limits)


def daily_band_counts(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return limits.daily_band_counts(f.sensor_readings, f.equipment, f.sensor_limits)


# --- data quality -----------------------------------------------------------

def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    eq, logs = f.equipment, f.status_logs
    return quality.check_foreign_keys({
        "sensor_readings": (f.sensor_readings, "equipment_id", eq, "id"),
        "status_logs": (logs, "equipment_id", eq, "id"),
        "production_counts": (f.production_counts, "equipment_id", eq, "id"),
        "reading_selections": (f.reading_selections, "equipment_id", eq, "id"),
        "status_log_embeddings": (f.status_log_embeddings, "status_log_id", logs, "id"),
    })


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return quality.check_constraints({
        "equipment": (f.equipment, "id",
                      ["id", "name", "equipment_type", "location", "installed_date", "status"]),
        "sensor_readings": (f.sensor_readings, "id", ["id", "equipment_id", "ts"]),
        "status_logs": (f.status_logs, "id", ["id", "equipment_id", "ts", "old_status", "new_status"]),
        "status_log_embeddings": (f.status_log_embeddings, "status_log_id",
                                  ["status_log_id", "embedding"]),
    })


def check_id_sequence(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return quality.check_id_sequence({
        "equipment": (f.equipment, "id"),
        "sensor_readings": (f.sensor_readings, "id"),
        "status_logs": (f.status_logs, "id"),
        "production_counts": (f.production_counts, "id"),
    })


def check_sensor_presence(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return quality.check_sensor_presence(f.sensor_readings, f.equipment)


def check_embeddings(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return quality.check_embeddings(f.status_log_embeddings, f.status_logs, 64)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_table(_fleet(spark, root).sensor_readings)


def approx_profile_table(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_table(_fleet(spark, root).sensor_readings, approx=True)


def approx_sensor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return quality.approx_sensor_quantiles(f.sensor_readings, f.equipment)


# --- reports ----------------------------------------------------------------

def daily_operations_report(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return reports.daily_operations_report(f.equipment, f.status_logs, f.sensor_readings,
                                           f.production_counts, REPORT_FIRST_DAY, REPORT_LAST_DAY, AS_OF)


def write_daily_report(spark: SparkSession, root: str, path: str | None = None,
                       on_exists: str = "overwrite") -> DataFrame:
    """Write the month's report as Markdown per day (to a new run folder in the
    shared folder unless ``path`` is given); returns what was written."""
    from millpulse.session import run_folder

    report = daily_operations_report(spark, root)
    return reports.write_daily_report(report, path or run_folder(spark, "daily_report"), on_exists)


# --- search -----------------------------------------------------------------

def _corpus(f: Fleet) -> DataFrame:
    return search.search_corpus(f.status_log_embeddings, f.status_logs, f.equipment)


def search_corpus(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(_fleet(spark, root))


def semantic_search(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.semantic_search(f.search_queries, _corpus(f), 0.3)


def top_k_similar(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.top_k_similar(f.search_queries, _corpus(f), 5, 0.0)


def evaluate_retrieval(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.evaluate_retrieval(f.retrieval_cases, f.search_queries, _corpus(f), 0.55)


def tune_search_threshold(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.tune_search_threshold(f.retrieval_cases, f.search_queries, _corpus(f))


def similar_past_faults(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.similar_past_faults(f.status_logs, f.status_log_embeddings, AS_OF)


def find_noisy_reasons(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.find_noisy_reasons(f.search_queries, _corpus(f), 5)


def enrich_reason_text(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.enrich_reason_text(f.status_logs, f.equipment)


def hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.hybrid_search(f.search_queries, _corpus(f), 10)


def approx_similar_reasons(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return search.approx_similar_reasons(f.search_queries, _corpus(f), 10)


# --- vectors ----------------------------------------------------------------

def encode_embedding_blobs(spark: SparkSession, root: str) -> DataFrame:
    return vectors.encode_embedding_blobs(_fleet(spark, root).status_log_embeddings)


def decode_embedding_blobs(spark: SparkSession, root: str) -> DataFrame:
    blobs = vectors.encode_embedding_blobs(_fleet(spark, root).status_log_embeddings)
    return vectors.decode_embedding_blobs(blobs)


def near_duplicate_reasons(spark: SparkSession, root: str) -> DataFrame:
    return vectors.near_duplicate_reasons(_fleet(spark, root).status_log_embeddings, 0.95)


def reason_clusters(spark: SparkSession, root: str) -> DataFrame:
    return vectors.reason_clusters(_fleet(spark, root).status_log_embeddings, 16)


def embed_status_reasons(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Encode every reason with the built-in lexical encoder and publish the vector
    table (in a new run folder of the shared folder unless ``store`` is given).
    Without any reason to encode, an existing table stays as it is."""
    from millpulse.session import run_folder
    from millpulse.sources.store import TableStore

    target = TableStore(spark, store or run_folder(spark, "embed_status_reasons"))
    fresh = vectors.embed_reasons(_fleet(spark, root).status_logs)
    if fresh.isEmpty():
        return fresh
    target.publish({"status_log_embeddings": fresh})
    return target.read("status_log_embeddings")


def sync_reason_vectors(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keep, encode or remove reason vectors so that they match the log, and publish the new
    vector table.

    Tables that ``store`` holds (from ``refresh_fleet_tables``, say) come from there, others
    from ``root``. A reload marks the stored vectors stale; then all are encoded again, and
    publishing clears the mark. Without ``store``, a new run folder of the shared folder is used."""
    from millpulse.session import ensure_checkpoint_dir, run_folder
    from millpulse.sources.store import TableStore

    ensure_checkpoint_dir(spark)
    f, target, name = _fleet(spark, root), TableStore(spark, store or run_folder(spark, "sync_reason_vectors")), "status_log_embeddings"
    tables, stale = target.snapshot(), name in target.stale_tables()
    changes = vectors.sync_reason_vectors(tables.get("status_logs", f.status_logs), tables.get(name, f.status_log_embeddings),
                                          stale).checkpoint()
    target.publish({name: changes.where("action != 'removed'").select("status_log_id", "embedding")})
    return changes


def embed_search_queries(spark: SparkSession, root: str) -> DataFrame:
    return vectors.embed_queries(_fleet(spark, root).search_queries)


# --- workbook loading -------------------------------------------------------

def read_workbook_rows(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.read_workbook_rows(_fleet(spark, root).workbook_files)


def check_workbook_layout(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.check_workbook_layout(_fleet(spark, root).workbook_files)


def load_equipment(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.WorkbookLoad(_fleet(spark, root).workbook_files).equipment()


def load_status_logs(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.WorkbookLoad(_fleet(spark, root).workbook_files).status_logs()


def load_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.WorkbookLoad(_fleet(spark, root).workbook_files).sensor_readings()


def quarantined_workbook_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row that the loaders refused, with its cause, for plants to correct."""
    return workbooks.WorkbookLoad(_fleet(spark, root).workbook_files).quarantine().drop("table_name")


def verify_counts(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.verify_counts(workbooks.WorkbookLoad(_fleet(spark, root).workbook_files))


def verify_log_machines(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.verify_log_machines(workbooks.WorkbookLoad(_fleet(spark, root).workbook_files))


def refresh_fleet_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the three fleet tables from every upload into a versioned store (a new
    run folder in the shared folder unless ``store`` is given)."""
    from millpulse.session import run_folder
    from millpulse.sources.store import TableStore

    target = TableStore(spark, store or run_folder(spark, "fleet_tables"))
    return workbooks.refresh_fleet_tables(_fleet(spark, root).workbook_files, target)

