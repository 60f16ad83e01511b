"""Table schemas, parameter names and the fixed lookup values the fleet uses."""

from __future__ import annotations

from pyspark.sql import types as T

# The five sensor measures of a reading, in table order.
PARAMS: tuple[str, ...] = ("temperature", "vibration", "rpm", "power_kw", "pressure")

# Display labels of the sensor parameters, with their units (shown on the dashboard).
PARAM_LABELS: dict[str, str] = {
    "temperature": "温度 (℃)",
    "vibration": "振動 (mm/s)",
    "rpm": "回転数 (RPM)",
    "power_kw": "電力 (kW)",
    "pressure": "圧力 (MPa)",
}

# Status colours used by the dashboard; any other status shows gray.
STATUS_COLOURS: dict[str, str] = {
    "running": "green",
    "stopped": "gray",
    "maintenance": "orange",
    "fault": "red",
}
DEFAULT_COLOUR = "gray"

# Japanese status names written by plant workbooks and their English codes.
STATUS_CODES: dict[str, str] = {
    "稼働中": "running",
    "停止中": "stopped",
    "メンテナンス中": "maintenance",
    "異常": "fault",
}

# Japanese machine type names written by plant workbooks and their English codes.
TYPE_CODES: dict[str, str] = {
    "CNC旋盤": "cnc_lathe",
    "プレス機": "press",
    "射出成形機": "injection_molder",
    "溶接ロボット": "welding_robot",
}

# Limits used when no configured row exists for a machine type and parameter.
DEFAULT_WARNING = 50.0
DEFAULT_CRITICAL = 80.0
GAUGE_FACTOR = 1.5

EQUIPMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("equipment_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("installed_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

SENSOR_READINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("equipment_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
    + [T.StructField(p, T.DoubleType()) for p in PARAMS]
)

STATUS_LOGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("equipment_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("reason", T.StringType()),
])

STATUS_LOG_EMBEDDINGS = T.StructType([
    T.StructField("status_log_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

PRODUCTION_COUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("equipment_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
])

READING_SELECTIONS = T.StructType([
    T.StructField("selection_id", T.LongType()),
    T.StructField("equipment_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

SENSOR_LIMITS = T.StructType([
    T.StructField("equipment_type", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("warning", T.DoubleType()),
    T.StructField("critical", T.DoubleType()),
    T.StructField("gauge_max", T.DoubleType()),
])

SEARCH_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

RETRIEVAL_CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("expected_reason", T.StringType()),
    T.StructField("max_rank", T.IntegerType()),
])

TABLES: dict[str, T.StructType] = {
    "equipment": EQUIPMENT,
    "sensor_readings": SENSOR_READINGS,
    "status_logs": STATUS_LOGS,
    "status_log_embeddings": STATUS_LOG_EMBEDDINGS,
    "production_counts": PRODUCTION_COUNTS,
    "reading_selections": READING_SELECTIONS,
    "workbook_files": WORKBOOK_FILES,
    "sensor_limits": SENSOR_LIMITS,
    "search_queries": SEARCH_QUERIES,
    "retrieval_cases": RETRIEVAL_CASES,
}
