"""Structured Streaming versions of the live fleet views.

Every job takes a streaming DataFrame and an output folder, writes through a
checkpoint so a restarted query resumes where it stopped, and has a reader
that returns the current result as a batch DataFrame.

Two sink shapes are used:

* append-only results (alerts, anomalies) go to Spark's file sink, whose
  commit log makes each row appear exactly once across restarts;
* keyed results that are revised (latest status, daily statistics, dwell) go
  to a change log: every micro-batch writes its updated rows under
  ``changes/batch=N/attempt=<token>`` and the reader keeps, per key, the row
  of the newest batch. A replayed batch writes a second, identical attempt,
  so no row is lost or counted twice and nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from millpulse.functions.columns import band, clean_measures, nan_to_null, status_colour, unpivot_params
from millpulse.operators.limits import with_limits, worst_band
from millpulse.operators.readings import READING_COLS
from millpulse.schemas import PARAMS
from millpulse.sources.tables import read_if_written


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet folder (or glob) read as a stream of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if any(ch in path for ch in "*?["):
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
    return reader.parquet(path)


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


_LONG, _TIME, _TEXT, _DAY = T.LongType(), T.TimestampNTZType(), T.StringType(), T.DateType()
_BATCH_FIELDS = {"batch": _LONG, "attempt": _TEXT}


# --- change-log sink for revised keyed results ---------------------------------

def _write_changes(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            f"{out}/changes/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")
    return write


def start_changelog(result: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode into a change log under ``out``."""
    writer = (result.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_changes(out)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _read_changes(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """All rows of a change log with their batch and attempt; none before the first batch."""
    full = T.StructType(schema.fields + _schema(**_BATCH_FIELDS).fields)
    return read_if_written(spark, f"{out}/changes", full)


def read_changelog(spark: SparkSession, out: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Current rows of a change log: per key, the row from the newest batch."""
    cols = [f.name for f in schema.fields]
    changes = _read_changes(spark, out, schema)
    value = F.struct(*[F.col(c) for c in cols if c not in keys])
    latest = changes.groupBy(*keys).agg(F.max_by(value, F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols if c not in keys])


def start_append(result: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an append-only stream into Parquet files with exactly-once commits."""
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- live status and readings --------------------------------------------------

CURRENT_STATUS_SCHEMA = T.StructType([
    T.StructField("equipment_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("last_change_ts", T.TimestampNTZType()), T.StructField("last_log_id", T.LongType())])


def current_status_updates(log_stream: DataFrame) -> DataFrame:
    """Per machine, the entry with the highest (ts, id) so far; a late entry never
    replaces a newer one. State is one row per machine."""
    latest = F.max_by(F.struct("new_status", "ts", "id"), F.struct("ts", "id"))
    return log_stream.groupBy("equipment_id").agg(latest.alias("_l")).select(
        "equipment_id", F.col("_l.new_status").alias("status"),
        F.col("_l.ts").alias("last_change_ts"), F.col("_l.id").alias("last_log_id"))


LATEST_READING_SCHEMA = T.StructType([T.StructField("equipment_id", T.LongType()),
                                      T.StructField("id", T.LongType()),
                                      T.StructField("ts", T.TimestampNTZType())]
                                     + [T.StructField(p, T.DoubleType()) for p in PARAMS])


def latest_reading_updates(reading_stream: DataFrame) -> DataFrame:
    """Per machine, the whole reading with the highest (ts, id) so far, NaN as NULL."""
    row = F.struct(*[F.col(c) for c in ["id", "ts", *PARAMS]])
    latest = reading_stream.groupBy("equipment_id").agg(F.max_by(row, F.struct("ts", "id")).alias("_r"))
    return clean_measures(latest.select("equipment_id", *[F.col(f"_r.{c}").alias(c) for c in ["id", "ts", *PARAMS]]))


DAILY_STATS_SCHEMA = T.StructType(
    [T.StructField("equipment_id", T.LongType()), T.StructField("day", T.DateType()),
     T.StructField("n_readings", T.LongType())]
    + [T.StructField(f"{k}_{p}", T.DoubleType()) for p in PARAMS for k in ("avg", "max")])


def daily_stats_updates(reading_stream: DataFrame) -> DataFrame:
    """Per machine and day, mean and maximum of each measure; late readings revise
    their day's row. Without a watermark every machine-day stays in state."""
    aggs = []
    for p in PARAMS:
        v = nan_to_null(p)
        aggs += [F.avg(v).alias(f"avg_{p}"), F.max(v).alias(f"max_{p}")]
    return reading_stream.groupBy("equipment_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_readings"), *aggs)


def threshold_alerts(reading_stream: DataFrame, equipment: DataFrame, limits: DataFrame) -> DataFrame:
    """Warning and critical reading values, stateless: each reading is joined to the
    static machine types and limits and unpivoted as it arrives."""
    types = equipment.select(F.col("id").alias("equipment_id"), "equipment_type")
    typed = clean_measures(reading_stream.select(*READING_COLS)).join(types, "equipment_id", "left")
    long = unpivot_params(typed, ["id", "equipment_id", "ts", "equipment_type"])
    return (
        with_limits(long, limits)
        .withColumn("band", band("value", "warning", "critical"))
        .where(F.col("band").isin("warning", "critical"))
        .select("id", "equipment_id", "ts", "param", "value", "warning", "critical", "band")
    )


# --- the dashboard from two streams --------------------------------------------

_DASHBOARD_SCHEMA = _schema(id=_LONG, logged=T.BooleanType(), status=_TEXT, latest_ts=_TIME,
                            n_gauges=_LONG, n_warning=_LONG, n_critical=_LONG)


def dashboard_updates(reading_stream: DataFrame, log_stream: DataFrame, equipment: DataFrame, limits: DataFrame) -> DataFrame:
    """A machine's dashboard figures whenever a reading or a log entry of it arrives.

    Both streams feed one aggregate, whose state per machine is its newest reading and its
    newest entry, so one checkpoint holds the progress and the state of both. Machine types and
    limits are static. Machines missing from ``equipment`` are left out."""
    reading = F.struct("ts", "id", *PARAMS)
    entry = F.struct("ts", "id", F.col("new_status").alias("status"))
    events = reading_stream.select("equipment_id", reading.alias("reading")).unionByName(
        log_stream.select("equipment_id", entry.alias("entry")), allowMissingColumns=True)
    newest = events.groupBy("equipment_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(f"{c}.ts", f"{c}.id"))).alias(c) for c in ("reading", "entry")])

    # Every machine's limits as a row: sensors x types, a small table.
    pairs = F.broadcast(equipment.select("equipment_type").distinct()).crossJoin(
        equipment.sparkSession.createDataFrame([(p,) for p in PARAMS], "param string"))
    by_type = with_limits(pairs, limits).groupBy("equipment_type").agg(
        *[F.max(F.when(F.col("param") == p, F.struct("warning", "critical"))).alias(f"_{p}") for p in PARAMS])
    machines = equipment.select(F.col("id").alias("equipment_id"), "equipment_type").join(F.broadcast(by_type), "equipment_type")

    def count(*bands: str) -> Column:
        out = F.lit(0)
        for p in PARAMS:
            value = nan_to_null(F.col(f"reading.{p}"))
            shown = value.isNotNull() & (value != 0) & band(value, f"_{p}.warning", f"_{p}.critical").isin(*bands)
            out = out + F.coalesce(shown, F.lit(False)).cast("int")
        return out.cast("long")

    return newest.join(machines, "equipment_id").select(
        F.col("equipment_id").alias("id"), F.col("entry").isNotNull().alias("logged"), F.col("entry.status").alias("status"),
        F.col("reading.ts").alias("latest_ts"), count("normal", "warning", "critical").alias("n_gauges"),
        count("warning").alias("n_warning"), count("critical").alias("n_critical"))


def read_dashboard(spark: SparkSession, out: str, equipment: DataFrame) -> DataFrame:
    """The dashboard so far: a row for every machine, with its stored status until an entry
    arrives."""
    live = read_changelog(spark, out, ["id"], _DASHBOARD_SCHEMA).withColumnRenamed("status", "_logged_status")
    status = F.when(F.col("logged"), F.col("_logged_status")).otherwise(F.col("status"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("n_gauges", "n_warning", "n_critical")}
    return (
        equipment.select("id", "name", "equipment_type", "location", "status").join(live, "id", "left")
        .withColumns({"status": status, **counts})
        .select("id", "name", "equipment_type", "location", "status", status_colour("status").alias("colour"), "latest_ts",
                *counts, worst_band().alias("worst_band"))
    )


# --- dwell over closed intervals -------------------------------------------------

_ENTRY_SCHEMA = _schema(id=_LONG, equipment_id=_LONG, ts=_TIME, status=_TEXT, **_BATCH_FIELDS, day=_DAY)
_DWELL_DAY_SCHEMA = _schema(equipment_id=_LONG, day=_DAY, status=_TEXT, us=_LONG, n=_LONG,
                            first_ts=_TIME, last_ts=_TIME, last_id=_LONG)


def start_status_dwell(log_stream: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Minutes per machine and status over closed intervals, revised as entries arrive.

    The state under ``out`` has two parts: all entries, in a folder per day, and a change
    log with a row per machine, day and status that sums the intervals within the day. A
    micro-batch reads the days its entries fall on and revises the machines it touched
    there, so a late entry splits the interval it falls into. ``read_status_dwell`` adds
    the intervals between days. Every entry belongs to some row of the change log, so a
    batch with entries always leaves rows there, and these commit its entries.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex[:12]
        batch.where("ts is not null").select(
            "id", "equipment_id", "ts", F.col("new_status").alias("status"), F.to_date("ts").alias("day"),
        ).repartition("day").write.partitionBy("day").parquet(f"{out}/entries/batch={batch_id}/attempt={attempt}")

        # A batch that was stopped and replayed has several equal attempts; one counts.
        earlier = _read_changes(spark, out, _DWELL_DAY_SCHEMA).where(F.col("batch") < batch_id)
        counted = earlier.groupBy("batch").agg(F.max("attempt").alias("attempt")).unionByName(
            spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string"))
        entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{out}/entries")
        touched = entries.where((F.col("batch") == batch_id) & (F.col("attempt") == attempt)).select(
            F.col("equipment_id").alias("_machine"), F.col("day").alias("_day")).distinct()
        days = [r[0] for r in touched.select("_day").distinct().collect()]
        order = Window.partitionBy("equipment_id", "day").orderBy("ts", "id")
        (
            entries.where(F.col("day").isin(days)).join(counted, ["batch", "attempt"], "left_semi")
            .join(touched, F.col("equipment_id").eqNullSafe(F.col("_machine")) & (F.col("day") == F.col("_day")), "left_semi")
            .withColumn("_next", F.lead("ts").over(order))
            .groupBy("equipment_id", "day", "status")
            .agg(F.coalesce(F.sum(F.timestamp_diff("MICROSECOND", "ts", "_next")), F.lit(0)).alias("us"),
                 F.count("_next").alias("n"), F.min("ts").alias("first_ts"),
                 F.max(F.struct("ts", "id")).alias("_last"))
            .select("equipment_id", "day", "status", "us", "n", "first_ts",
                    F.col("_last.ts").alias("last_ts"), F.col("_last.id").alias("last_id"))
            .write.parquet(f"{out}/changes/batch={batch_id}/attempt={attempt}")
        )

    writer = (log_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_status_dwell(spark: SparkSession, out: str) -> DataFrame:
    """Minutes and number of closed intervals per machine and status so far. The window
    that closes a day's last interval sees one row per day of a machine."""
    days = read_changelog(spark, out, ["equipment_id", "day", "status"], _DWELL_DAY_SCHEMA)
    ends = days.groupBy("equipment_id", "day").agg(
        F.min("first_ts").alias("first_ts"), F.max(F.struct("last_ts", "last_id", "status")).alias("_last"))
    following = F.lead("first_ts").over(Window.partitionBy("equipment_id").orderBy("day"))
    between = ends.withColumn("_next", following).where("_next is not null").select(
        "equipment_id", "_last.status", F.timestamp_diff("MICROSECOND", "_last.last_ts", "_next").alias("us"),
        F.lit(1).cast("long").alias("n"))
    return (
        days.select("equipment_id", "status", "us", "n").unionByName(between).groupBy("equipment_id", "status")
        .agg((F.sum("us") / F.lit(60_000_000.0)).alias("minutes"), F.sum("n").alias("n_intervals"))
        .where("n_intervals > 0")
    )


# --- per-machine sequential state --------------------------------------------------

ANOMALY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("equipment_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("moving_avg", T.DoubleType()), T.StructField("ratio", T.DoubleType())])
_ANOMALY_STATE = T.StructType([T.StructField("newest_us", T.LongType()),
                               T.StructField("window", T.StringType())])


def moving_average_anomalies_live(reading_stream: DataFrame, window: int = 6, factor: float = 1.5) -> DataFrame:
    """Temperature anomalies over each machine's last ``window`` accepted readings.

    Readings are taken in id (arrival) order; a reading older than the newest
    accepted one of its machine is rejected. State per machine: the newest
    accepted time and the last ``window - 1`` accepted temperatures.
    """
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            newest, saved = state.get
            past = json.loads(saved)
        else:
            newest, past = None, []
        rows = pd.concat(list(batches)).sort_values("id")
        out = []
        for rid, ts, temp in zip(rows["id"], rows["ts"], rows["temperature"]):
            us = int(pd.Timestamp(ts).value // 1000)
            if newest is not None and us < newest:
                continue
            newest = us
            t = None if temp is None or pd.isna(temp) else float(temp)
            frame = [x for x in past + [t] if x is not None]
            avg = sum(frame) / len(frame) if frame else None
            if t is not None and avg is not None and t > factor * avg:
                out.append((rid, key[0], ts, t, avg, t / avg if avg else None))
            past = (past + [t])[-(window - 1):]
        state.update((newest, json.dumps(past)))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in ANOMALY_SCHEMA.fields])

    src = reading_stream.select("id", "equipment_id", "ts", nan_to_null("temperature").alias("temperature"))
    return src.groupBy("equipment_id").applyInPandasWithState(
        step, ANOMALY_SCHEMA, _ANOMALY_STATE, "append", GroupStateTimeout.NoTimeout)


FAULT_ALERT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("equipment_id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()), T.StructField("is_late", T.BooleanType())])
_FAULT_STATE = T.StructType([T.StructField("max_us", T.LongType())])


def fault_alerts_live(log_stream: DataFrame, equipment: DataFrame) -> DataFrame:
    """One alert per entry into 'fault', with the machine name and whether an entry
    of the same machine with a smaller id has a later time. State per machine: the
    latest time seen."""
    names = equipment.select(F.col("id").alias("equipment_id"), "name")
    src = log_stream.select("id", "equipment_id", "ts", "new_status", "reason").join(names, "equipment_id", "left")

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else None
        rows = pd.concat(list(batches)).sort_values("id")
        out = []
        for rid, ts, new, reason, name in zip(rows["id"], rows["ts"], rows["new_status"],
                                              rows["reason"], rows["name"]):
            us = int(pd.Timestamp(ts).value // 1000)
            if new == "fault":
                out.append((rid, key[0], None if pd.isna(name) else name, ts,
                            None if reason is None or pd.isna(reason) else reason,
                            seen is not None and seen > us))
            seen = us if seen is None else max(seen, us)
        state.update((seen,))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in FAULT_ALERT_SCHEMA.fields])

    return src.groupBy("equipment_id").applyInPandasWithState(
        step, FAULT_ALERT_SCHEMA, _FAULT_STATE, "append", GroupStateTimeout.NoTimeout)
