"""Loading workbooks as they land, each file once, surviving restarts.

Each micro-batch of arrived files is processed in (received_at, file_name)
order with the batch loaders of ``millpulse.sources.workbooks``; machine
offsets and row ids continue from the files already loaded. The batch writes
its rows under ``tables/<table>/batch=N/attempt=<token>`` and then its
registry rows (one per arrived file) under ``registry/...``: the registry is
the commit marker. Readers use only attempts that reached the registry, and a
replayed batch skips files the registry already holds, so no file loads twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millpulse.sources.workbooks import QUARANTINE, WorkbookLoad, check_workbook_layout

ORDER = ("received_at", "file_name")
TABLES = ("equipment", "status_logs", "sensor_readings")


def _registry(spark: SparkSession, out: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out}/registry")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_ingest_log(spark: SparkSession, out: str) -> DataFrame:
    """One row per arrived file: accepted, duplicate_of and what it loaded."""
    reg = _registry(spark, out)
    cols = "file_name string, accepted boolean, duplicate_of string, machines long, logs long, " \
           "readings long, quarantined long"
    if reg is None:
        return spark.createDataFrame([], cols)
    return reg.dropDuplicates(["file_name"]).select(
        "file_name", "accepted", "duplicate_of", "machines", "logs", "readings", "quarantined")


def read_ingested_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Rows of one fleet table, or of ``quarantined_rows``, so far (committed attempts only)."""
    reg = _registry(spark, out)
    rows = spark.read.parquet(f"{out}/tables/{name}")
    if reg is None:
        return rows.limit(0)
    return rows.join(reg.select("batch", "attempt").distinct(), ["batch", "attempt"], "left_semi") \
        .drop("batch", "attempt")


def _process(out: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        token = uuid.uuid4().hex[:12]
        reg = _registry(spark, out)
        files = batch.select("file_name", "received_at", "content").withColumn("hash", F.sha2("content", 256))
        if reg is not None:
            files = files.join(reg.select("file_name"), "file_name", "left_anti")
        files = files.checkpoint()
        if files.isEmpty():
            return
        order_key = F.struct(*ORDER)
        seen = files.select("hash", "file_name", "received_at")
        if reg is not None:
            seen = seen.unionByName(reg.select("hash", "file_name", "received_at"))
        first = seen.groupBy("hash").agg(F.min_by("file_name", order_key).alias("_orig"))
        files = files.join(first, "hash").withColumn(
            "duplicate_of", F.when(F.col("_orig") != F.col("file_name"), F.col("_orig"))).drop("_orig")

        bases = {"machines": 0, "logs": 0, "readings": 0}
        if reg is not None:
            sums = reg.dropDuplicates(["file_name"]).agg(
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in bases]).first()
            bases = {c: int(sums[c]) for c in bases}
        originals = files.where(F.col("duplicate_of").isNull())
        load = WorkbookLoad(originals, bases["machines"], bases["logs"], bases["readings"], order=ORDER)
        written = {"equipment": load.equipment(), "status_logs": load.status_logs(),
                   "sensor_readings": load.sensor_readings()}
        counts = None
        for name, df in written.items():
            path = f"{out}/tables/{name}/batch={batch_id}/attempt={token}"
            df.write.mode("errorifexists").parquet(path)
            per_file = spark.read.parquet(path).groupBy(F.col("source_file").alias("file_name")).agg(
                F.count("*").alias({"equipment": "machines", "status_logs": "logs",
                                    "sensor_readings": "readings"}[name]))
            counts = per_file if counts is None else counts.join(per_file, "file_name", "full")
        path = f"{out}/tables/{QUARANTINE}/batch={batch_id}/attempt={token}"
        load.quarantine().write.mode("errorifexists").parquet(path)
        quarantined = spark.read.parquet(path).groupBy("file_name").agg(F.count("*").alias("quarantined"))
        problems = check_workbook_layout(files).select("file_name").distinct().withColumn("_bad", F.lit(True))
        registry = (
            files.join(problems, "file_name", "left").join(counts, "file_name", "left")
            .join(quarantined, "file_name", "left")
            .select("file_name", "received_at", "hash",
                    F.col("_bad").isNull().alias("accepted"), "duplicate_of",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("machines", "logs", "readings", "quarantined")])
        )
        registry.write.mode("errorifexists").parquet(f"{out}/registry/batch={batch_id}/attempt={token}")

    return process


def start_workbook_ingest(file_stream: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Watch a stream of uploads (file_name, received_at, content) and append each new
    file's rows to the fleet tables under ``out``."""
    from millpulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(file_stream.sparkSession)
    writer = file_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_process(out))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
