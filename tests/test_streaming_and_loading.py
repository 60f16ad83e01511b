"""Live views equal their batch twins under shuffled arrival and a restart; workbook
loading on small made-up workbooks; versioned publishing and report writing."""

from __future__ import annotations

import io
import tempfile
import zipfile

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millpulse import jobs
from millpulse.operators import readings as R
from millpulse.operators import status as S
from millpulse.operators.limits import classify_readings
from millpulse.schemas import SENSOR_READINGS, STATUS_LOGS
from millpulse.sources.store import TableStore
from millpulse.sources.tables import Fleet
from millpulse.streaming import live


def _split_files(df, folder: str, parts: int, seed: int) -> None:
    """Write ``df`` as ``parts`` files of hash-scattered rows, one after another."""
    group = F.abs(F.xxhash64("id", F.lit(seed))) % parts
    for i in range(parts):
        df.where(group == i).coalesce(1).write.mode("append").parquet(folder)


def _id_ordered_files(df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` files in id order, one after another."""
    bounds = np.quantile(np.array([r.id for r in df.select("id").collect()]), np.linspace(0, 1, parts + 1))
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        part = df.where((F.col("id") >= lo) & ((F.col("id") < hi) if i < parts - 1 else F.lit(True)))
        part.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_current_status_and_latest_readings_with_restart(spark, sf001):
    f = Fleet(spark, sf001)
    src = tempfile.mkdtemp(prefix="stream-src-") + "/logs"
    out = tempfile.mkdtemp(prefix="stream-out-")
    logs = f.status_logs
    _split_files(logs, src, 6, seed=1)
    stream = live.read_stream(spark, src, STATUS_LOGS, max_files=2)
    q = live.start_changelog(live.current_status_updates(stream), out, f"{out}/_cp",
                             trigger={"availableNow": True})
    q.awaitTermination()
    # A second run over the same checkpoint is a restart: nothing is read twice.
    live.start_changelog(live.current_status_updates(live.read_stream(spark, src, STATUS_LOGS, 2)),
                         out, f"{out}/_cp").awaitTermination()
    got = live.read_changelog(spark, out, ["equipment_id"], live.CURRENT_STATUS_SCHEMA)
    want = S.latest_log_entries(logs)
    assert _same(got, want.select(*got.columns))

    rsrc = tempfile.mkdtemp(prefix="stream-src-") + "/readings"
    rout = tempfile.mkdtemp(prefix="stream-out-")
    _split_files(f.sensor_readings, rsrc, 5, seed=2)
    live.start_changelog(live.latest_reading_updates(live.read_stream(spark, rsrc, SENSOR_READINGS, 1)),
                         rout, f"{rout}/_cp").awaitTermination()
    got = live.read_changelog(spark, rout, ["equipment_id"], live.LATEST_READING_SCHEMA)
    assert _same(got, R.latest_readings(f.sensor_readings).select(*got.columns))

    dout = tempfile.mkdtemp(prefix="stream-out-")
    live.start_changelog(live.daily_stats_updates(live.read_stream(spark, rsrc, SENSOR_READINGS, 2)),
                         dout, f"{dout}/_cp").awaitTermination()
    got = live.read_changelog(spark, dout, ["equipment_id", "day"], live.DAILY_STATS_SCHEMA)
    want = R.daily_sensor_stats(f.sensor_readings).select(*got.columns)
    diff = got.join(want, ["equipment_id", "day"], "full").where(
        F.abs(got["avg_temperature"] - want["avg_temperature"]) > 1e-9)
    assert got.count() == want.count() and diff.count() == 0


def test_stream_dashboard_from_two_streams_with_restarts(spark, sf001):
    f = Fleet(spark, sf001)
    src, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    parts = {"readings": (f.sensor_readings, SENSOR_READINGS), "logs": (f.status_logs, STATUS_LOGS)}

    def arrive(name, part):
        table = parts[name][0]
        table.where(F.abs(F.xxhash64("id")) % 4 == part).coalesce(1).write.mode("append").parquet(f"{src}/{name}")

    def run():
        streams = [live.read_stream(spark, f"{src}/{name}", schema, max_files=1) for name, (_, schema) in parts.items()]
        live.start_changelog(live.dashboard_updates(*streams, f.equipment, f.sensor_limits), out, f"{out}/_cp").awaitTermination()

    for name, (table, _) in parts.items():
        table.limit(0).write.parquet(f"{src}/{name}")
    # One stream is ahead of the other, and each run goes on where the last one stopped.
    for arrivals in ([("logs", 0), ("logs", 1)], [("readings", 2), ("readings", 0)], [("logs", 3), ("readings", 3)],
                     [("readings", 1), ("logs", 2)], []):
        for name, part in arrivals:
            arrive(name, part)
        run()
    assert _same(live.read_dashboard(spark, out, f.equipment), jobs.equipment_dashboard(spark, sf001))


def test_stream_alerts_and_dwell_match_batch(spark, sf001):
    f = Fleet(spark, sf001)
    rsrc = tempfile.mkdtemp(prefix="stream-src-") + "/readings"
    _split_files(f.sensor_readings, rsrc, 4, seed=3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    alerts = live.threshold_alerts(live.read_stream(spark, rsrc, SENSOR_READINGS, 1), f.equipment, f.sensor_limits)
    live.start_append(alerts, f"{out}/alerts", f"{out}/_cp").awaitTermination()
    got = spark.read.parquet(f"{out}/alerts")
    want = classify_readings(f.sensor_readings, f.equipment, f.sensor_limits).where(
        F.col("band").isin("warning", "critical"))
    assert _same(got, want.select(*got.columns))

    lsrc = tempfile.mkdtemp(prefix="stream-src-") + "/logs"
    _split_files(f.status_logs, lsrc, 5, seed=4)
    dout = tempfile.mkdtemp(prefix="stream-out-")
    live.start_status_dwell(live.read_stream(spark, lsrc, STATUS_LOGS, 2), dout, f"{dout}/_cp").awaitTermination()
    got = live.read_status_dwell(spark, dout)
    seq = S.log_sequence(f.status_logs).where(F.col("next_ts").isNotNull())
    want = (seq.withColumn("_us", F.timestamp_diff("MICROSECOND", "ts", "next_ts"))
            .groupBy("equipment_id", F.col("new_status").alias("status"))
            .agg((F.sum("_us") / 60_000_000.0).alias("minutes"), F.count("*").alias("n_intervals")))
    assert got.count() == want.count()
    joined = got.join(want.withColumnsRenamed({"minutes": "m2", "n_intervals": "n2"}), ["equipment_id", "status"])
    assert joined.where((F.abs(F.col("minutes") - F.col("m2")) > 1e-6) | (F.col("n_intervals") != F.col("n2"))).count() == 0


def test_dwell_counts_entries_that_arrive_alone(spark):
    # Made-up log: every entry is a micro-batch of its own, out of order, over two days.
    src, out = tempfile.mkdtemp(prefix="stream-src-") + "/logs", tempfile.mkdtemp(prefix="stream-out-")
    log = [(3, "02 00:30", "stopped"), (1, "01 22:30", "fault"), (2, "01 23:30", "running"), (4, "01 23:00", "fault")]
    for i, (log_id, ts, status) in enumerate(log):
        row = spark.createDataFrame([(log_id, 7, f"2026-03-{ts}:00", None, status, None)],
                                    "id long, equipment_id long, ts string, old_status string, new_status string, reason string")
        row.withColumn("ts", F.col("ts").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(src)
        if i % 2:  # each further run resumes from the checkpoint
            live.start_status_dwell(live.read_stream(spark, src, STATUS_LOGS, 1), out, f"{out}/_cp").awaitTermination()
    got = {tuple(r) for r in live.read_status_dwell(spark, out).collect()}
    assert got == {(7, "fault", 60.0, 2), (7, "running", 60.0, 1)}


def test_store_snapshot_and_two_publishers(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    old, new = spark.range(1), spark.range(2)
    store.publish({"a": old, "b": old})
    before = store.snapshot()
    other = TableStore(spark, store.root)
    other.catalog = lambda seen=store.catalog(): seen  # has looked before the next publish
    store.publish({"a": new, "b": new})
    assert [before[t].count() for t in "ab"] == [1, 1] and store.read("a").count() == 2
    with pytest.raises(AnalysisException):
        other.publish({"a": old})
    assert store.read("a").count() == 2


def test_stream_fault_alerts_and_anomalies_in_id_order(spark, sf001):
    f = Fleet(spark, sf001)
    src = tempfile.mkdtemp(prefix="stream-src-") + "/logs"
    _id_ordered_files(f.status_logs, src, 3)
    pdf = f.status_logs.toPandas().sort_values("id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    live.start_append(live.fault_alerts_live(live.read_stream(spark, src, STATUS_LOGS, 1), f.equipment),
                      f"{out}/alerts", f"{out}/_cp").awaitTermination()
    got = spark.read.parquet(f"{out}/alerts").toPandas().set_index("log_id")
    pdf["seen"] = pdf.groupby("equipment_id")["ts"].transform(lambda s: s.cummax().shift(1))
    faults = pdf[pdf.new_status == "fault"]
    assert sorted(got.index) == sorted(faults.id)
    late = {r.id: bool(pd.notna(r.seen) and r.seen > r.ts) for r in faults.itertuples()}
    assert all(got.loc[i, "is_late"] == v for i, v in late.items())

    rsrc = tempfile.mkdtemp(prefix="stream-src-") + "/readings"
    _id_ordered_files(f.sensor_readings, rsrc, 3)
    rp = f.sensor_readings.toPandas().sort_values("id")
    aout = tempfile.mkdtemp(prefix="stream-out-")
    live.start_append(live.moving_average_anomalies_live(live.read_stream(spark, rsrc, SENSOR_READINGS, 1)),
                      f"{aout}/a", f"{aout}/_cp").awaitTermination()
    got = set(spark.read.parquet(f"{aout}/a").toPandas().id)
    want = set()
    for _, g in rp.groupby("equipment_id"):
        newest, past = None, []
        for r in g.itertuples():
            if newest is not None and r.ts < newest:
                continue
            newest = r.ts
            t = None if pd.isna(r.temperature) else r.temperature
            frame = [x for x in past + [t] if x is not None]
            if t is not None and frame and t > 1.5 * (sum(frame) / len(frame)):
                want.add(r.id)
            past = (past + [t])[-5:]
    assert got == want


# --- workbooks -------------------------------------------------------------------

def _xlsx(sheets: dict[str, list[list]], date_cells: set[tuple[str, int, int]] = frozenset(),
          date_format: int = 22) -> bytes:
    """A minimal .xlsx with inline strings; made up for the test."""
    def cell(ref, v, sheet, r, c):
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
        style = ' s="1"' if (sheet, r, c) in date_cells else ""
        return f'<c r="{ref}"{style}><v>{v}</v></c>'

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = list(sheets)
        z.writestr("xl/workbook.xml", '<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i+1}" r:id="rId{i+1}"/>' for i, n in enumerate(names))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i+1}" Type="worksheet" Target="worksheets/sheet{i+1}.xml"/>' for i in range(len(names)))
                   + "</Relationships>")
        z.writestr("xl/styles.xml", '<?xml version="1.0"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><cellXfs count="2"><xf numFmtId="0"/>'
                   f'<xf numFmtId="{date_format}"/></cellXfs></styleSheet>')
        for i, n in enumerate(names):
            rows = []
            for r, vals in enumerate(sheets[n], start=1):
                cells = "".join(cell(f"{chr(65 + c)}{r}", v, n, r, c) for c, v in enumerate(vals))
                rows.append(f'<row r="{r}">{cells}</row>')
            z.writestr(f"xl/worksheets/sheet{i+1}.xml", '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                       + "".join(rows) + "</sheetData></worksheet>")
    return buf.getvalue()


MACHINES = ["設備名", "タイプ", "設置場所", "設置日"]
LOGS = ["設備ID", "設備名", "発生日時", "変更前ステータス", "変更後ステータス", "理由"]
SENSORS = ["設備ID", "タイムスタンプ", "temperature", "vibration", "rpm", "power_kw", "pressure"]


def _files(spark, folder):
    good = _xlsx({
        "設備マスタ": [MACHINES, ["M-1 ", "CNC旋盤", "第1工場", "2020/01/02"], ["M-2", "段取り機", "L2", "2021-03-04"],
                    [None, "x", "y", "z"], ["M-late", "プレス機", "L3", "2022-01-01"]],
        "ステータス変更履歴": [LOGS, [1, "M-1", "2026-03-01T00:00:00", "稼働中", "異常", "過熱"],
                       [2, "M-2", "2026-03-01 01:00:00", "稼働中", "段取り中", ""],
                       [3, "M-3", "2026-03-01 02:00:00", "稼働中", "停止中", "no such machine"],
                       [1, "M-1", 46082.5, "異常", "稼働中", "repaired"]],
        "センサーデータ": [SENSORS, [1, "2026-03-01T00:00:00", 20.5, "NaN", 0, "-", None],
                    [2, "bad time", 1, 2, 3, 4, 5]],
    }, date_cells={("ステータス変更履歴", 5, 2)})
    missing = _xlsx({"設備マスタ": [["設備名"]]})
    rows = [("b/good.xlsx", pd.Timestamp("2026-03-02"), good), ("a/copy.xlsx", pd.Timestamp("2026-03-03"), good),
            ("c/bad.xlsx", pd.Timestamp("2026-03-01"), missing)]
    from millpulse.schemas import WORKBOOK_FILES

    spark.createDataFrame([(n, t.to_pydatetime(), c) for n, t, c in rows], WORKBOOK_FILES) \
        .coalesce(1).write.parquet(f"{folder}/workbook_files.parquet")


def test_workbook_loaders(spark):
    folder = tempfile.mkdtemp(prefix="fleet-")
    _files(spark, folder)
    layout = {tuple(r) for r in jobs.check_workbook_layout(spark, folder).collect()}
    assert ("c/bad.xlsx", "設備マスタ", "タイプ") in layout and ("c/bad.xlsx", "センサーデータ", None) in layout
    eq = jobs.load_equipment(spark, folder).orderBy("id").collect()
    # The copy under the smaller name is the one loaded; the blank first cell ends the sheet.
    assert [(r.id, r.name, r.equipment_type, str(r.installed_date), r.source_file) for r in eq] == [
        (1, "M-1 ", "cnc_lathe", "2020-01-02", "a/copy.xlsx"), (2, "M-2", "段取り機", "2021-03-04", "a/copy.xlsx")]
    logs = jobs.load_status_logs(spark, folder).orderBy("id").collect()
    assert [(r.id, r.equipment_id, r.new_status, r.reason) for r in logs] == [
        (1, 1, "fault", "過熱"), (2, 2, "段取り中", None), (3, 1, "running", "repaired")]
    assert str(logs[2].ts) == "2026-03-01 12:00:00"
    rd = jobs.load_sensor_readings(spark, folder).collect()
    assert [(r.id, r.temperature, r.vibration, r.rpm, r.power_kw, r.pressure) for r in rd] == [
        (1, 20.5, None, 0.0, None, None)]
    counts = {r.table_name: (r.expected, r.loaded, r.matches) for r in jobs.verify_counts(spark, folder).collect()}
    assert counts == {"equipment": (2, 2, True), "status_logs": (4, 3, False), "sensor_readings": (2, 1, False)}
    store = tempfile.mkdtemp(prefix="store-")
    first = {r.table_name: (r.row_count, r.quarantined) for r in jobs.refresh_fleet_tables(spark, folder, store).collect()}
    assert first == {"equipment": (2, 0), "status_logs": (3, 1), "sensor_readings": (1, 1)}
    from millpulse.sources.store import TableStore

    ts = TableStore(spark, store)
    assert {r.id: r.status for r in ts.read("equipment").collect()} == {1: "running", 2: "段取り中"}
    refused = {("a/copy.xlsx", "ステータス変更履歴", 4, "machine"), ("a/copy.xlsx", "センサーデータ", 3, "time")}
    for kept in (ts.read("quarantined_rows"), jobs.quarantined_workbook_rows(spark, folder)):
        assert {(r.file_name, r.sheet, r.row_no, r.cause) for r in kept.collect()} == refused
    before = ts.read("equipment").collect()
    jobs.refresh_fleet_tables(spark, folder, store)
    assert ts.version() == 2 and sorted(ts.read("equipment").collect()) == sorted(before)


def test_stream_workbook_ingest_in_arrival_order(spark):
    from millpulse.streaming.ingest import read_ingest_log, read_ingested_table, start_workbook_ingest
    from millpulse.schemas import WORKBOOK_FILES

    folder = tempfile.mkdtemp(prefix="fleet-")
    _files(spark, folder)
    out = tempfile.mkdtemp(prefix="ingest-")
    src = live.read_stream(spark, f"{folder}/workbook_files.parque[t]", WORKBOOK_FILES)
    start_workbook_ingest(src, out, f"{out}/_cp").awaitTermination()
    log = {r.file_name: tuple(r)[1:] for r in read_ingest_log(spark, out).collect()}
    assert log["c/bad.xlsx"] == (False, None, 0, 0, 0, 0)
    assert log["b/good.xlsx"] == (True, None, 2, 3, 1, 2)
    assert log["a/copy.xlsx"] == (True, "b/good.xlsx", 0, 0, 0, 0)
    assert read_ingested_table(spark, out, "equipment").count() == 2
    assert {(r.file_name, r.row_no, r.cause) for r in read_ingested_table(spark, out, "quarantined_rows").collect()} == {
        ("b/good.xlsx", 4, "machine"), ("b/good.xlsx", 3, "time")}


def test_update_status_and_daily_report_writing(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    a = jobs.update_equipment_status(spark, sf001, store)
    b = jobs.update_equipment_status(spark, sf001, store)
    assert _same(a, b)
    f = Fleet(spark, sf001)
    assert _same(a, S.update_equipment_status(f.equipment, f.status_logs))
    path = tempfile.mkdtemp(prefix="report-") + "/daily"
    first = jobs.write_daily_report(spark, sf001, path, "refuse")
    assert first.count() == 31 and {r.action for r in first.collect()} == {"written"}
    import pytest

    with pytest.raises(FileExistsError):
        jobs.write_daily_report(spark, sf001, path, "refuse")
    again = jobs.write_daily_report(spark, sf001, path, "overwrite").collect()
    assert {r.action for r in again} == {"overwritten"}
    assert {r.lines for r in again} == {r.lines for r in first.collect()}
    beside = jobs.write_daily_report(spark, sf001, path, "beside").collect()
    assert all(r.location.startswith(path + "-") for r in beside)
