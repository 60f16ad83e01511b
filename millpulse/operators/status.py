"""Machine status: current state, status intervals and the figures built on them.

Latest-entry lookups are aggregates (``max_by`` over ``(ts, id)``), which Spark
combines map-side, so a machine with millions of log entries never lands in
one task. Interval work needs each entry's neighbours; it uses the chunked
windows of ``millpulse.plans.sequence`` (day chunks) for the same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpulse.functions.columns import MICROS_PER_MINUTE, status_colour
from millpulse.functions.text import normalise_reason
from millpulse.plans.ranking import in_order
from millpulse.plans.sequence import ROLE, chunk_window, in_force, time_chunk, with_halo
from millpulse.session import ensure_checkpoint_dir

DEFAULT_AS_OF = dt.datetime(2026, 4, 1)
KNOWN_STATUSES = ("running", "stopped", "maintenance", "fault")


def latest_log_entries(logs: DataFrame) -> DataFrame:
    """Per machine: the entry with the highest ``(ts, id)`` as ``status``, ``last_change_ts``
    and ``last_log_id``. Unknown machines included."""
    latest = F.max_by(F.struct(F.col("new_status").alias("status"), F.col("ts"), F.col("id")),
                      F.struct("ts", "id"))
    return (
        logs.groupBy("equipment_id").agg(latest.alias("_l"))
        .select("equipment_id",
                F.col("_l.status").alias("status"),
                F.col("_l.ts").alias("last_change_ts"),
                F.col("_l.id").alias("last_log_id"))
    )


def current_status(equipment: DataFrame, logs: DataFrame) -> DataFrame:
    """Each machine's state now: the new status of its latest log entry (highest ts,
    then id), else its stored status. ``source`` says which; entries of unknown
    machines are ignored."""
    latest = latest_log_entries(logs)
    e = equipment.alias("e")
    joined = e.join(latest.alias("l"), F.col("e.id") == F.col("l.equipment_id"), "left")
    has_log = F.col("l.equipment_id").isNotNull()
    return joined.select(
        F.col("e.id").alias("id"),
        F.col("e.name").alias("name"),
        F.when(has_log, F.col("l.status")).otherwise(F.col("e.status")).alias("status"),
        F.when(has_log, F.lit("log")).otherwise(F.lit("stored")).alias("source"),
        F.col("l.last_change_ts").alias("last_change_ts"),
    )


def update_equipment_status(equipment: DataFrame, logs: DataFrame) -> DataFrame:
    """The equipment table with each status replaced by the machine's latest logged
    status; machines without entries keep theirs. Idempotent."""
    latest = latest_log_entries(logs).select(
        F.col("equipment_id").alias("_eid"), F.col("status").alias("_logged"))
    return (
        equipment.join(latest, equipment["id"] == F.col("_eid"), "left")
        .withColumn("status", F.when(F.col("_eid").isNotNull(), F.col("_logged"))
                    .otherwise(F.col("status")))
        .select(*equipment.columns)
    )


def check_status_consistency(equipment: DataFrame, logs: DataFrame) -> DataFrame:
    """Machines whose stored status differs from the new status of their latest entry.
    Machines without entries are exempt."""
    latest = latest_log_entries(logs)
    return (
        equipment.alias("e").join(latest.alias("l"), F.col("e.id") == F.col("l.equipment_id"))
        .where(~F.col("e.status").eqNullSafe(F.col("l.status")))
        .select(F.col("e.id").alias("id"),
                F.col("e.status").alias("stored_status"),
                F.col("l.status").alias("logged_status"),
                F.col("l.last_change_ts").alias("last_change_ts"))
    )


def log_sequence(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 chunk_unit: str = "day") -> DataFrame:
    """Each log entry before ``as_of`` with its neighbours in ``(ts, id)`` order:
    ``prev_status`` (new status of the previous entry), ``next_ts``,
    ``next_status`` and ``next_reason`` (NULL for the machine's last entry)."""
    keys, order = ["equipment_id"], ["ts", "id"]
    payload = ["new_status", "old_status", "reason"]
    before_as_of = logs.where(F.col("ts") < F.lit(as_of))
    framed = with_halo(before_as_of, keys, order, time_chunk("ts", chunk_unit), payload,
                       before=1, after=1)
    w = chunk_window(keys, order)
    return (
        framed.withColumns({
            "prev_status": F.lag("new_status").over(w),
            "next_ts": F.lead("ts").over(w),
            "next_status": F.lead("new_status").over(w),
            "next_reason": F.lead("reason").over(w),
        })
        .where(F.col(ROLE) == 0)
        .drop(ROLE, "_chunk")
    )


def status_intervals(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     chunk_unit: str = "day", detail: bool = False) -> DataFrame:
    """Half-open intervals ``[ts, next ts)`` in each entry's new status; the last
    entry's interval ends at ``as_of``. Entries at or after ``as_of`` are ignored,
    and time before a machine's first entry is unobserved. With ``detail`` the
    neighbour columns and ``micros`` are kept for further work."""
    seq = log_sequence(logs, as_of, chunk_unit)
    end = F.coalesce(F.col("next_ts"), F.lit(as_of).cast("timestamp_ntz"))
    out = (
        seq.withColumn("end_ts", end)
        .withColumn("micros", F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("end_ts")))
        .withColumn("minutes", F.col("micros").cast("double") / F.lit(MICROS_PER_MINUTE))
        .withColumnsRenamed({"id": "log_id", "ts": "start_ts"})
        .withColumn("status", F.col("new_status"))
    )
    cols = ["log_id", "equipment_id", "status", "start_ts", "end_ts", "minutes"]
    if detail:
        cols += ["micros", "reason", "prev_status", "next_status", "next_reason"]
    return out.select(*cols)


def status_dwell(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Minutes and interval count per machine and status up to ``as_of``.
    Microseconds are summed exactly and divided once."""
    iv = status_intervals(logs, as_of, detail=True)
    return (
        iv.groupBy("equipment_id", "status")
        .agg(F.sum("micros").alias("_micros"), F.count("*").alias("n_intervals"))
        .select("equipment_id", "status",
                (F.col("_micros").cast("double") / F.lit(MICROS_PER_MINUTE)).alias("minutes"),
                "n_intervals")
    )


def split_at_midnight(intervals: DataFrame, first_day: dt.date | None = None,
                      last_day: dt.date | None = None) -> DataFrame:
    """Each interval once per calendar ``day`` it touches, from ``first_day`` to
    ``last_day``, with ``day_micros``, its length within that day. Intervals of no
    length touch no day."""
    # greatest and least pass over NULL, an open end of the range.
    first = F.greatest(F.to_date("start_ts"), F.lit(first_day).cast("date"))
    last = F.least(F.to_date(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(last_day).cast("date"))
    touched = intervals.where((F.col("end_ts") > F.col("start_ts")) & (first <= last)).withColumn(
        "day", F.explode(F.sequence(first, last)))
    day_start, day_end = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    return touched.withColumn("day_micros", F.timestamp_diff(
        "MICROSECOND", F.greatest("start_ts", day_start), F.least("end_ts", day_end)))


def status_dwell_by_day_and_type(logs: DataFrame, equipment: DataFrame,
                                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Minutes that the machines of each type spent in each status per day, how many
    machines did, and the share of the type's observed time that day. Machines missing
    from ``equipment`` have the type NULL."""
    per_machine = split_at_midnight(status_intervals(logs, as_of)).groupBy("equipment_id", "day", "status").agg(
        F.sum("day_micros").alias("_micros"))
    types = equipment.select(F.col("id").alias("equipment_id"), "equipment_type")
    rows = per_machine.join(types, "equipment_id", "left").groupBy("equipment_type", "day", "status").agg(
        F.sum("_micros").alias("_micros"), F.count_distinct("equipment_id").alias("machines"))
    whole = F.sum("_micros").over(Window.partitionBy("equipment_type", "day"))
    return rows.select("equipment_type", "day", "status", (F.col("_micros") / F.lit(MICROS_PER_MINUTE)).alias("minutes"),
                       "machines", (F.col("_micros") / whole).alias("share"))


def status_distribution(equipment: DataFrame, logs: DataFrame) -> DataFrame:
    """Machines and share per current status, per machine type and for the whole
    fleet (``equipment_type`` NULL)."""
    cur = current_status(equipment, logs).select("id", "status").join(
        equipment.select("id", "equipment_type"), "id")
    counts = (
        cur.groupBy(F.col("equipment_type"), F.col("status"))
        .agg(F.count("*").alias("machines"))
    )
    fleet = counts.groupBy("status").agg(F.sum("machines").alias("machines")).select(
        F.lit(None).cast("string").alias("equipment_type"), "status", "machines")
    both = (counts.withColumn("_fleet", F.lit(False))
            .unionByName(fleet.withColumn("_fleet", F.lit(True))))
    w = Window.partitionBy("_fleet", "equipment_type")
    return both.select(
        "equipment_type", "status", F.col("machines").cast("long").alias("machines"),
        (F.col("machines") / F.sum("machines").over(w)).alias("share"),
    )


def fleet_kpis(equipment: DataFrame, logs: DataFrame) -> DataFrame:
    """One row: machine count, count per current status and the running share."""
    cur = current_status(equipment, logs)
    counts = {s: F.count_if(F.col("status") == F.lit(s)) for s in KNOWN_STATUSES}
    known = F.col("status").isin(*KNOWN_STATUSES)
    return cur.agg(
        F.count("*").alias("total"),
        *[c.alias(s) for s, c in counts.items()],
        F.count_if(F.col("status").isNull() | ~known).alias("other"),
    ).withColumn("running_share", F.try_divide(F.col("running"), F.col("total")))


def status_transition_counts(logs: DataFrame, equipment: DataFrame) -> DataFrame:
    """How often each (old status, new status) transition occurs, per machine type.
    Counted per machine first, so the join sees one row per machine and transition."""
    per_machine = logs.groupBy("equipment_id", "old_status", "new_status").agg(
        F.count("*").alias("_n"))
    typed = per_machine.join(
        equipment.select(F.col("id").alias("equipment_id"), "equipment_type"),
        "equipment_id", "left")
    return typed.groupBy("equipment_type", "old_status", "new_status").agg(
        F.sum("_n").alias("transitions"),
        F.count_distinct("equipment_id").alias("machines"),
    )


def fault_episodes(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every interval in 'fault' with its length, opening reason and the next status."""
    iv = status_intervals(logs, as_of, detail=True)
    return iv.where(F.col("status") == "fault").select(
        "log_id", "equipment_id", "start_ts", "end_ts", "minutes", "reason",
        F.col("next_status").alias("ended_by"))


def downtime_by_reason(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Downtime (every interval that isn't 'running') by the normalised reason of the entry
    that began it, worst first, with each reason's share and the share of all reasons up to it.

    Missing and empty reasons are one row, with the reason NULL. Texts are normalised once per
    machine and text, and the running share never brings all reasons into one task."""
    ensure_checkpoint_dir(logs.sparkSession)
    down = (
        status_intervals(logs, as_of, detail=True).where(F.col("status") != "running").groupBy("reason", "equipment_id")
        .agg(F.count("*").alias("_n"), F.sum("micros").alias("_micros"))
        .withColumn("reason", F.nullif(normalise_reason(F.col("reason")), F.lit("")))
        .groupBy("reason").agg(F.sum("_n").alias("intervals"), F.count_distinct("equipment_id").alias("machines"),
                               F.sum("_micros").alias("_micros")).checkpoint()
    )
    total = F.lit(down.agg(F.sum("_micros")).first()[0])
    ranked = in_order(down, [F.desc("_micros"), F.asc_nulls_last("reason")], "rank", {"_so_far": "_micros"})
    return ranked.select(
        "rank", "reason", "intervals", "machines", (F.col("_micros") / F.lit(MICROS_PER_MINUTE)).alias("minutes"),
        F.try_divide(F.col("_micros"), total).alias("share"), F.try_divide(F.col("_so_far"), total).alias("cumulative_share"))


def fault_onsets(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Entries that took a machine from another state, or none, into 'fault'."""
    iv = status_intervals(logs, as_of, detail=True)
    return iv.where((F.col("status") == "fault") & F.coalesce(F.col("prev_status") != "fault", F.lit(True))).select(
        "log_id", "equipment_id", "start_ts")


def status_in_force(readings: DataFrame, logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add ``status``, the logged state of the machine at the time of each row; NULL before
    its first entry and from ``as_of`` on."""
    changes = logs.where(F.col("ts") < F.lit(as_of)).select("equipment_id", "ts", "id", F.col("new_status").alias("status"))
    found = in_force(readings, changes, ["equipment_id"], "ts", ["id"], ["status"])
    return found.withColumn("status", F.when(F.col("ts") < F.lit(as_of), F.col("status")))


def repair_metrics(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per machine: failures (entries into fault), fault and running minutes, mean time
    to repair and mean time between failures."""
    iv = status_intervals(logs, as_of, detail=True)
    is_fault = F.col("status") == "fault"
    new_failure = is_fault & (F.col("prev_status").isNull() | (F.col("prev_status") != "fault"))
    agg = iv.groupBy("equipment_id").agg(
        F.count_if(new_failure).alias("failures"),
        F.coalesce(F.sum(F.when(is_fault, F.col("micros"))), F.lit(0)).alias("_fault"),
        F.coalesce(F.sum(F.when(F.col("status") == "running", F.col("micros"))), F.lit(0)).alias("_up"),
    )
    fault_minutes = F.col("_fault").cast("double") / F.lit(MICROS_PER_MINUTE)
    uptime = F.col("_up").cast("double") / F.lit(MICROS_PER_MINUTE)
    return agg.select(
        "equipment_id", "failures",
        fault_minutes.alias("fault_minutes"), uptime.alias("uptime_minutes"),
        F.try_divide(fault_minutes, F.col("failures")).alias("mttr"),
        F.try_divide(uptime, F.col("failures")).alias("mtbf"),
    )


def top_reasons(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised reasons per new status.

    Reasons are counted per (status, text, machine) before normalising, so the
    Python normaliser sees each distinct text once per machine instead of every row.
    """
    pre = (
        logs.where(F.col("reason").isNotNull())
        .groupBy("new_status", "reason", "equipment_id").agg(F.count("*").alias("_n"))
    )
    keyed = pre.withColumn("key", normalise_reason(F.col("reason"))).where(F.col("key") != "")
    counted = keyed.groupBy("new_status", "key").agg(
        F.sum("_n").alias("n"), F.count_distinct("equipment_id").alias("machines"))
    w = Window.partitionBy("new_status").orderBy(F.col("n").desc(), F.col("key").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("new_status", F.col("rank").cast("int").alias("rank"),
                F.col("key").alias("reason"), "n", "machines")
    )


def check_status_chain(logs: DataFrame, initial: str = "running") -> DataFrame:
    """Entries whose old status is not the previous entry's new status (``initial``
    for a machine's first entry)."""
    keys, order = ["equipment_id"], ["ts", "id"]
    framed = with_halo(logs, keys, order, time_chunk("ts", "day"), ["new_status", "old_status"],
                       before=1)
    expected = F.coalesce(F.lag("new_status").over(chunk_window(keys, order)), F.lit(initial))
    return (
        framed.withColumn("expected_old_status", expected)
        .where((F.col(ROLE) == 0) & (F.col("old_status") != F.col("expected_old_status")))
        .select("id", "equipment_id", "ts", "old_status", "expected_old_status")
    )


def status_history(logs: DataFrame) -> DataFrame:
    """All transitions under display names, per machine, newest first."""
    return (
        logs.withColumnsRenamed({"ts": "changed_at", "old_status": "status_before",
                                 "new_status": "status_after"})
        .select("id", "equipment_id", "changed_at", "status_before", "status_after", "reason")
        .orderBy(F.col("equipment_id").asc(), F.col("changed_at").desc(), F.col("id").desc())
    )


def named_status_history(logs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Transitions of known machines with the machine name, newest first."""
    names = equipment.select(F.col("id").alias("equipment_id"), "name")
    return (
        logs.join(names, "equipment_id")
        .select("id", "equipment_id", "name", "ts", "old_status", "new_status", "reason")
        .orderBy(F.col("ts").desc(), F.col("id").desc())
    )


def equipment_colour(status_df: DataFrame, status_col: str = "status") -> DataFrame:
    return status_df.withColumn("colour", status_colour(status_col))
