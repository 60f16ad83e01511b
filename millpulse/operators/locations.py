"""Factory locations: comparing them, and stops that several of their machines share.

Location names are typed by hand, so they are compared by a normalised text
(``normalise_place``), which is also the name that results show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpulse.functions.columns import MICROS_PER_MINUTE
from millpulse.functions.text import normalise_place
from millpulse.operators.status import DEFAULT_AS_OF, status_intervals
from millpulse.plans.sequence import ROLE, carry_last, chunk_window, time_chunk, with_halo


def _located(equipment: DataFrame) -> DataFrame:
    return equipment.select(F.col("id").alias("equipment_id"), normalise_place(F.col("location")).alias("location"))


def location_report(equipment: DataFrame, logs: DataFrame, production: DataFrame,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per location: machines, running and down minutes, utilisation, stops, faults and
    produced quantity before ``as_of``. Machines without a location are one row.

    Logs and production are added up per machine before they meet the locations."""
    running = F.col("status") == "running"
    time_in = status_intervals(logs, as_of, detail=True).groupBy("equipment_id").agg(
        F.sum(F.when(running, F.col("micros"))).alias("_run"), F.sum(F.when(~running, F.col("micros"))).alias("_down"))
    events = logs.where(F.col("ts") < F.lit(as_of)).groupBy("equipment_id").agg(
        F.count_if((F.col("old_status") == "running") & (F.col("new_status") != "running")).alias("stops"),
        F.count_if(F.col("new_status") == "fault").alias("faults"))
    made = production.where(F.col("ts") < F.lit(as_of)).groupBy("equipment_id").agg(F.sum("quantity").alias("production"))
    per_machine = _located(equipment)
    for figures in (time_in, events, made):
        per_machine = per_machine.join(figures, "equipment_id", "left")

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).alias(c)

    return (
        per_machine.groupBy("location")
        .agg(F.count("*").alias("machines"), *map(total, ("_run", "_down", "stops", "faults")), F.sum("production").alias("production"))
        .select("location", "machines", (F.col("_run") / F.lit(MICROS_PER_MINUTE)).alias("running_minutes"),
                (F.col("_down") / F.lit(MICROS_PER_MINUTE)).alias("down_minutes"),
                F.try_divide("_run", F.col("_run") + F.col("_down")).alias("utilisation"), "stops", "faults", "production")
    )


def shared_stops(logs: DataFrame, equipment: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Groups of stops at one location in which each follows the one before by at most
    ``gap_minutes``, if at least two machines stopped. Machines without a location are left out.

    Stops at the same moment are put together first. Groups are then found in chunks of a day,
    so the largest location is spread over many tasks."""
    keys, order, day = ["location"], ["ts"], time_chunk("ts", "day")
    located = _located(equipment).where("location is not null")
    moments = (
        logs.where((F.col("old_status") == "running") & (F.col("new_status") != "running")).join(located, "equipment_id")
        .groupBy("location", "ts")
        .agg(F.count("*").alias("_n"), F.collect_set("equipment_id").alias("_machines"), F.collect_set("reason").alias("_reasons"))
    )
    before = F.lag("ts").over(chunk_window(keys, order))
    follows = F.col("ts") <= before + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    framed = (
        with_halo(moments, keys, order, day, ["_n", "_machines", "_reasons"], before=1)
        .withColumn("_begin", F.when(~F.coalesce(follows, F.lit(False)), F.col("ts")))
        .where(F.col(ROLE) == 0).drop(ROLE, "_chunk")
    )
    groups = carry_last(framed, keys, order, day, "_begin", "start_ts").groupBy("location", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.sum("_n").alias("stops"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_machines")))).alias("equipment_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_reasons")))).alias("reasons"))
    sizes = located.groupBy("location").agg(F.count("*").alias("_all"))
    return (
        groups.withColumn("machines", F.size("equipment_ids").cast("long")).where("machines > 1").join(sizes, "location")
        .select("location", "start_ts", "end_ts", "stops", "machines", (F.col("machines") / F.col("_all")).alias("share"),
                "equipment_ids", "reasons")
    )
