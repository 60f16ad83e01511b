"""Readings seen together with the status log: early signs of faults, stops that nobody
logged, energy use, and limits that tell faults early.

The two tables meet through time: the status in force at a reading
(``status_in_force``), or time ranges joined by machine and the hour or day they touch.
Either way the busiest machine is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpulse.functions.columns import MICROS_PER_MINUTE, clean_measures, nan_to_null, unpivot_params
from millpulse.operators.limits import with_limits
from millpulse.operators.production import daily_production
from millpulse.operators.readings import READING_COLS, is_idle
from millpulse.operators.status import DEFAULT_AS_OF, fault_onsets, split_at_midnight, status_in_force, status_intervals
from millpulse.plans.medians import exact_medians
from millpulse.plans.ranking import in_order
from millpulse.plans.sequence import CHUNK, ROLE, carry_last, chunk_window, flagged_runs, overlaps, time_chunk, with_halo
from millpulse.schemas import PARAMS
from millpulse.session import ensure_checkpoint_dir

SENSOR_ERROR = 9999.0  # what a power sensor reports when it fails
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _hours_before(onsets: DataFrame, minutes: int) -> DataFrame:
    """Every onset with ``_begin``, ``minutes`` before it, once per clock hour (``_hour``) between them."""
    begin = F.col("start_ts") - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    hours = F.sequence(F.date_trunc("hour", begin), F.date_trunc("hour", "start_ts"), F.expr("INTERVAL 1 HOUR"))
    return onsets.select("log_id", "equipment_id", "start_ts", begin.alias("_begin"), F.explode(hours).alias("_hour"))


def _medians_before(onsets: DataFrame, readings: DataFrame, minutes: int) -> DataFrame:
    """Per onset: number (``n_``) and median (``m_``) of every sensor's values in the ``minutes`` before it.

    Onsets of one hour share one list of the readings before them. So no row is made for every
    pair of an onset and a reading, and what is sent around grows with the readings only."""
    keys, until = ["equipment_id", "_until"], F.date_trunc("hour", "start_ts").alias("_until")
    near = _hours_before(onsets, minutes)
    close = (
        readings.withColumn("_hour", F.date_trunc("hour", "ts"))
        .join(near.select("equipment_id", "_hour", until).distinct(), ["equipment_id", "_hour"])
        .groupBy(*keys).agg(F.collect_list(F.struct("ts", *PARAMS)).alias("_close"))
    )
    begin = F.col("start_ts") - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    before = onsets.select("log_id", "equipment_id", "start_ts", until).join(close, keys).withColumn(
        "_before", F.filter("_close", lambda r: (r["ts"] >= begin) & (r["ts"] < F.col("start_ts"))))
    ordered = before.select("log_id", *[F.sort_array(F.array_compact(F.col("_before")[p])).alias(p) for p in PARAMS])

    def middle(p: str) -> Column:
        n = F.size(p)
        return (F.get(p, F.floor((n - 1) / 2).cast("int")) + F.get(p, F.floor(n / 2).cast("int"))) / 2

    return ordered.select("log_id", *[c for p in PARAMS for c in (F.size(p).cast("long").alias(f"n_{p}"), middle(p).alias(f"m_{p}"))])


def fault_precursors(logs: DataFrame, readings: DataFrame, minutes: int = 60,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For every fault's onset and every sensor: the median of the ``minutes`` before it,
    the machine's usual median while running, and their ratio. Idle readings and missing
    values don't count."""
    used = clean_measures(readings.select("equipment_id", "ts", *PARAMS)).where(~is_idle())
    onsets = fault_onsets(logs, as_of)
    before = _medians_before(onsets, used, minutes)
    running = status_in_force(used, logs, as_of).where("status = 'running' and equipment_id is not null")
    usual = exact_medians(unpivot_params(running, ["equipment_id"]).where("value is not null"),
                          ["equipment_id", "param"], "value", "usual")
    seen = F.array(*[F.struct(F.lit(p).alias("param"), F.coalesce(f"n_{p}", F.lit(0)).alias("n_before"),
                              F.col(f"m_{p}").alias("before")) for p in PARAMS])
    return (
        onsets.join(before, "log_id", "left").select("log_id", "equipment_id", "start_ts", F.inline(seen))
        .join(usual, ["equipment_id", "param"], "left")
        .select("log_id", "param", "equipment_id", "start_ts", "n_before", "before", "usual",
                F.try_divide("before", "usual").alias("ratio"))
    )


def learn_fault_limits(readings: DataFrame, logs: DataFrame, equipment: DataFrame, limits: DataFrame,
                       minutes: int = 60, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per machine type and sensor: the limit that best tells the ``minutes`` before a fault from
    usual running, and how well it and the configured limits do so.

    A limit's gain is the share of values before faults that reach it, less the share of usual
    values that do. Idle readings and missing values don't count, nor do machines missing from
    ``equipment``. Values are counted before they are put in order, and the running counts
    never bring a whole type into one task."""
    ensure_checkpoint_dir(readings.sparkSession)
    keys = ["equipment_type", "param"]
    types = equipment.select(F.col("id").alias("equipment_id"), "equipment_type")
    used = clean_measures(readings.select(*READING_COLS)).where(~is_idle()).join(types, "equipment_id")
    faults = _hours_before(fault_onsets(logs, as_of), minutes).groupBy("equipment_id", "_hour").agg(
        F.collect_list(F.struct("_begin", "start_ts")).alias("_faults"))
    soon = F.exists("_faults", lambda f: (F.col("ts") >= f["_begin"]) & (F.col("ts") < f["start_ts"]))
    marked = (
        used.withColumn("_hour", F.date_trunc("hour", "ts")).join(faults, ["equipment_id", "_hour"], "left")
        .select("equipment_id", "ts", "equipment_type", *PARAMS, F.coalesce(soon, F.lit(False)).alias("_soon"))
    )
    seen = status_in_force(marked, logs, as_of).where(F.col("_soon") | (F.col("status") == "running"))
    counts = (
        unpivot_params(seen, ["equipment_type", "_soon"]).where("value is not null").groupBy(*keys, "value")
        .agg(F.count_if("_soon").alias("_before"), F.count_if(~F.col("_soon")).alias("_usual")).checkpoint()
    )

    limited = with_limits(counts, limits)
    sizes = limited.groupBy(*keys, "warning", "critical").agg(
        F.sum("_before").alias("n_before"), F.sum("_usual").alias("n_usual"),
        *[F.coalesce(F.sum(F.when(F.col("value") >= F.col(limit), F.col(n))), F.lit(0)).alias(f"{limit}{n}")
          for limit in ("warning", "critical") for n in ("_before", "_usual")],
    ).where("n_before > 0 and n_usual > 0").checkpoint()

    def gain(before: Column, usual: Column) -> Column:
        # Both shares over one denominator, so that gains are compared as whole numbers.
        whole = [c.cast("decimal(19,0)") for c in (before, F.col("n_usual"), usual, F.col("n_before"))]
        return whole[0] * whole[1] - whole[2] * whole[3]

    def share(gained: Column) -> Column:
        return gained.cast("double") / (F.col("n_before").cast("double") * F.col("n_usual"))

    # Counts from the highest value down over all types, less those of the types before.
    placed = in_order(counts, [*map(F.col, keys), F.desc("value")], "_place", {"_b": "_before", "_u": "_usual"})
    first = placed.groupBy(*keys).agg(F.min(F.col("_b") - F.col("_before")).alias("_b0"), F.min(F.col("_u") - F.col("_usual")).alias("_u0"))
    best = (
        placed.join(first, keys).join(sizes.select(*keys, "n_before", "n_usual"), keys)
        .withColumn("_gain", gain(F.col("_b") - F.col("_b0"), F.col("_u") - F.col("_u0")))
        .groupBy(*keys).agg(F.min(F.struct((-F.col("_gain")).alias("_by"), "value", "_gain")).alias("_best"))
    )
    return sizes.join(best, keys).select(
        *keys, "n_before", "n_usual", F.col("_best.value").alias("learned_limit"), share(F.col("_best._gain")).alias("learned_gain"),
        "warning", share(gain(F.col("warning_before"), F.col("warning_usual"))).alias("warning_gain"),
        "critical", share(gain(F.col("critical_before"), F.col("critical_usual"))).alias("critical_gain"))


def unlogged_stops(readings: DataFrame, logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Runs of idle readings of a machine that is 'running' according to its log."""
    keys, order = ["equipment_id"], ["ts", "_reading", "id"]  # an entry holds for readings of the same time
    entries = logs.where(F.col("ts") < F.lit(as_of)).select(
        *keys, "ts", F.lit(0).alias("_reading"), "id", F.coalesce(F.col("new_status") == "running", F.lit(False)).alias("_runs"))
    both = entries.unionByName(readings.select(*keys, "ts", F.lit(1).alias("_reading"), "id", is_idle().alias("_idle")), allowMissingColumns=True)
    # Runs are found in the order in which the log was carried along, so nothing is dealt out or sorted again.
    seen = carry_last(both, keys, order, time_chunk("ts"), "_runs", "_running").where("_reading = 1")
    runs = flagged_runs(seen, keys, order, F.col(CHUNK), F.col("_idle") & F.col("_running") & (F.col("ts") < F.lit(as_of)))
    return runs.select(
        F.col("first.id").alias("start_id"), "equipment_id", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"),
        F.col("n_rows").alias("n_readings"),
        (F.timestamp_diff("MICROSECOND", "first.ts", "last.ts") / F.lit(MICROS_PER_MINUTE)).alias("minutes"))


def held_power(readings: DataFrame, longest_minutes: int = 60) -> DataFrame:
    """Time ranges with one power value each: (equipment_id, start_ts, end_ts, power_kw). A
    usable value holds until the machine's next one, at most ``longest_minutes``; the last one holds
    for no time."""
    keys, order = ["equipment_id"], ["ts", "id"]
    usable = readings.select("equipment_id", "ts", "id", nan_to_null("power_kw").alias("power_kw")).where(
        (F.col("power_kw") >= 0) & (F.col("power_kw") != SENSOR_ERROR))
    framed = with_halo(usable, keys, order, time_chunk("ts"), ["power_kw"], after=1)
    end = F.least(F.lead("ts").over(chunk_window(keys, order)), F.col("ts") + F.expr(f"INTERVAL {int(longest_minutes)} MINUTES"))
    held = framed.withColumn("_lead", F.lead("ts").over(chunk_window(keys, order))).withColumn("end_ts", end)
    return held.where((F.col(ROLE) == 0) & F.col("_lead").isNotNull()).select(
        "equipment_id", F.col("ts").alias("start_ts"), "end_ts", "power_kw")


def daily_energy_report(readings: DataFrame, logs: DataFrame, production: DataFrame,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Energy per machine and day, the part used while 'running', and energy per produced
    unit. Readings and running times meet where they overlap, which is then cut at midnight."""
    ensure_checkpoint_dir(readings.sparkSession)
    keys = ["equipment_id", "day"]
    power = held_power(readings).checkpoint()
    energy = split_at_midnight(power).groupBy(*keys).agg(
        F.sum("day_micros").alias("_us"), F.sum(F.col("power_kw") * F.col("day_micros")).alias("_work"))
    running = status_intervals(logs, as_of).where(F.col("status") == "running")
    in_run = split_at_midnight(overlaps(power, running, ["equipment_id"])).groupBy(*keys).agg(
        F.sum(F.col("power_kw") * F.col("day_micros")).alias("_run"))
    made = daily_production(production).select(*keys, F.col("quantity").alias("production"))
    kwh = F.col("_work") / F.lit(MICROS_PER_HOUR)
    return (
        energy.join(in_run, keys, "left").join(made, keys, "left")
        .select(*keys, (F.col("_us") / F.lit(MICROS_PER_HOUR)).alias("hours"), kwh.alias("kwh"),
                # Rounding must not push the part above the whole.
                F.least(kwh, F.coalesce(F.col("_run"), F.lit(0.0)) / F.lit(MICROS_PER_HOUR)).alias("kwh_running"),
                "production", F.when(F.col("production") > 0, kwh / F.col("production")).alias("kwh_per_unit"))
    )
