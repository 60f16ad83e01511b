"""Slow drifts: values that creep up for hours without a jump that a moving average shows.

A cumulative sum adds up how far each value lies above the machine's usual level, in units
of its usual spread, less an allowance; it never falls below 0. A sum that gets high means
that values have been too high for long.

The sum depends on all earlier values, but what an hour does to it can be put in two
numbers: its total, and the lowest point of its running total. So hours are summed up in
parallel, and only those two numbers per hour are gone through in order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpulse.functions.columns import clean_measures, unpivot_params
from millpulse.operators.readings import READING_COLS, is_idle
from millpulse.plans.medians import exact_medians
from millpulse.plans.sequence import CHUNK, carry_last, chunk_window, time_chunk
from millpulse.session import ensure_checkpoint_dir

SPREAD_FACTOR = 1.4826  # from median deviation to standard deviation, for normal values
FARTHEST = 3.0  # spreads that a single value counts for at most
ALLOWANCE = 1.0  # spreads above the usual level that are no drift
ZERO = 1e-6
_KEYS = ["equipment_id", "param"]


def _excess(steps: DataFrame, alarm: float) -> DataFrame:
    """Add ``excess``, the sum after each row's ``step``, and ``_before``, the sum before it.

    ``steps`` has the rows of an hour, its ``CHUNK``, together. Only stretches of hours in which
    a sum reaches ``alarm`` are returned; each begins with a sum of 0."""
    inside = chunk_window(_KEYS, ["ts", "id"])
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    framed = steps.withColumn("_total", F.sum("step").over(so_far)).withColumn("_lowest", F.min("_total").over(so_far))

    def carry(hours: pd.DataFrame) -> pd.DataFrame:
        hours, carried, excess = hours.sort_values(CHUNK), [], 0.0
        for total, lowest in zip(hours["_total"], hours["_lowest"]):
            carried.append(excess)
            excess = total + max(excess, -lowest)
            excess = excess if excess >= ZERO else 0.0
        hours = hours.assign(_carried=carried)
        highest = (hours["_carried"] + hours["_top"]).combine(hours["_rise"], max)
        stretch = (hours["_carried"] == 0).cumsum()
        return hours.loc[highest.groupby(stretch).transform("max") >= alarm - ZERO, [*_KEYS, CHUNK, "_carried"]]

    hours = framed.groupBy(*_KEYS, CHUNK).agg(
        F.max_by("_total", F.struct("ts", "id")).alias("_total"), F.min("_lowest").alias("_lowest"),
        F.max("_total").alias("_top"), F.max(F.col("_total") - F.col("_lowest")).alias("_rise"))
    schema = framed.select(*_KEYS, CHUNK, F.lit(0.0).alias("_carried")).schema
    # One row per machine and hour, as the readings are dealt out.
    high = hours.groupBy(*_KEYS).applyInPandas(carry, schema).groupBy("equipment_id", CHUNK).agg(
        F.map_from_entries(F.collect_list(F.struct("param", "_carried"))).alias("_high"))
    excess = F.col("_total") + F.greatest(F.col("_carried"), -F.col("_lowest"))
    return (
        # Rounding keeps sums that are equal but for their last bits equal.
        framed.join(high, ["equipment_id", CHUNK]).withColumn("_carried", F.col("_high")[F.col("param")]).where("_carried is not null")
        .withColumn("excess", F.when(excess >= ZERO, F.round(excess, 9)).otherwise(0.0))
        .withColumn("_before", F.coalesce(F.lag("excess").over(inside), "_carried"))
    )


def find_slow_drifts(readings: DataFrame, params: Sequence[str] = ("temperature", "vibration"), alarm: float = 9.0) -> DataFrame:
    """Runs of values of a machine's parameter whose cumulative excess reaches ``alarm``, from the
    first value above 0 to the highest excess: when the alarm was due, number and mean of the
    values, and the usual level.

    Idle readings and missing values don't count. A parameter that hardly ever changes has no
    spread, and so no drifts."""
    ensure_checkpoint_dir(readings.sparkSession)
    used = clean_measures(readings.select(*READING_COLS)).where(~is_idle())
    values = unpivot_params(used, ["equipment_id", "ts", "id"], tuple(params)).where("value is not null")
    # Levels, one row per machine and parameter, go to the readings and not the other way round.
    usual = exact_medians(values, _KEYS, "value", "usual").checkpoint()
    far = values.join(F.broadcast(usual), _KEYS).select(*_KEYS, F.abs(F.col("value") - F.col("usual")).alias("_far"))
    levels = usual.join(exact_medians(far, _KEYS, "_far", "_spread"), _KEYS).where("_spread > 0").checkpoint()
    z = (F.col("value") - F.col("usual")) / (F.col("_spread") * SPREAD_FACTOR)
    # Readings are dealt out once, by machine and hour, before they are split up by parameter.
    dealt = used.select("equipment_id", "ts", "id", *params, time_chunk("ts").alias(CHUNK)).where(F.col(CHUNK).isNotNull()).repartition(
        "equipment_id", CHUNK)
    each = F.array(*[F.struct(F.lit(p).alias("param"), F.col(p).alias("value")) for p in params])
    steps = (
        dealt.select("equipment_id", CHUNK, "ts", "id", F.inline(each)).where("value is not null").join(F.broadcast(levels), _KEYS)
        .select(*_KEYS, CHUNK, "ts", "id", "value", (F.greatest(F.least(z, F.lit(FARTHEST)), F.lit(-FARTHEST)) - ALLOWANCE).alias("step"))
    )

    at = F.struct("ts", "id")
    above = _excess(steps, alarm).where("excess > 0").select(
        *_KEYS, "ts", "id", "value", "excess", F.when(F.col("_before") == 0, at).alias("_begin")).checkpoint()
    runs = carry_last(above, _KEYS, ["ts", "id"], time_chunk("ts"), "_begin", "_start").withColumn("_at", at)
    drifts = (
        runs.groupBy(*_KEYS, "_start")
        .agg(F.min(F.when(F.col("excess") >= alarm, F.col("ts"))).alias("alarm_ts"),
             F.min(F.struct((-F.col("excess")).alias("_by"), F.col("_at").alias("at"))).alias("_peak"))
        .where("alarm_ts is not null").select(*_KEYS, "_start", "alarm_ts", F.col("_peak.at").alias("_end"))
    )
    return (
        runs.select(*_KEYS, "_start", "_at", "value").join(drifts, [*_KEYS, "_start"]).where("_at <= _end")
        .groupBy(*_KEYS, "_start", "alarm_ts", "_end").agg(F.count("*").alias("n_readings"), F.avg("value").alias("avg_value"))
        .join(levels, _KEYS)
        .select(*_KEYS, F.col("_start.id").alias("start_id"), F.col("_start.ts").alias("start_ts"), "alarm_ts",
                F.col("_end.ts").alias("end_ts"), "n_readings", "avg_value", "usual")
    )
