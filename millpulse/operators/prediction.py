"""Which machines are about to fault, learned from the fleet's past days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpulse.operators.limits import daily_band_counts
from millpulse.operators.reports import daily_operations_report
from millpulse.plans.ranking import in_order
from millpulse.schemas import PARAMS
from millpulse.session import ensure_checkpoint_dir

FEATURES = ["utilisation", "stops", "faults", *PARAMS]


def machine_days(equipment: DataFrame, logs: DataFrame, readings: DataFrame, limits: DataFrame,
                 first_day: dt.date, last_day: dt.date, as_of: dt.datetime) -> DataFrame:
    """One row per machine and day: utilisation, stops, faults, and per sensor the share of
    its values in the warning or critical band. What is missing is 0."""
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    inside = readings.where((F.col("ts") >= F.lit(dt.datetime.combine(first_day, dt.time()))) & (F.col("ts") < F.lit(end)))
    high = F.col("n_warning") + F.col("n_critical")
    shares = daily_band_counts(inside, equipment, limits).groupBy("equipment_id", "day").pivot("param", list(PARAMS)).agg(
        F.first(F.try_divide(high, F.col("n_normal") + high)))
    # Production and sensor means play no part; the optimiser leaves them out.
    days = daily_operations_report(equipment, logs, inside, None, first_day, last_day, as_of).select(
        "equipment_id", "day", "utilisation", "stops", "faults")
    return days.join(shares, ["equipment_id", "day"], "left").select(
        "equipment_id", "day", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def predict_faults(equipment: DataFrame, logs: DataFrame, readings: DataFrame, limits: DataFrame,
                   first_day: dt.date, last_day: dt.date, as_of: dt.datetime, penalty: float = 0.005) -> DataFrame:
    """Every machine's risk of a fault on the day after ``last_day``, highest first.

    A logistic regression learns from each day but the last whether the machine had a fault the
    day after. ``penalty`` times the squared weights is added to its mean loss. If the days
    before all ended alike, that is everyone's risk."""
    ensure_checkpoint_dir(equipment.sparkSession)
    following = F.lead("faults").over(Window.partitionBy("equipment_id").orderBy("day"))  # one machine's days are few
    days = machine_days(equipment, logs, readings, limits, first_day, last_day, as_of).withColumn(
        "label", (following > 0).cast("double")).checkpoint()
    past, today = days.where(F.col("day") < F.lit(last_day)), days.where(F.col("day") == F.lit(last_day))
    level = past.agg(F.min("label").alias("least"), F.max("label").alias("most"), *[F.struct(
        F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread"), (F.min(c) == F.max(c)).alias("constant")).alias(c) for c in FEATURES]).first()
    if level.least == level.most:
        risks = today.select("equipment_id", F.lit(level.least).alias("risk"))
    else:
        scaled = array_to_vector(F.array(*[
            F.lit(0.0) if level[c].constant else (F.col(c) - level[c].mean) / level[c].spread for c in FEATURES])).alias("features")
        # Spark halves the squared weights.
        model = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-14, maxIter=1000).fit(past.select(scaled, "label"))
        risks = model.transform(today.select("equipment_id", scaled)).select(
            "equipment_id", vector_to_array("probability")[1].alias("risk"))
    return in_order(risks.withColumnRenamed("equipment_id", "id").checkpoint(), [F.desc("risk"), F.col("id")], "rank").select(
        "id", "risk", "rank")
