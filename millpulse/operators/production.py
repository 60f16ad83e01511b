"""Production counts reported hourly by the machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_production(production: DataFrame) -> DataFrame:
    """Produced quantity per machine and calendar day: sum of non-NULL quantities
    (negative corrections included, NULL when all are NULL), report count and NULL count."""
    return (
        production.groupBy("equipment_id", F.to_date("ts").alias("day"))
        .agg(F.sum("quantity").cast("long").alias("quantity"),
             F.count("*").alias("n_reports"),
             F.count_if(F.col("quantity").isNull()).alias("n_null"))
    )
