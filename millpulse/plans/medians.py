"""Exact medians of groups of any size.

Spark's exact percentile keeps all distinct values of a group in one task. Here values are
first counted by parts of neighbouring values. The sizes of the parts tell which one holds
the median; only the values in it are then counted one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _part(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows. Values about 1 % apart differ in it."""
    # Logarithms of doubles lie between -745 and 710, so the sum is above 0.
    return F.coalesce(F.signum(value) * F.floor(F.log(F.abs(value)) * 100 + 100_000), F.lit(0.0))


def exact_medians(values: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """(keys, ``out``) with the median of ``value``, which isn't NULL or NaN; the mean of the
    middle two for an even number. ``values`` is computed twice, and the part that holds a
    group's median is told to every task."""
    parted = values.select(*keys, F.col(value).alias("_v"), _part(F.col(value)).alias("_part"))
    so_far = Window.partitionBy(*keys).orderBy("_part")
    parts = parted.groupBy(*keys, "_part").agg(F.count("*").alias("_n")).withColumns(
        {"_upto": F.sum("_n").over(so_far), "_all": F.sum("_n").over(Window.partitionBy(*keys))})
    middle = [F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1]  # places of the middle two
    held = [((place <= F.col("_upto")) & (place > F.col("_upto") - F.col("_n"))).cast("int") for place in middle]

    holding = parts.where(held[0] + held[1] > 0).select(*keys, "_part", "_all", (F.col("_upto") - F.col("_n")).alias("_before"))
    inside = Window.partitionBy(*keys, "_part").orderBy("_v")
    return (
        parted.join(F.broadcast(holding), [*keys, "_part"]).groupBy(*keys, "_part", "_all", "_before", "_v").agg(F.count("*").alias("_n"))
        .withColumn("_upto", F.col("_before") + F.sum("_n").over(inside))
        .groupBy(*keys).agg((F.sum(F.col("_v") * (held[0] + held[1])) / 2).alias(out))
    )
