"""Places and running totals over a whole table, without one task that sees every row.

The rows are range-partitioned by the order, so a row's place is its place in its
partition plus the rows of earlier partitions. Only one row per partition is ever
brought together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpulse.session import ensure_checkpoint_dir


def in_order(rows: DataFrame, order: Sequence[Column], place: str = "place",
             totals: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``place`` (from 1), each row's place in the order of the whole table.

    ``totals`` maps the name of a new column to a column to add up from the first row to
    this one. Rows that the order doesn't tell apart take neighbouring places. ``rows`` is
    computed twice, once to find the ranges, so checkpoint it first if it is expensive.
    """
    totals = dict(totals or {})
    ensure_checkpoint_dir(rows.sparkSession)
    at = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row in it
    placed = (
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at)
        .withColumns({"_part": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))})
        .checkpoint()
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"), *[F.sum(c).alias(f"_all_{t}") for t, c in totals.items()])
    before = parts.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                     for c in ("_n", *[f"_all_{t}" for t in totals])])
    inside = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.join(F.broadcast(before), "_part")
        .withColumns({t: F.col(f"_all_{t}_before") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for t, c in totals.items()})
        .withColumn(place, F.col("_at") + F.col("_n_before") + 1)
        .select(*[F.col(f"`{c}`") for c in rows.columns], place, *totals)
    )
