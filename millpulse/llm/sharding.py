"""Shards along a Hilbert curve, so that files can be skipped by several columns at once.

Every metadata column is quantised into ranges with about equal numbers of rows. A
document's ranges are its cell in a grid, and the Hilbert curve visits all cells without
jumps, so a run of the curve spans few ranges of every column. Shards are such runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

BITS = 4  # per column: 16 ranges
SPREAD = 1024  # parts of a cell, so that a cell with very many rows is ranked by many tasks


def _hilbert_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """The position on the Hilbert curve of grid cells with ``bits`` bits per axis: undo the
    curve's reflections and swaps from the coarsest level down, then Gray-decode."""
    x = [c.astype(np.int64).copy() for c in cells]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ flip) >> level & 1)
    return index


def _as_number(df: DataFrame, name: str) -> Column:
    """A number that sorts like the column: numbers as they are, others by the first seven
    bytes of their text; NULL first."""
    c = F.col(f"`{name}`")
    if not isinstance(df.schema[name].dataType, NumericType):
        start = F.rpad(F.substring(F.hex(F.encode(c.cast("string"), "utf-8")), 1, 14), 14, "0")
        c = F.conv(start, 16, 10)
    return F.coalesce(c.cast("double"), F.lit(float("-inf")))


def hilbert_shards(docs: DataFrame, columns: list[str], shards: int = 40) -> DataFrame:
    """Order rows along a Hilbert curve through ``columns`` and cut them into ``shards`` runs
    whose row counts differ by at most one.

    Adds curve_index, shard (0 to shards - 1) and slot (place in the shard, gapless from 0);
    columns with these names are replaced. Within a cell, rows go by a hash of doc_id, then
    by doc_id. NULLs sort first in any column. Repeated rows each get a slot. With fewer
    rows than shards, some shards are empty. Columns can have any type that
    casts to text.
    """
    docs = docs.drop("curve_index", "shard", "slot")
    numbers = [_as_number(docs, c) for c in columns]
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = docs.select([F.percentile_approx(n, steps, 10_000).alias(f"c{i}") for i, n in enumerate(numbers)]).first()

    def cell(number: Column, at: list[float] | None) -> Column:
        return sum([(number > F.lit(x)).cast("int") for x in at or []], F.lit(0))

    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(_hilbert_index([cells[c].to_numpy() for c in cells], BITS))

    grid = F.struct(*[cell(n, cuts[i]).alias(f"c{i}") for i, n in enumerate(numbers)])
    placed = docs.withColumn("curve_index", curve(grid)).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))

    # Rows before every part: a table of at most 2 ** (BITS * columns) * SPREAD counts.
    parts = placed.groupBy("curve_index", "_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("curve_index").rowsBetween(Window.unboundedPreceding, -1)
    cells = parts.groupBy("curve_index").agg(F.sum("_n").alias("_all")).withColumn(
        "_before", F.coalesce(F.sum("_all").over(before), F.lit(0)))
    inside = Window.partitionBy("curve_index").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(
        cells, "curve_index").select("curve_index", "_part", (F.col("_before") + F.col("_inside")).alias("_first"))
    total = max(1, docs.count())

    row = F.row_number().over(Window.partitionBy("curve_index", "_part").orderBy("doc_id")) - 1
    return (
        placed.join(parts, ["curve_index", "_part"]).withColumn("_rank", F.col("_first") + row)
        .withColumn("shard", F.expr(f"cast(_rank * {shards} div {total} as int)"))
        .withColumn("slot", F.expr(f"_rank - (cast(shard as long) * {total} + {shards - 1}) div {shards}"))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "curve_index", "shard", "slot")
    )
