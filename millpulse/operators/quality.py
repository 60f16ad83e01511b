"""Data-quality checks and column profiles.

Each check returns a DataFrame of violations, empty when the data is clean.
Counts per key are combined map-side before any join, so a hot key costs one
partial-aggregate row per task, not a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpulse.functions.columns import clean_measures, nan_to_null, unpivot_params, vector_ok
from millpulse.schemas import PARAMS


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_foreign_keys(links: Mapping[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Child keys with no parent row. ``links`` maps a child table name to
    ``(child, child_key, parent, parent_key)``; one row per child table and missing key
    with the number of child rows carrying it."""
    parts = []
    for name, (child, key, parent, pkey) in links.items():
        counts = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("child_key")).count()
        parents = parent.select(F.col(pkey).alias("child_key"))
        parts.append(
            counts.join(parents, "child_key", "left_anti")
            .select(F.lit(name).alias("child_table"), F.col("child_key").cast("long"),
                    F.col("count").alias("n_rows")))
    return _union(parts)


def check_constraints(tables: Mapping[str, tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """NOT NULL and primary-key violations. ``tables`` maps a table name to
    ``(df, key_column, not_null_columns)``; the key is NOT NULL too. One row per
    table and violated rule."""
    parts = []
    for name, (df, key, not_null) in tables.items():
        cols = list(dict.fromkeys([key, *not_null]))
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(f"not_null:{c}").alias("rule"),
                                  F.col(c).alias("violations")) for c in cols])
        parts.append(nulls.select(F.lit(name).alias("table_name"), F.inline(rows)))
        dup = (
            df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations"))
            .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations")
        )
        parts.append(dup)
    return _union(parts).where(F.col("violations") > 0)


def check_id_sequence(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Whether each table's ids run exactly from 1 to its row count."""
    parts = []
    for name, (df, col) in tables.items():
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.min(col).cast("long").alias("min_id"),
            F.max(col).cast("long").alias("max_id"),
            F.count_distinct(col).alias("n_distinct"),
        ))
    out = _union(parts)
    dense = (F.col("n_rows") == 0) | (
        (F.col("min_id") == 1) & (F.col("max_id") == F.col("n_rows"))
        & (F.col("n_distinct") == F.col("n_rows")))
    return out.withColumn("dense", dense)


def check_sensor_presence(readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """Readings whose present and missing sensors break their machine type's rules.
    Idle readings (all five measures 0) pass; other types are not checked."""
    types = equipment.select(F.col("id").alias("equipment_id"), "equipment_type")
    r = clean_measures(readings.select("id", "equipment_id", *PARAMS)).join(types, "equipment_id")
    t = F.col("equipment_type")
    rpm, pressure = F.col("rpm"), F.col("pressure")

    def zero_or_null(c: Column) -> Column:
        return c.isNull() | (c == 0)

    rule = (
        F.when((t == "cnc_lathe") & rpm.isNull(), F.lit("rpm_required"))
        .when((t == "cnc_lathe") & pressure.isNotNull(), F.lit("pressure_forbidden"))
        .when(t.isin("press", "injection_molder") & pressure.isNull(), F.lit("pressure_required"))
        .when(t.isin("press", "injection_molder") & rpm.isNotNull(), F.lit("rpm_forbidden"))
        .when((t == "welding_robot") & ~zero_or_null(rpm), F.lit("rpm_forbidden"))
        .when((t == "welding_robot") & ~zero_or_null(pressure), F.lit("pressure_forbidden"))
    )
    idle = reduce(lambda a, b: a & b, [F.coalesce(F.col(p) == 0, F.lit(False)) for p in PARAMS])
    return (
        r.where(~idle).withColumn("rule", rule).where(F.col("rule").isNotNull())
        .select("id", "equipment_id", "equipment_type", "rule")
    )


def diff_tables(left: DataFrame, right: DataFrame, ignore: Sequence[str] = ("id",)) -> DataFrame:
    """Multiset difference of two loads of a table, ignoring ``ignore`` columns and
    treating NaN as NULL and NULL as equal to NULL. One aggregation over both sides
    tagged +1 / -1, so no join on nullable columns is needed."""
    cols = [c for c in left.columns if c not in ignore]
    doubles = [f.name for f in left.schema.fields
               if f.name in cols and isinstance(f.dataType, (T.DoubleType, T.FloatType))]

    def side(df: DataFrame, sign: int) -> DataFrame:
        d = df.select(*cols).withColumns({c: nan_to_null(c) for c in doubles})
        return d.withColumn("_sign", F.lit(sign))

    net = (
        side(left, 1).unionByName(side(right, -1))
        .groupBy(*cols).agg(F.sum("_sign").alias("_net"))
        .where(F.col("_net") != 0)
    )
    return net.select(
        F.when(F.col("_net") > 0, F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        *cols, F.abs("_net").cast("long").alias("n"))


def check_embeddings(embeddings: DataFrame, logs: DataFrame, dim: int = 64) -> DataFrame:
    """Vector problems: 'missing' (reasoned log without vector), 'orphan' (vector
    without log), 'wrong_dim', 'nan' and 'zero'; one row per problem."""
    v = F.col("embedding")
    ids = embeddings.select("status_log_id")
    missing = (logs.where(F.col("reason").isNotNull()).select(F.col("id").alias("status_log_id"))
               .join(ids, "status_log_id", "left_anti").withColumn("problem", F.lit("missing")))
    orphan = (ids.join(logs.select(F.col("id").alias("status_log_id")), "status_log_id", "left_anti")
              .withColumn("problem", F.lit("orphan")))
    flags = F.array(
        F.when(F.size(v) != dim, F.lit("wrong_dim")),
        F.when(F.exists(v, lambda x: F.isnan(x)), F.lit("nan")),
        F.when(F.forall(v, lambda x: x == 0), F.lit("zero")),
    )
    shape = (embeddings.select("status_log_id", F.explode(F.array_compact(flags)).alias("problem")))
    return _union([missing, orphan, shape])


def _column_profile(df: DataFrame, field: T.StructField, rsd: float | None) -> DataFrame:
    """The profile of one column. Equal values are counted first, unless distinct values are
    only estimated, so each of them is looked at once."""
    is_double = isinstance(field.dataType, (T.DoubleType, T.FloatType))
    c, n = F.col("value"), F.col("_n")
    values = df.select(F.col(f"`{field.name}`").alias("value"))
    values = values.groupBy("value").agg(F.count("*").alias("_n")) if rsd is None else values.withColumn("_n", F.lit(1))
    distinct = F.count(c).alias("n_distinct") if rsd is None else F.approx_count_distinct(c, rsd).alias("approx_distinct")
    clean = nan_to_null(c) if is_double else c

    def rows(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, n)), F.lit(0)).cast("long")

    return values.agg(
        rows(F.lit(True)).alias("n_rows"), rows(c.isNull()).alias("n_null"),
        rows(F.isnan(c) if is_double else F.lit(False)).alias("n_nan"), distinct,
        F.min(clean).cast("string").alias("min_value"), F.max(clean).cast("string").alias("max_value"),
    ).select(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"), "*")


def profile_table(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per column: type, rows, NULLs, NaNs, distinct non-NULL values (NaN is
    one value; approximate with ``approx``), and min/max of real values as text.

    Every column is read and counted by itself, as counting the distinct values of all
    columns in one aggregate would multiply the rows by the number of columns."""
    return _union([_column_profile(df, f, rsd if approx else None) for f in df.schema.fields])


def approx_sensor_quantiles(readings: DataFrame, equipment: DataFrame,
                            quantiles: Sequence[float] = (0.5, 0.95, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each measure per machine type, day and parameter.
    ``percentile_approx`` merges bounded summaries, so no group is ever gathered."""
    types = equipment.select(F.col("id").alias("equipment_id"), "equipment_type")
    long = unpivot_params(clean_measures(readings.select("equipment_id", "ts", *PARAMS)),
                          ["equipment_id", "ts"])
    values = (long.where(F.col("value").isNotNull())
              .join(types, "equipment_id", "left")
              .withColumn("day", F.to_date("ts")))
    q = F.percentile_approx("value", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        values.groupBy("equipment_type", "day", "param")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("equipment_type", "day", "param", "n",
                *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
