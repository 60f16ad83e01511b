"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpulse.schemas import DEFAULT_COLOUR, PARAM_LABELS, PARAMS, STATUS_COLOURS

MICROS_PER_MINUTE = 60_000_000.0


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; NULL stays NULL and every other value, 0 included, is kept."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_measures(df: DataFrame, params: tuple[str, ...] = PARAMS) -> DataFrame:
    """Readings with NaN measures turned into NULL (unusable values, not zeros)."""
    return df.withColumns({p: nan_to_null(p) for p in params})


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Exact minutes from ``start`` to ``end``: microseconds / 60,000,000."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return micros.cast("double") / F.lit(MICROS_PER_MINUTE)


def map_lookup(mapping: Mapping[str, str], key: Column | str, default: Column | str | None = None) -> Column:
    """Look ``key`` up in a literal map; missing keys give ``default`` (a column or text)."""
    lit_map = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    found = F.try_element_at(lit_map, col_of(key))
    if default is None:
        return found
    fallback = F.lit(default) if isinstance(default, str) else default
    return F.coalesce(found, fallback)


def status_colour(status: Column | str) -> Column:
    """Dashboard colour of a status: running green, stopped gray, maintenance orange,
    fault red, anything else gray."""
    return map_lookup(STATUS_COLOURS, status, F.lit(DEFAULT_COLOUR))


def mapped_or_same(mapping: Mapping[str, str], c: Column | str) -> Column:
    """Translate known values through ``mapping``; pass other values through unchanged."""
    return map_lookup(mapping, c, col_of(c))


def param_label(param: Column | str) -> Column:
    """Display label with unit for a sensor parameter; unknown parameters show their name."""
    return map_lookup(PARAM_LABELS, param, col_of(param))


def unpivot_params(df: DataFrame, ids: list[str], params: tuple[str, ...] = PARAMS,
                   value: str = "value", keep_partitioning: bool = False) -> DataFrame:
    """One row per input row and parameter, NULL values kept (gaps stay visible).

    With ``keep_partitioning``, Spark still knows by which columns ``df`` was partitioned, so
    that windows and groups by them need no further shuffle. ``unpivot`` forgets it."""
    if keep_partitioning:
        return df.select(*ids, F.inline(F.array(*[F.struct(F.lit(p).alias("param"), F.col(p).alias(value)) for p in params])))
    return df.unpivot(ids, list(params), "param", value)


def band(value: Column | str, warning: Column | str, critical: Column | str) -> Column:
    """'critical' at or above critical, 'warning' at or above warning, else 'normal';
    NULL for a NULL value. Lower bounds are inclusive."""
    v, w, c = col_of(value), col_of(warning), col_of(critical)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v >= c, F.lit("critical"))
        .when(v >= w, F.lit("warning"))
        .otherwise(F.lit("normal"))
    )


def vector_ok(vec: Column | str, dim: int | None = None) -> Column:
    """True when a vector has no NaN element (and, if given, exactly ``dim`` elements)."""
    v = col_of(vec)
    ok = v.isNotNull() & ~F.exists(v, lambda x: F.isnan(x))
    if dim is not None:
        ok = ok & (F.size(v) == F.lit(dim))
    return ok


def vector_norm(vec: Column | str) -> Column:
    """Euclidean length in double precision."""
    v = col_of(vec)
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
