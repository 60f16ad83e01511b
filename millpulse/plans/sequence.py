"""Ordered per-key computations that stay parallel when one key is hot.

A window partitioned only by machine puts every row of the busiest machine into
one task. The helpers here cut each key's ordered sequence into chunks (a time
bucket such as the hour of ``ts``, or a fixed-width range of arrival ids) and
partition the window by ``(key, chunk)`` instead:

* ``with_halo`` copies the last rows of earlier chunks and the first rows of
  later chunks into each chunk, so bounded look-back and look-ahead windows
  (``lag``, ``lead``, ``rowsBetween(-n, 0)``) give the same answer as a window
  over the whole key.
* ``carry_last`` and ``carry_max`` are prefix scans: each chunk is summarised
  to one row, the summaries are scanned per key (a table with one row per
  non-empty chunk, far smaller than the data), and the carried value is folded
  into the in-chunk scan.

* ``in_force`` is an as-of join: it gives every row the state that the last change
  before it left, by carrying changes along the merged sequence of both tables.
* ``overlaps`` finds where the time ranges of two tables overlap, in the same way.
* ``flagged_runs`` finds the maximal runs of rows with a flag. Every chunk sums up its
  own runs, and runs that cross from one chunk to the next are joined afterwards.

Chunk boundaries must be monotone in the ordering: every row of chunk ``c``
orders before every row of chunk ``c' > c``. ``time_chunk`` on the first
ordering column and ``id_chunk`` on an id ordering both satisfy this.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
ROLE = "_role"  # -1 halo before the chunk, 0 the chunk's own row, 1 halo after


def time_chunk(ts: str, unit: str = "hour") -> Column:
    """Chunk key: ``ts`` truncated to ``unit`` ('hour', 'day', ...), zone-free."""
    return F.date_trunc(unit, F.col(ts))


def id_chunk(id_col: str, width: int = 1 << 20) -> Column:
    """Chunk key: id range of ``width`` ids; unique ids bound a chunk to ``width`` rows."""
    return F.floor(F.col(id_col) / F.lit(width))


def _ordered(order: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def chunk_window(keys: Sequence[str], order: Sequence[str]):
    """Window over one chunk of one key, in sequence order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(*_ordered(order))


def _edge_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               payload: Sequence[str], n: int, last: bool) -> DataFrame:
    """Per (key, chunk): the first or last ``n`` rows as one sorted array."""
    w = Window.partitionBy(*keys, CHUNK).orderBy(*_ordered(order, descending=last))
    fields = list(order) + [c for c in payload if c not in order]
    return (
        df.withColumn("_edge_rn", F.row_number().over(w))
        .where(F.col("_edge_rn") <= n)
        .groupBy(*keys, CHUNK)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_rows"))
    )


def with_halo(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
              payload: Sequence[str], before: int = 0, after: int = 0) -> DataFrame:
    """Add ``_chunk`` and ``_role`` and the halo rows around every chunk.

    After this, any window over ``chunk_window(keys, order)`` that looks at most
    ``before`` rows back and ``after`` rows ahead sees the same rows as a window
    over the whole key. Keep rows with ``_role == 0`` afterwards. Only ``keys``,
    ``order`` and ``payload`` columns survive.
    """
    cols = list(dict.fromkeys([*keys, *order, *payload]))
    base = df.select(*cols).withColumn(CHUNK, chunk)
    parts = [base.withColumn(ROLE, F.lit(0))]
    fields = list(order) + [c for c in payload if c not in order]

    def spread(rows: DataFrame, frame: tuple[int, int], n: int, role: int) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(*frame)
        gathered = F.sort_array(F.flatten(F.collect_list("_rows").over(w)))
        if role < 0:
            start = F.greatest(F.size("_h") - F.lit(n - 1), F.lit(1))
            picked = F.slice("_h", start, n)
        else:
            picked = F.slice("_h", 1, n)
        return (
            rows.withColumn("_h", gathered)
            .select(*keys, CHUNK, F.explode(picked).alias("_r"))
            .select(*keys, CHUNK, *[F.col("_r")[f].alias(f) for f in fields])
            .withColumn(ROLE, F.lit(role))
        )

    if before > 0:
        tails = _edge_rows(base, keys, order, payload, before, last=True)
        parts.append(spread(tails, (-before, -1), before, -1))
    if after > 0:
        heads = _edge_rows(base, keys, order, payload, after, last=False)
        parts.append(spread(heads, (1, after), after, 1))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
               value: str, out: str) -> DataFrame:
    """``out`` = last non-NULL ``value`` at or before each row, per key, in order."""
    return carry_each(df, keys, order, chunk, {out: value})


def carry_each(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
               values: Mapping[str, str]) -> DataFrame:
    """``carry_last`` for several columns at once; ``values`` maps each new column to its value.

    What earlier chunks left is told to each chunk in a first row of its own, so the rows are
    dealt out and sorted only once. They keep ``_chunk`` and stay in this order."""
    base = df.withColumn(CHUNK, chunk)
    ordkey = F.struct(*order)
    known = list(dict.fromkeys(values.values()))
    left = base.where(" or ".join(f"`{v}` is not null" for v in known)).groupBy(*keys, CHUNK).agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), ordkey)).alias(v) for v in known])
    # Every chunk gets a summary row (NULL when it has no value), so chunks
    # without a value of their own still receive the carried one.
    summary = base.select(*keys, CHUNK).distinct().join(left, [*keys, CHUNK], "left")
    w = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    told = summary.where(" and ".join(f"`{k}` is not null" for k in [*keys, CHUNK])).select(
        *keys, CHUNK, F.lit(True).alias("_told"), *[F.last(v, ignorenulls=True).over(w).alias(v) for v in known])
    so_far = chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        # Without a place in the order, the told row comes first.
        base.unionByName(told, allowMissingColumns=True)
        .withColumns({out: F.last(v, ignorenulls=True).over(so_far) for out, v in values.items()})
        .where("_told is null").drop("_told")
    )


def carry_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
              value: str, out: str) -> DataFrame:
    """``out`` = maximum ``value`` over the rows strictly before each row, per key."""
    base = df.withColumn(CHUNK, chunk)
    within = F.max(value).over(
        chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, -1))
    summary = base.groupBy(*keys, CHUNK).agg(F.max(value).alias("_chunk_max"))
    w = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, CHUNK, F.max("_chunk_max").over(w).alias("_carried"))
    return (
        base.withColumn(out, within)
        .join(carried, [*keys, CHUNK], "left")
        .withColumn(out, F.greatest(F.col(out), F.col("_carried")))
        .drop("_carried", CHUNK)
    )


def in_force(rows: DataFrame, changes: DataFrame, keys: Sequence[str], ts: str, change_order: Sequence[str],
             state: Sequence[str], chunk_unit: str = "hour") -> DataFrame:
    """Add the columns ``state`` of the last change of the same key at or before each row's
    ``ts``; NULL before the first one. Of changes at the same time, the last by
    ``change_order`` counts."""
    seq = [f"_seq{i}" for i in range(len(change_order))]
    own = [c for c in rows.columns if c not in (*keys, ts)]
    merged = (
        changes.select(*keys, ts, F.lit(0).alias("_row"), *[F.col(c).alias(s) for c, s in zip(change_order, seq)],
                       F.struct(*state).alias("_state"))
        .unionByName(rows.select(*keys, ts, F.lit(1).alias("_row"), F.struct(*own).alias("_own")), allowMissingColumns=True)
    )
    carried = carry_last(merged, keys, [ts, "_row", *seq], time_chunk(ts, chunk_unit), "_state", "_found")
    return carried.where("_row = 1").select(
        *[F.col("_own")[c].alias(c) if c in own else c for c in rows.columns], *[F.col("_found")[c].alias(c) for c in state])


def overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every overlap [``start_ts``, ``end_ts``) of a range in ``left`` with one in ``right``, with
    the other columns of ``left``. On either side, the ranges of a key don't overlap each other.

    An overlap begins where the later of its two ranges does. So one pass over the starts of
    both sides finds all of them, and no range is paired with all others of its day."""
    sides = [t.where("end_ts > start_ts").select(*keys, "start_ts", F.struct(*[c for c in t.columns if c not in (*keys, "start_ts")]).alias(side))
             for t, side in ((left, "_left"), (right.select(*keys, "start_ts", "end_ts"), "_right"))]
    found = carry_each(sides[0].unionByName(sides[1], allowMissingColumns=True), keys, ["start_ts"], time_chunk("start_ts"),
                       {"_l": "_left", "_r": "_right"})
    others = [c for c in left.columns if c not in (*keys, "start_ts", "end_ts")]
    return (
        found.where("_l is not null and _r is not null")
        .select(*keys, "start_ts", F.least("_l.end_ts", "_r.end_ts").alias("end_ts"), *[F.col("_l")[c].alias(c) for c in others])
        .where("end_ts > start_ts")
    )


def flagged_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, flag: Column,
                 highest: Mapping[str, Column] | None = None) -> DataFrame:
    """Maximal runs of consecutive rows with ``flag``, per key and in order: ``first`` and
    ``last`` (the order columns of a run's ends), ``n_rows``, and the maximum over the run of
    every column in ``highest``. A NULL flag ends a run."""
    highest = dict(highest or {})
    w = chunk_window(keys, order)
    on = F.coalesce(F.col("_on"), F.lit(False))
    place = F.struct(*order)
    marked = (
        df.select(*keys, *order, chunk.alias(CHUNK), flag.alias("_on"), *[c.alias(name) for name, c in highest.items()])
        .withColumn("_starts", (on & ~F.coalesce(F.lag(on).over(w), F.lit(False))).cast("int"))
        .withColumn("_run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        # Of the rows without the flag, only those at the ends of a chunk tell whether a run goes on.
        .withColumn("_edge", F.lag(on).over(w).isNull() | F.lead(on).over(w).isNull()).where(on | F.col("_edge"))
    )
    # Run 0 is what comes before a chunk's first run; every other one ends with the rows up to the next.
    parts = marked.groupBy(*keys, CHUNK, "_run").agg(
        F.min(F.when(on, place)).alias("first"), F.max(F.when(on, place)).alias("last"), F.count_if(on).alias("n_rows"),
        F.bool_and(on).alias("_open"), F.min(place).alias("_begin"), *[F.max(F.when(on, F.col(c))).alias(c) for c in highest])
    # One row per chunk and run: a part goes on with a run that reached the end of the chunk before.
    along = Window.partitionBy(*keys).orderBy("_begin")
    goes_on = F.coalesce(F.lag("_open").over(along), F.lit(False)) & (F.lag(CHUNK).over(along) != F.col(CHUNK)) & (F.col("_run") == 1)
    return (
        parts.withColumn("_new", (~goes_on).cast("int"))
        .withColumn("_id", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("n_rows > 0").groupBy(*keys, "_id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_rows").alias("n_rows"),
             *[F.max(c).alias(c) for c in highest])
        .drop("_id")
    )
