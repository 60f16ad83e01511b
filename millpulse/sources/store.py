"""A versioned folder of fleet tables with all-or-nothing replacement.

Parquet has no multi-table transactions, so a publish writes every new table
into a fresh version folder and only then writes that version's commit
marker. Readers resolve each table through the newest commit marker, so they
see either the old set of tables or the new one, never a mix, and a failed
publish leaves no trace readers can see. Tables not replaced by a publish keep
pointing at the version that last wrote them; nothing is copied or deleted.
Every version has one place for its marker, so of two publishers that started
from the same version, the second one fails instead of undoing the first. To
read several tables of one version while others publish, take a ``snapshot``.

Layout::

    <root>/v00000001-<token>/<table>/part-*.parquet
    <root>/commits/v00000001/part-*.parquet   # (version, table_name, location, stale)
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpulse.sources.tables import read_if_written

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("stale", T.BooleanType()),
])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def catalog(self) -> list[tuple[int, str, str, bool]]:
        """Rows of the newest commit: (version, table, location, stale). Small: one
        row per table."""
        commits = read_if_written(self.spark, f"{self.root}/commits/v*", COMMIT_SCHEMA)
        newest = commits.agg(F.max("version")).first()[0]
        if newest is None:
            return []
        rows = commits.where(F.col("version") == newest).collect()
        return [(r.version, r.table_name, r.location, bool(r.stale)) for r in rows]

    def snapshot(self) -> dict[str, DataFrame]:
        """All tables of the newest version, by name; later publishes don't change them."""
        return {table: self.spark.read.parquet(loc) for _, table, loc, _ in self.catalog()}

    def version(self) -> int:
        cat = self.catalog()
        return cat[0][0] if cat else 0

    def location(self, name: str) -> str:
        for _, table, loc, _ in self.catalog():
            if table == name:
                return loc
        raise KeyError(f"table {name!r} is not in {self.root}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def stale_tables(self) -> list[str]:
        return [t for _, t, _, stale in self.catalog() if stale]

    def publish(self, tables: Mapping[str, DataFrame], stale: tuple[str, ...] = (),
                sort_by: Mapping[str, tuple[str, ...]] | None = None) -> int:
        """Write ``tables`` as a new version and commit it; tables named in ``stale``
        stay readable but are flagged as needing a rebuild. Returns the version."""
        catalog = self.catalog()
        current = {t: (loc, s) for _, t, loc, s in catalog}
        version = (catalog[0][0] if catalog else 0) + 1
        # A unique suffix keeps a crashed, uncommitted attempt from blocking this one.
        vdir = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            keys = (sort_by or {}).get(name)
            out = df.sortWithinPartitions(*keys) if keys else df
            out.write.mode("errorifexists").parquet(f"{vdir}/{name}")
            current[name] = (f"{vdir}/{name}", False)
        for name in stale:
            if name in current:
                current[name] = (current[name][0], True)
        rows = [(version, t, loc, s) for t, (loc, s) in sorted(current.items())]
        marker = self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        marker.write.mode("errorifexists").parquet(f"{self.root}/commits/v{version:08d}")
        return version
