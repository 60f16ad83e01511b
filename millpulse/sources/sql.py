"""Ad-hoc SQL over fleet tables with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None,
            views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run ``sql`` with named ``:markers`` bound to ``args`` as values.

    DataFrames in ``views`` are referenced in the text as ``{name}``; Spark
    substitutes them as subqueries, so no session-wide temp view is created.
    """
    return spark.sql(sql, args=dict(args) if args else None, **dict(views or {}))
