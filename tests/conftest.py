"""Shared fixtures: one local Spark session, the fleet folders and a DuckDB reader."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
# Python workers import the library from the repository checkout.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(REPO), *[p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]])
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

FLEET_TABLES = ["equipment", "sensor_readings", "status_logs", "status_log_embeddings",
                "production_counts", "reading_selections", "workbook_files", "sensor_limits",
                "search_queries", "retrieval_cases"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="millpulse-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("millpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    for t in FLEET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


def _norm(v):
    import datetime as dt

    import numpy as np
    import pandas as pd

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _key_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.9g}")
    if isinstance(v, tuple):
        return (2, str(tuple(_key_part(x) for x in v)))
    return (3, str(v))


def _sort_key(row):
    return tuple(_key_part(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel_or_sql, duck=None, ordered: bool = False):
    """The Spark result equals the DuckDB result: same columns, same rows (as a
    multiset, or in order when ``ordered``), floats within 1e-9."""
    got = spark_df.toPandas()
    want = duck.execute(duck_rel_or_sql).df() if duck is not None else duck_rel_or_sql
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False, name=None)]
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if not ordered:
        g.sort(key=_sort_key)
        w.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
