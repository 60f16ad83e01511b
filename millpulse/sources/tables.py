"""Reading the fleet tables.

A fleet folder holds one Parquet dataset per table, named ``<table>.parquet``
(``equipment.parquet``, ``sensor_readings.parquet``, ...). Reads are lazy, so
filters and column choices made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millpulse.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one fleet table from ``root``, projected onto its declared columns."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset that may not be there yet, which counts as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Fleet:
    """Lazy accessor for the tables of one fleet folder: ``Fleet(spark, root).equipment``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
