"""Read the landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema.

    Columns are bound by name.  Spark would fill a column that the files lack with
    nulls, so the files' own schema is compared first and the lack is an error.
    """
    path = table_path(root, name)
    declared = spark.read.schema(TABLES[name]).parquet(path)
    missing = sorted(set(declared.columns) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return declared


class Inputs:
    """Lazy handles on the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
