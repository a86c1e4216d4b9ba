"""Reading the input tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table as a DataFrame, read with its declared schema.

    Parquet keeps filters and column pruning at the scan, so callers select
    only what they need and Catalyst narrows the read.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
