"""Parquet tables kept one file (or folder) per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: The seven order-processing tables used for cross-table profiling.
ORDER_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=ORDER_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
