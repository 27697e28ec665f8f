"""Table layout: a folder holding one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; Parquet keeps column pruning and
    filter pushdown available to every job."""
    return spark.read.parquet(table_path(root, name))
