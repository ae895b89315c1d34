"""Named Parquet tables below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_pattern(base_dir: str, name: str) -> str:
    """The path of the table as a pattern. A stream reads a single file by a pattern only, and a folder of files by either."""
    return f"{base_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``. Projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))
