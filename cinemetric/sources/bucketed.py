"""Parquet folders whose rows are stored in buckets of a key, so that joins on it needn't shuffle them.

Spark keeps a table's buckets in its catalogue only. Here the folder is all that lasts: an external
table is registered just long enough to write or open the files, so a store can be opened by any session that knows
the number of buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def save_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``rows`` to ``path``, one file for each of the ``buckets`` of ``key``, sorted by it."""
    name = f"bucketed_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")  # external, so its files stay


def read_bucketed(spark: SparkSession, path: str, schema: str, key: str, buckets: int) -> DataFrame:
    """Open what :func:`save_bucketed` wrote with the same ``key`` and ``buckets``."""
    name = f"bucketed_{uuid.uuid4().hex}"
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{place}'")
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows
