"""Running a stream to the end of its input and reading back what it wrote."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ID = "batch_id"
FOLD_EVERY = 32
# How a stored table is read as a stream: whole, whether it is one file or a folder of them.
WHOLE_TABLE = {"files": "*", "files_per_batch": None}


def read_stream(
    spark: SparkSession, schema: str, source_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Files in ``source_dir`` whose names match ``files``, as a stream, oldest first.

    Without ``files_per_batch`` a micro-batch takes all files that are there. That suits a stored
    table: its files may be equally old, and then come in no particular order.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", files)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_folder_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``out_dir/batch_id=<id>``.

    Overwriting the batch's own folder makes a retried batch idempotent.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform is not None else df
        out.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_ID}={batch_id}")

    return write


def run_until_caught_up(
    stream: DataFrame,
    write,
    checkpoint: str,
    output_mode: str = "update",
) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Every batch written so far, with its ``batch_id``."""
    return spark.read.schema(f"{schema}, {BATCH_ID} bigint").parquet(out_dir)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row each key had in the last micro-batch that emitted it."""
    cols = [c for c in changes.columns if c not in (*keys, BATCH_ID)]
    return changes.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col(BATCH_ID)).alias("_r")
    ).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def rows_since_fold(spark: SparkSession, out_dir: str, schema: str, before: int, fold_every: int = FOLD_EVERY) -> DataFrame:
    """What the micro-batches before ``before`` wrote, from the last one that wrote the whole state."""
    first = max(before - 1, 0) // fold_every * fold_every
    if not before:
        return spark.createDataFrame([], f"{schema}, {BATCH_ID} bigint")
    folders = [f"{out_dir}/{BATCH_ID}={i}" for i in range(first, before)]
    return spark.read.schema(f"{schema}, {BATCH_ID} bigint").option("basePath", out_dir).parquet(*folders)


def changed_rows_writer(out_dir: str, schema: str, keys: Sequence[str], fold_every: int = FOLD_EVERY):
    """A ``foreachBatch`` function that writes the changed rows of a table with ``keys``.

    Every ``fold_every``-th micro-batch writes all rows instead, so that reading the table never
    takes more than that many folders, however long the stream has run.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % fold_every == 0:
            earlier = rows_since_fold(df.sparkSession, out_dir, schema, batch_id, fold_every)
            df = latest_per_key(earlier.unionByName(df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))), keys)
        df.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_ID}={batch_id}")

    return write


def current_rows(spark: SparkSession, out_dir: str, schema: str, keys: Sequence[str], fold_every: int = FOLD_EVERY) -> DataFrame:
    """The table that :func:`changed_rows_writer` keeps, as of the last micro-batch."""
    written = read_batches(spark, out_dir, schema).inputFiles()
    newest = max(int(re.search(rf"{BATCH_ID}=(\d+)", name)[1]) for name in written)
    return latest_per_key(rows_since_fold(spark, out_dir, schema, newest + 1, fold_every), keys)
