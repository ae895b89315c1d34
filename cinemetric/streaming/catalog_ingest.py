"""Ingest catalogue CSV deliveries as they land.

A delivery lands as a Parquet file of its CSV lines (file_name, line_no, line), each
landed file holding whole CSV files. Every micro-batch is parsed as in
:mod:`cinemetric.sources.catalog_csv`, its rows cleaned as the catalogue cleaning
does, and both the clean rows and the quarantined records are written to folders
keyed by batch id. The file source's checkpoint records which files are done, so a
restarted ingest resumes with no file lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.operators.cleaning import clean_catalogue
from cinemetric.sources.catalog_csv import CATALOGUE_SCHEMA, parsed_records, split_outcomes
from cinemetric.streaming.runner import BATCH_ID, run_until_caught_up

LINES_SCHEMA = "file_name string, line_no bigint, line string"
ROWS_SCHEMA = ", ".join(
    [f"{n} {'int' if n == 'year' else t}" for n, t in CATALOGUE_SCHEMA] + ["file_name string", "line_no bigint"]
)


def read_landing(spark: SparkSession, landing_dir: str, files: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", files)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def ingest_writer(out_dir: str):
    """``foreachBatch`` function: parse, clean, write rows and quarantine for the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/records/{BATCH_ID}={batch_id}"
        parsed_records(batch).write.mode("overwrite").parquet(folder)
        rows, malformed = split_outcomes(batch.sparkSession.read.parquet(folder))
        clean_catalogue(rows).write.mode("overwrite").parquet(f"{out_dir}/rows/{BATCH_ID}={batch_id}")
        malformed.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{BATCH_ID}={batch_id}")

    return write


def run_catalog_ingest(
    spark: SparkSession, landing_dir: str, work_dir: str, files: str = "*.parquet", files_per_batch: int = 1
) -> DataFrame:
    """Ingest everything landed so far (resuming from the checkpoint); return all clean rows."""
    stream = read_landing(spark, landing_dir, files, files_per_batch)
    run_until_caught_up(stream, ingest_writer(f"{work_dir}/out"), f"{work_dir}/checkpoint", "append")
    return spark.read.schema(f"{ROWS_SCHEMA}, {BATCH_ID} bigint").parquet(f"{work_dir}/out/rows").drop(BATCH_ID)
