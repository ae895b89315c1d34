"""Markers of the steps a job has finished, so that a later run goes on after the last one.

A step is committed by writing its marker after its tables are complete. A run that stops in
between leaves no marker, and the next one writes the step's tables again.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.session import save_table


def committed(spark: SparkSession, folder: str, schema: str) -> list[dict]:
    """Markers below ``folder`` in the order of their steps, one small row each; ``schema`` includes ``step``."""
    try:
        rows = spark.read.schema(schema).option("recursiveFileLookup", "true").json(f"{folder}/_commits").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r.asDict() for r in rows), key=lambda marker: marker["step"])


def commit(spark: SparkSession, folder: str, marker: dict) -> None:
    name = f"{folder}/_commits/{marker['step']:08d}"
    spark.createDataFrame([(json.dumps(marker),)], "value string").coalesce(1).write.mode("overwrite").text(name)


FILES_SCHEMA = "step bigint, last_file string"


def next_files(spark: SparkSession, folder: str, lines: DataFrame, steps: list[dict], max_files: int | None = None) -> tuple[DataFrame, str | None]:
    """Lines of the files that come after those of ``steps``, by name and at most ``max_files``, and the last one's name.

    ``steps`` are markers of ``FILES_SCHEMA``. The files' names are kept below ``folder``. The
    lines are picked by a range of names that reaches the scan. A file that sorts before one already
    applied is refused with an error, since results that were handed out would change.
    """
    name, names = F.col("file_name"), lines.select("file_name").distinct()
    applied_to = steps[-1]["last_file"] if steps else None
    if applied_to is not None:
        applied = spark.read.schema("file_name string").parquet(*[f"{folder}/files/{i:08d}" for i in range(1, len(steps) + 1)])
        late = names.where(name <= applied_to).join(applied, "file_name", "left_anti").agg(F.min("file_name")).first()[0]
        if late is not None:
            raise ValueError(f"file {late!r} sorts before {applied_to!r}, which was applied already")
        names, lines = names.where(name > applied_to), lines.where(name > applied_to)
    if max_files is not None:
        names = names.orderBy("file_name").limit(max_files)
    names = save_table(names, f"{folder}/files/{len(steps) + 1:08d}")
    last_file = names.agg(F.max("file_name")).first()[0]
    return (lines.limit(0), applied_to) if last_file is None else (lines.where(name <= last_file), last_file)
