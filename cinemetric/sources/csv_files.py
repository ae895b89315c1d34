"""Catalogue CSV files on storage, read with Spark's CSV source.

Two dialects are offered. :func:`read_csv` is the plain reader: one record per line,
header row, inferred types; it splits across tasks but misreads quoted line breaks
and doubled quotes, and one ``NA`` makes a numeric column text. :func:`read_csv_quoted`
understands quoted line breaks and doubled quotes and treats missing-value tokens as
null, then infers types; a ``multiLine`` file is read by one task per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinemetric.sources.catalog_csv import MISSING_TOKENS, infer_and_cast

BOM = "﻿"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One record per line, header row; types inferred unless ``schema`` is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_quoted(
    spark: SparkSession, path: str, na_values: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Quoted line breaks and doubled quotes understood; ``na_values`` tokens are null.

    'NaN' stays a floating NaN where the column turns out numeric. A byte-order mark
    is removed from the first column name.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    missing = [t for t in na_values if t != "NaN"]
    cleaned = raw.select(
        *[F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`")).alias(c.lstrip(BOM)) for c in raw.columns]
    )
    return infer_and_cast(cleaned)
