"""Grouped counts and means, missing-value profiles, summary statistics, audits.

Each is a single ``agg`` so Spark runs it as one partial plus one final aggregation:
map-side combining absorbs a hot group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.functions.text import is_blank_or_null


def count_and_mean(
    df: DataFrame,
    keys: Sequence[str],
    measure: str = "rating_score",
    count_name: str = "movie_count",
    mean_name: str = "avg_rating",
    count_of: str | None = None,
) -> DataFrame:
    """Rows (or non-null ``count_of`` values) and the plain mean of ``measure`` per group."""
    counted = F.count(F.col(count_of)) if count_of else F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        counted.alias(count_name), F.avg(measure).alias(mean_name)
    )


def min_support(df: DataFrame, count_col: str, n: int) -> DataFrame:
    """Keep groups of at least ``n`` rows (a HAVING clause)."""
    return df.filter(F.col(count_col) >= n)


def _missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return is_blank_or_null(c)


def missing_counts(df: DataFrame) -> DataFrame:
    """One row with a bigint count of missing values per column, in column order.

    Floating columns count null and NaN; every other column counts null and text that
    is empty after trimming ASCII spaces. Empty input gives zeros.
    """
    return df.agg(
        *[
            F.count_if(_missing(F.col(f.name), f.dataType)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def summarize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One typed row per column: non-null count, mean, sample stddev, min and max as doubles.

    All statistics come from a single aggregation; the wide row is then unpivoted.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def audit(df: DataFrame, keep: Column) -> DataFrame:
    """Rows before, rows kept by ``keep`` and rows removed, in one scan."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(keep).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
