"""Finds where a series leaves its usual level and stays away, even if only by a little.

A cumulative sum adds up how far values lie beyond a slack, and starts over whenever it would fall below
zero. It equals the plain running total less that total's lowest value so far, and totals and
minima combine across blocks, so a long series is scanned by many tasks at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_excess(df: DataFrame, keys: Sequence[str], order_col: str, excess: str, block: Column) -> DataFrame:
    """``df`` with ``position`` in its series, ``lowest`` total so far (at most 0), and ``sum``, the total above it.

    ``lowest`` stays the same while ``sum`` is above 0, so it tells runs apart.
    """
    rows = df.withColumn("_block", block)
    upto = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_total", F.sum(excess).over(upto)).withColumn("_n", F.count(F.lit(1)).over(upto))
    rows = rows.withColumn("_low", F.min("_total").over(upto))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.groupBy(*keys, "_block")
        .agg(F.max_by(F.struct("_total", "_n", "_low"), order_col).alias("_end"))
        .withColumn("_total_before", F.coalesce(F.sum("_end._total").over(before), F.lit(0.0)))
        .withColumn("_n_before", F.coalesce(F.sum("_end._n").over(before), F.lit(0)))
        .withColumn("_low_before", F.least(F.min(F.col("_total_before") + F.col("_end._low")).over(before), F.lit(0.0)))
        .drop("_end")
    )
    total = F.col("_total_before") + F.col("_total")
    lowest = F.least("_low_before", F.col("_total_before") + F.col("_low"))
    return rows.join(carry, [*keys, "_block"]).select(*df.columns, (F.col("_n_before") + F.col("_n")).alias("position"), lowest.alias("lowest"), (total - lowest).alias("sum"))


def level_shifts(values: DataFrame, series: Sequence[str], order_col: str, value: str, block: Column, slack: float, limit: float) -> DataFrame:
    """Runs of each series in which the cumulative sum of its distance from its mean exceeds ``limit``.

    One row for each shift: ``direction`` (``up`` or ``down``), where it starts, is detected and is
    farthest from the usual level, and the mean distance from start to there. Each series has one value
    for each ``order_col``.
    """
    base = values.groupBy(*series).agg(F.avg(value).alias("_base"))
    directions = F.explode(F.array(*[F.struct(F.lit(name).alias("direction"), F.lit(way).alias("way")) for name, way in (("up", 1), ("down", -1))]))
    rows = values.join(base, [*series]).withColumn("_d", directions)
    rows = rows.select(*series, order_col, "_d.direction", "_d.way", (F.col("_d.way") * (F.col(value) - F.col("_base")) - slack).alias("excess"))
    summed = cumulative_excess(rows, [*series, "direction"], order_col, "excess", block).where("sum > 0")
    peak = F.max(F.struct("sum", (-F.col(order_col)).alias("before"), "position", "way"))
    runs = summed.groupBy(*series, "direction", "lowest").agg(
        F.min(order_col).alias("start"), F.min("position").alias("first"), F.min(F.when(F.col("sum") > limit, F.col(order_col))).alias("detected"), peak.alias("peak")
    )
    mean = F.col("peak.way") * (F.col("peak.sum") / (F.col("peak.position") - F.col("first") + 1) + slack)
    return runs.where("detected is not null").select(*series, "direction", "start", "detected", (-F.col("peak.before")).alias("end"), mean.alias("mean_shift"))
