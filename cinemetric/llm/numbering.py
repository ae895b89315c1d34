"""Numbers rows in order without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import save_table


def numbered(rows: DataFrame, group: str, order: list[Column], path: str) -> DataFrame:
    """``rows`` with ``number``, counted from 0 within each ``group`` by ``order``, and the group's ``total``.

    The rows are sorted over all tasks by ranges of group and order, and written to ``path``. A
    row's number is then its place in its task's rows plus the group's rows in the tasks before,
    so only one count for each task and group is brought together. ``group`` is never null. Rows
    that tie take any order.
    """
    keys = [F.col(group), *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = save_table(ordered.withColumn("at", F.monotonically_increasing_id()), path).withColumn("task", F.shiftright("at", 33))
    whole = Window.partitionBy(group)
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        placed.groupBy(group, "task")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
        .select(group, "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("total"))
    )
    return placed.join(counts, [group, "task"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("number"), "total")
