"""Joins each row to the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.scan import neighbours, time_blocks


def join_as_of(left: DataFrame, right: DataFrame, on: tuple[str, str], max_age: int, keys: Sequence[str] = (), step: int | None = None) -> DataFrame:
    """``left`` with the columns of the latest row of ``right`` that is not later, and less than ``max_age`` older.

    ``on`` names both tables' times, whole numbers of one unit. Rows agree in ``keys``; without a
    match they keep nulls. ``right`` has one row for each key and time.

    A row of ``right`` holds from its time up to the next one. These spans are cut at multiples of
    ``step`` (``max_age`` by default), so the tables meet in an ordinary join by keys and step, in which
    each row of ``left`` finds at most one. ``left`` is never sorted, and a busy key is spread over
    its steps. ``step`` should be near the usual distance of rows in ``right``.
    """
    at, since = on
    step = step or max_age
    spans = neighbours(right.withColumn("_all", F.lit(0)), ["_all", *keys], since, [], time_blocks(since, step * 10_000), prev=False, nxt=True)
    until = F.least(F.coalesce(F.col(f"next_{since}"), F.col(since) + max_age), F.col(since) + max_age)
    spans = spans.withColumn("_until", until).drop(f"next_{since}", "_all")
    spans = spans.withColumn("_step", F.explode(F.sequence(F.floor(F.col(since) / step), F.floor((F.col("_until") - 1) / step))))
    l, r = left.withColumn("_step", F.floor(F.col(at) / step)).alias("l"), spans.alias("r")
    match = (F.col("l._step") == F.col("r._step")) & (F.col(f"l.{at}") >= F.col(f"r.{since}")) & (F.col(f"l.{at}") < F.col("r._until"))
    for key in keys:
        match &= F.col(f"l.{key}") == F.col(f"r.{key}")
    return l.join(r, match, "left").select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in right.columns if c not in keys])
