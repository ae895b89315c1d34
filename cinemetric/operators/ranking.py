"""Ranking: numbered rows within groups, top-k per group, global top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Number rows from 1 within each group; tied rows get different numbers."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group.

    The rank is compared with a literal, so Spark plans a partial WindowGroupLimit
    before the shuffle: each map task keeps only its own top ``k`` of a hot group.
    """
    return rank_within(df, keys, order, name).filter(F.col(name) <= F.lit(k))


def top(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1 to ``k``.

    ``orderBy`` next to ``limit`` becomes TakeOrderedAndProject: every task keeps its
    own top ``k`` and only those reach the final merge, so there is no full sort.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
