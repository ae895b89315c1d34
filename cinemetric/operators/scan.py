"""Ordered scans that stay parallel when one partition key holds a large share of rows.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key in one task. The
helpers here cut each key's history into blocks of ``t``, run the window inside
``(key, block)``, and carry the state of earlier blocks in from a per-block summary
that has one row per (key, block). A hot key then spreads over many tasks, and only
its small summary is ordered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
GROUP = "_group"


def seq_blocks(df: DataFrame, order_col: str, rows_per_block: int) -> Column:
    """A block number that never decreases with ``order_col``, about ``rows_per_block`` rows each.

    Blocks are equal-width ranges, as wide as the density of rows between the 1st and the
    99th percentile asks for. A few values far off therefore get blocks of their own and do
    not widen those of the others. The figures come from one scalar subquery, evaluated
    once. Because the width follows the density of all rows, a key holding a share ``s`` of
    the rows puts about ``s * rows_per_block`` rows in each of its blocks.
    """
    x = F.col(order_col).cast("double")
    stats = df.agg(
        F.struct(
            F.percentile_approx(x, [0.01, 0.99], 1000).alias("p"),
            F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_block))).alias("n"),
        ).alias("s")
    ).scalar()
    low, high = stats["p"][0], stats["p"][1]
    width = F.greatest((high - low) / stats["n"], F.lit(1.0))
    return F.coalesce(F.floor((x - low) / width), F.lit(0))


def time_blocks(ts_col: str, block_size: int) -> Column:
    """Fixed-width blocks of a numeric column (e.g. lines of a file, which are dense)."""
    return F.floor(F.col(ts_col) / F.lit(block_size))


def _in_blocks(df: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """``df`` with its block and its keys as one struct.

    Structs are equal when the same fields are null, so a plain join on them keeps rows without
    a key, and needs no other partitioning than the window before it.
    """
    return df.withColumn(BLOCK, block).withColumn(GROUP, F.struct(*keys))


def _with_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    r, s = rows.alias("r"), summary.alias("s")
    return r.join(s, (F.col(f"r.{GROUP}") == F.col(f"s.{GROUP}")) & (F.col(f"r.{BLOCK}") == F.col(f"s.{BLOCK}")), "left")


def running_count(
    df: DataFrame, keys: Sequence[str], order_col: str, out: str, block: Column
) -> DataFrame:
    """Rows of the same ``keys`` with ``order_col`` at or before this row's (1, 2, ...).

    ``order_col`` must be unique within ``keys``.
    """
    rows = _in_blocks(df, keys, block)
    local = Window.partitionBy(GROUP, BLOCK).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("_local", F.count(F.lit(1)).over(local))
    before = Window.partitionBy(GROUP).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        _in_blocks(df, keys, block)
        .groupBy(GROUP, BLOCK)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_carry", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    cols = [F.col(f"r.{x}") for x in df.columns]
    return _with_summary(rows, carry).select(
        *cols, (F.col("r._local") + F.coalesce(F.col("s._carry"), F.lit(0))).alias(out)
    )


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    carry_cols: Sequence[str],
    block: Column,
    prev: bool = True,
    nxt: bool = False,
) -> DataFrame:
    """Add the previous and/or next row's ``order_col`` and ``carry_cols`` within ``keys``.

    Columns are named ``prev_<c>`` and ``next_<c>``; they are null at the ends.
    """
    tracked = [order_col, *carry_cols]
    rows = _in_blocks(df, keys, block)
    w = Window.partitionBy(GROUP, BLOCK).orderBy(order_col)
    for c in tracked:
        if prev:
            rows = rows.withColumn(f"_lp_{c}", F.lag(c).over(w))
        if nxt:
            rows = rows.withColumn(f"_ln_{c}", F.lead(c).over(w))
    ends = _in_blocks(df, keys, block).groupBy(GROUP, BLOCK).agg(
        F.min_by(F.struct(*tracked), F.col(order_col)).alias("_first"),
        F.max_by(F.struct(*tracked), F.col(order_col)).alias("_last"),
    )
    wb = Window.partitionBy(GROUP).orderBy(BLOCK)
    ends = ends.select(
        GROUP,
        BLOCK,
        F.lag("_last").over(wb).alias("_prev_last"),
        F.lead("_first").over(wb).alias("_next_first"),
    )
    joined = _with_summary(rows, ends)
    out = [F.col(f"r.{x}") for x in df.columns]
    # A row is first (last) in its block when the in-block lag (lead) of the order column
    # is null; only then does the neighbour come from the adjacent block.
    for c in tracked:
        if prev:
            first_in_block = F.col(f"r._lp_{order_col}").isNull()
            out.append(
                F.when(first_in_block, F.col(f"s._prev_last.{c}"))
                .otherwise(F.col(f"r._lp_{c}"))
                .alias(f"prev_{c}")
            )
        if nxt:
            last_in_block = F.col(f"r._ln_{order_col}").isNull()
            out.append(
                F.when(last_in_block, F.col(f"s._next_first.{c}"))
                .otherwise(F.col(f"r._ln_{c}"))
                .alias(f"next_{c}")
            )
    return joined.select(*out)
