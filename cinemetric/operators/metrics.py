"""Labelled time series: counter rates and instant values on an evaluation grid.

A series is one combination of label values; samples carry ``ts_ms`` (epoch ms) and
``value``. Evaluation times ``T`` are the multiples of ``step_ms``. Both operators
reduce each series in time first (needing only the previous or next sample, which the
blocked scan supplies) and emit one row per series and ``T``, so cross-series
aggregates are ordinary partial-then-final aggregations on ``(labels, T)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.scan import neighbours, seq_blocks

STEP_MS = 15_000
RANGE_MS = 60_000
LOOKBACK_MS = 300_000
BYTES_PER_MIB = 1_048_576
ROWS_PER_BLOCK = 1 << 20


def with_empty_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """An absent label equals the empty string: replace nulls in ``labels`` by ''."""
    return df.fillna({c: "" for c in labels})


def select_series(df: DataFrame, eq: dict[str, str] | None = None, ne: dict[str, str] | None = None) -> DataFrame:
    """Keep series whose labels match every ``=`` and ``!=`` matcher; an absent label is ''.

    Matchers are written as plain comparisons where that means the same thing, so
    Parquet can skip row groups: ``label = 'x'`` (null never equals a non-empty value)
    and ``label IS NOT NULL AND label != ''`` for ``!= ''``.
    """
    cond = F.lit(True)
    for k, v in (eq or {}).items():
        c = F.col(k)
        cond = cond & ((c == F.lit(v)) if v != "" else (c.isNull() | (c == F.lit(""))))
    for k, v in (ne or {}).items():
        c = F.col(k)
        cond = cond & ((c.isNotNull() & (c != F.lit(""))) if v == "" else (c.isNull() | (c != F.lit(v))))
    return df.filter(cond)


def distinct_samples(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One sample per series and timestamp: repeated rows of a scrape count once."""
    return df.dropDuplicates([*labels, "ts_ms"])


def _grid_from(ts: Column, step_ms: int) -> Column:
    """First evaluation time at or after ``ts``."""
    return F.ceil(ts / F.lit(step_ms)).cast("long") * F.lit(step_ms)


def counter_rate(
    samples: DataFrame,
    labels: Sequence[str],
    range_ms: int = RANGE_MS,
    step_ms: int = STEP_MS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Per-second increase of each counter series over ``(T - range_ms, T]`` at every ``T``.

    The increase sums consecutive differences, taking the later value alone when it
    drops (a counter reset); it is divided by the seconds between the first and last
    sample of the range, without extrapolation. Ranges with fewer than two samples give
    no row; NaN samples are ignored.

    Blocks are sized by a plain scan of ``samples``. Each sample's difference to its
    predecessor is computed once; the sample is then
    assigned to the ``range_ms / step_ms`` evaluation times whose range holds it, and
    a partial aggregation per (series, T) sums the differences, leaving out the first
    sample's own difference, whose predecessor lies before the range.
    """
    s = distinct_samples(samples, labels).filter(~F.isnan("value"))
    s = neighbours(s, labels, "ts_ms", ["value"], seq_blocks(samples, "ts_ms", rows_per_block))
    delta = F.when(F.col("value") < F.col("prev_value"), F.col("value")).otherwise(
        F.col("value") - F.col("prev_value")
    )
    t = F.explode(
        F.sequence(_grid_from(F.col("ts_ms"), step_ms), F.col("ts_ms") + F.lit(range_ms - 1), F.lit(step_ms))
    )
    s = s.select(*labels, "ts_ms", delta.alias("delta"), t.alias("T"))
    agg = s.groupBy(*labels, "T").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts_ms").alias("first_ts"),
        F.max("ts_ms").alias("last_ts"),
        F.sum(F.coalesce(F.col("delta"), F.lit(0.0))).alias("total"),
        F.min_by(F.coalesce(F.col("delta"), F.lit(0.0)), F.col("ts_ms")).alias("first_delta"),
    )
    return agg.filter(F.col("n") >= 2).select(
        *labels,
        F.col("T").alias("ts_ms"),
        (
            (F.col("total") - F.col("first_delta"))
            / ((F.col("last_ts") - F.col("first_ts")) / F.lit(1000.0))
        ).alias("rate"),
    )


def instant_values(
    samples: DataFrame,
    labels: Sequence[str],
    lookback_ms: int = LOOKBACK_MS,
    step_ms: int = STEP_MS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Latest sample of each series at every ``T`` within ``lookback_ms``; NaN marks it stale.

    A sample answers every ``T`` from its own time up to, not including, the next
    sample or ``ts + lookback_ms``, whichever comes first; a NaN sample answers none.
    At most ``lookback_ms / step_ms`` rows are generated per sample.
    """
    s = distinct_samples(samples, labels)
    s = neighbours(s, labels, "ts_ms", [], seq_blocks(samples, "ts_ms", rows_per_block), prev=False, nxt=True)
    end = F.least(
        F.coalesce(F.col("next_ts_ms"), F.col("ts_ms") + F.lit(lookback_ms)),
        F.col("ts_ms") + F.lit(lookback_ms),
    )
    first_t = _grid_from(F.col("ts_ms"), step_ms)
    last_t = F.floor((end - F.lit(1)) / F.lit(step_ms)).cast("long") * F.lit(step_ms)
    live = s.filter(~F.isnan("value")).select(*labels, "value", first_t.alias("_a"), last_t.alias("_b"))
    live = live.filter(F.col("_a") <= F.col("_b"))
    return live.select(
        *labels,
        F.explode(F.sequence("_a", "_b", F.lit(step_ms))).alias("ts_ms"),
        "value",
    )


def aggregate_by(df: DataFrame, labels: Sequence[str], fn: str, col: str = "value", out: str = "value") -> DataFrame:
    """``avg`` or ``sum`` across series at each evaluation time; other labels are dropped."""
    f = {"avg": F.avg, "sum": F.sum, "max": F.max, "min": F.min}[fn]
    return df.groupBy(*labels, "ts_ms").agg(f(col).alias(out))
