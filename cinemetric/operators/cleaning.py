"""Cleaning operators: drop incomplete rows, fill text defaults, range and threshold filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.numbers import to_int_truncated

# Sentinel the catalogue uses for an unknown genre, country, director or original title.
UNKNOWN = "未知"
# Sentinel for a missing synopsis ("no synopsis").
NO_SUMMARY = "无简介"
# The text defaults the catalogue cleaning fills in for nulls, per column.
CATALOGUE_TEXT_DEFAULTS = {
    "genres": UNKNOWN,
    "countries": UNKNOWN,
    "directors": UNKNOWN,
    "summary": NO_SUMMARY,
    "original_title": UNKNOWN,
}
# Columns without which a catalogue row is useless, and the valid score range.
CATALOGUE_REQUIRED = ("year", "rating_score")
SCORE_RANGE = (0.0, 10.0)


def present(c: Column, numeric: bool) -> Column:
    """Neither null nor, for floating columns, NaN."""
    return c.isNotNull() & ~F.isnan(c) if numeric else c.isNotNull()


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is null or NaN; blank text stays."""
    return df.dropna(subset=list(cols))


def fill_defaults(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Replace nulls by a constant per column. Empty text is not filled."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot fill absent columns: {missing}")
    return df.fillna(dict(mapping))


def within(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep ``lo <= col <= hi``; null fails."""
    return df.filter(F.col(col).between(lo, hi))


def at_least(df: DataFrame, col: str, n) -> DataFrame:
    """Keep ``col >= n``; null fails."""
    return df.filter(F.col(col) >= n)


def exclude(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows equal to ``value`` and rows where ``col`` is null."""
    return df.filter(F.col(col) != F.lit(value))


def keep_clean_predicate(year: str = "year", score: str = "rating_score") -> Column:
    """The row test of catalogue cleaning, as one boolean column."""
    lo, hi = SCORE_RANGE
    return (
        present(F.col(year), True)
        & present(F.col(score), True)
        & F.col(score).between(lo, hi)
    )


def clean_catalogue(
    raw: DataFrame,
    defaults: Mapping[str, str] = CATALOGUE_TEXT_DEFAULTS,
    score_range: tuple[float, float] = SCORE_RANGE,
) -> DataFrame:
    """Keep rows with a year and a score in range, fill text defaults, make year an int.

    Columns keep their order. There is no deduplication, so repeated rows stay. The
    score test runs on the double column, so Parquet can push it into the scan.
    """
    lo, hi = score_range
    kept = require(raw, CATALOGUE_REQUIRED)
    kept = fill_defaults(kept, {k: v for k, v in defaults.items() if k in raw.columns})
    kept = within(kept, "rating_score", lo, hi)
    return kept.withColumn("year", to_int_truncated(F.col("year")))
