"""Multi-valued tags: explode a separated string into one row per token."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.text import split_tokens, trim_ascii


def explode_tags(
    df: DataFrame,
    col: str,
    out: str,
    sep: str = "/",
    clean: Callable[[Column], Column] = trim_ascii,
) -> DataFrame:
    """One row per token of ``col`` in column ``out``, other columns kept.

    Repeated and empty tokens stay (a tag list is a bag). A null list gives no row.
    ``clean`` is applied to every token, ASCII trimming by default.
    """
    return df.withColumn(out, F.explode(F.transform(split_tokens(F.col(col), sep), clean)))
