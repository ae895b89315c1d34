"""Numeric parsing expressions that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The text form a 64-bit counter keeps: '0', or an optional '-', a digit 1-9, then digits.
CANONICAL_INTEGER_TEXT = r"^(0|-?[1-9][0-9]*)\z"


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_TEXT)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def to_int_truncated(c: Column) -> Column:
    """Whole number toward zero; null when the value is not a number or leaves the int range."""
    return c.try_cast("double").try_cast("int")


def canonical_long_text(c: Column) -> Column:
    """The value as a bigint when ``c`` is canonical 64-bit integer text, else null."""
    return F.when(c.rlike(CANONICAL_INTEGER_TEXT), c.try_cast("bigint"))
