"""Column expressions shared by the operators. All are built-in Spark expressions."""

from cinemetric.functions.text import (
    is_blank_or_null,
    split_tokens,
    strip_unicode,
    trim_ascii,
)
from cinemetric.functions.numbers import (
    canonical_long_text,
    is_decimal_text,
    is_integer_text,
    to_int_truncated,
)

__all__ = [
    "canonical_long_text",
    "is_blank_or_null",
    "is_decimal_text",
    "is_integer_text",
    "split_tokens",
    "strip_unicode",
    "to_int_truncated",
    "trim_ascii",
]
