"""Text expressions: ASCII trimming, Unicode stripping, splitting and blank tests."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C to U+001F.
_UNICODE_SPACE = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"


def trim_ascii(c: Column) -> Column:
    """Remove U+0020 spaces at both ends; tab, NBSP and U+3000 stay."""
    return F.trim(c)


def strip_unicode(c: Column) -> Column:
    """Remove every Unicode whitespace character at both ends."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def split_tokens(c: Column, sep: str = "/") -> Column:
    """Split at every literal ``sep`` and keep empty tokens (``'B/'`` gives ``B`` and ``''``)."""
    return F.split(c, re.escape(sep), -1)


def is_blank_or_null(c: Column) -> Column:
    """Null, or empty once its text form is trimmed of ASCII spaces."""
    return c.isNull() | (F.trim(c.cast("string")) == F.lit(""))
