"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def floor_timestamp(ts: Column, unit_seconds: int) -> Column:
    """Start of the UTC bucket of ``unit_seconds`` holding ``ts``, as a timestamp."""
    micros = F.unix_micros(ts)
    step = F.lit(unit_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def minute_start(ts: Column) -> Column:
    return floor_timestamp(ts, 60)


def hour_start(ts: Column) -> Column:
    return floor_timestamp(ts, 3600)


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Start of the bucket of ``unit_ms`` milliseconds holding epoch-ms ``ms``."""
    return ms - F.pmod(ms, F.lit(unit_ms))
