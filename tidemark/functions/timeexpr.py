"""Exact integer time arithmetic on microsecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
          "hour": 3_600_000_000, "day": 86_400_000_000}


def micros(duration: str | int) -> int:
    """A duration in microseconds: an int is seconds, a string is like ``'5 seconds'``."""
    if isinstance(duration, int):
        return duration * 1_000_000
    value, unit = duration.split()
    return int(float(value) * _UNITS[unit.rstrip("s")])


def floor_div(value: Column, divisor: int) -> Column:
    """``floor(value / divisor)`` in exact 64-bit integer arithmetic (no double rounding)."""
    d = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, d), d)


def ts_micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def floor_to(ts: Column, duration: str | int) -> Column:
    """``ts`` rounded down to a multiple of ``duration`` since the epoch."""
    us = micros(duration)
    return F.timestamp_micros(floor_div(ts_micros(ts), us) * F.lit(us))


def plus(ts: Column, duration: str | int) -> Column:
    return F.timestamp_micros(ts_micros(ts) + F.lit(micros(duration)))


def diff_millis(later: Column, earlier: Column) -> Column:
    """Whole milliseconds between two timestamps (rounded down)."""
    return floor_div(ts_micros(later) - ts_micros(earlier), 1_000)
