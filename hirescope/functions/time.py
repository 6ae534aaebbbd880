"""Conversions of Unix epochs to zone-less timestamps.

Epochs become UTC wall-clock ``TIMESTAMP_NTZ`` values by adding microseconds to the epoch origin,
which never consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude limits of the automatic unit rule: below 1e11 is seconds, below 1e14 milliseconds,
# anything larger microseconds.
SECONDS_LIMIT = 100_000_000_000
MILLIS_LIMIT = 100_000_000_000_000

_MICROS_PER_UNIT = {"s": 1_000_000, "ms": 1_000, "us": 1}


def epoch_unit(c: Column | str) -> Column:
    """'seconds', 'milliseconds' or 'microseconds' by magnitude; NULL for NULL."""
    v = F.abs(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(v < SECONDS_LIMIT, F.lit("seconds"))
        .when(v < MILLIS_LIMIT, F.lit("milliseconds"))
        .when(v.isNotNull(), F.lit("microseconds"))
    )


def epoch_micros(c: Column | str, unit: str = "auto") -> Column:
    """The epoch as microseconds since 1970-01-01, with the unit fixed or read from magnitude."""
    v = F.col(c) if isinstance(c, str) else c
    if unit == "auto":
        a = F.abs(v)
        return (
            F.when(a < SECONDS_LIMIT, v * _MICROS_PER_UNIT["s"])
            .when(a < MILLIS_LIMIT, v * _MICROS_PER_UNIT["ms"])
            .otherwise(v)
        )
    return v * _MICROS_PER_UNIT[unit]


def epoch_to_timestamp(c: Column | str, unit: str = "auto") -> Column:
    """Unix epoch → UTC wall-clock TIMESTAMP_NTZ, whatever the session time zone."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", epoch_micros(c, unit), origin)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` (timestamps), as a double."""
    lt = F.col(later) if isinstance(later, str) else later
    et = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", et, lt).cast("double") / 1_000_000.0
