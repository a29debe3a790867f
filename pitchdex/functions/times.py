"""Time bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def periods_since_epoch(timestamp: Column, period_micros: int) -> Column:
    """Count the whole periods of `period_micros` between the Unix epoch and a timestamp."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        periods_since_epoch(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")
