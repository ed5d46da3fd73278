"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

from streamguard.settings import DELIVERY_INTERVAL


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal. Unlike a `datetime`, it cannot be misinterpreted in the system time zone."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Add `delta` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - pmod(value, lit(step))


def window_start(
    timestamp: Column | str, duration: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the start of the tumbling window containing `timestamp`, aligned to the epoch plus `offset`."""
    micros_since_origin = unix_micros(timestamp) - to_micros(offset)
    return timestamp_micros(
        floor_to_multiple(micros_since_origin, to_micros(duration)) + to_micros(offset)
    )


def floor_to_delivery(arrival_time: Column | str = "arrived_at") -> Column:
    """Round an arrival time down to the start of its delivery interval."""
    return window_start(arrival_time, DELIVERY_INTERVAL)


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC string such as `2025-01-31 23:02:00`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return date_format(
        timestamp_add("MICROSECOND", unix_micros(timestamp), epoch),
        "yyyy-MM-dd HH:mm:ss",
    )
