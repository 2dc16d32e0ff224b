"""UTC date and hour helpers and weekday arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    least,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(timestamp) * SECONDS_PER_HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def _weekdays_through(day: Column | str) -> Column:
    """Count weekdays from the Monday before the Unix epoch through ``day``, inclusive."""
    days = unix_date(day) + _EPOCH_WEEKDAY
    return floor(days / 7) * 5 + least(pmod(days, 7) + 1, lit(5))


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` (exclusive) to ``end`` (inclusive)."""
    return (_weekdays_through(end) - _weekdays_through(start)).cast("int")


def add_weekdays(day: Column, count: Column) -> Column:
    """Add ``count`` weekdays to ``day``. A count of 0 returns ``day``, even on a weekend."""
    weekday_index = _weekdays_through(day) + count - 1
    epoch_days = floor(weekday_index / 5) * 7 + pmod(weekday_index, 5) - _EPOCH_WEEKDAY
    return when(count == 0, day).otherwise(date_from_unix_date(epoch_days.cast("int")))
