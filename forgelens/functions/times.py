"""Date and time arithmetic in UTC.

Spark's built-in date functions use the session time zone. These helpers use epoch time instead,
so results are the same regardless of which session writes a table.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    get,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOURS_PER_WEEK = 7 * 24
MICROS_PER_SECOND = 1_000_000

# Ordered to match day_of_week_index, where Sunday is 1.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch, treating naive datetimes as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - EPOCH) // timedelta(microseconds=1)


def to_hour_number(dt: datetime) -> int:
    """Convert a datetime to whole hours since the epoch."""
    return to_micros(dt) // (HOUR * MICROS_PER_SECOND)


def timestamp_literal(value: datetime | int | None) -> Column:
    """Build a timestamp literal. Pass epoch microseconds for years outside the datetime range."""
    micros = to_micros(value) if isinstance(value, datetime) else value
    return timestamp_micros(lit(micros).cast("long"))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length from the epoch to ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(period: Column, seconds: int) -> Column:
    """Return the start timestamp of a period numbered by :func:`period_number`."""
    return timestamp_seconds(period.cast("long") * seconds)


def within_hours(timestamp_col: str, start_hour: int, end_hour: int) -> Column:
    """Check whether a timestamp is in the half-open epoch hour range ``[start_hour, end_hour)``."""
    start, end = (period_start(lit(hour), HOUR) for hour in (start_hour, end_hour))
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(period_number(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def day_of_week_index(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(utc_date(timestamp))


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return day_of_week_index(timestamp).isin(1, 7)


def day_of_week_name(index: Column) -> Column:
    """Return the three-letter English name for a day-of-week index."""
    return get(lit(list(DAY_NAMES)), index - 1)


def time_cell_label(day_name: Column | str, hour: Column | str) -> Column:
    """Return a heatmap cell label such as ``Mon 23``, or null if the event has no timestamp."""
    return concat(day_name, lit(" "), hour)
