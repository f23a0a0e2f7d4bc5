"""Column expressions for naming hourly archives and selecting the hour to fetch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import add_months, concat, lit, substring_index, unix_date

from forgelens.functions.times import HOUR, hour_of_day, period_start, utc_date

# Archives are named by UTC date and hour. The hour is not zero-padded: 2024-03-01-5.json.gz
ARCHIVE_SUFFIX = ".json.gz"
ARCHIVE_GLOB = (
    "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]-{[0-9],[0-9][0-9]}" + ARCHIVE_SUFFIX
)


def _hour_number(day: Column, hour: Column) -> Column:
    return unix_date(day).cast("long") * 24 + hour


def lagged_hour(timestamp: Column | str, months: int = 1) -> Column:
    """Return the same UTC hour ``months`` earlier, clamping the day to the end of that month."""
    day = add_months(utc_date(timestamp), -months)
    return period_start(_hour_number(day, hour_of_day(timestamp)), HOUR)


def archive_name(timestamp: Column | str) -> Column:
    """Return the file name of the archive that covers a timestamp."""
    day = utc_date(timestamp).cast("string")
    return concat(
        day, lit("-"), hour_of_day(timestamp).cast("string"), lit(ARCHIVE_SUFFIX)
    )


def archive_hour_number(file_name: Column) -> Column:
    """Parse an archive file name into hours since the epoch."""
    day = substring_index(file_name, "-", 3).try_cast("date")
    hour = substring_index(substring_index(file_name, "-", -1), ".", 1).try_cast("int")
    return _hour_number(day, hour)
