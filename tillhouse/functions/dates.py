"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(time_slot(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def format_compact_date(day: Column) -> Column:
    """Format a date as `YYYYMMDD` for use in file names."""
    return F.translate(day.cast("string"), "-", "")
