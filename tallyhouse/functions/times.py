"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div_micros(micros: Column, period: int) -> Column:
    """Return the floor of `micros / period`, exact for any 64-bit value."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(period)), F.lit(period))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div_micros(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(
        floor_div_micros(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def format_month(date: Column | str) -> Column:
    """Format a date as year and month, e.g. `2024-03`."""
    return F.date_format(date, "yyyy-MM")


def format_utc_midnight(date: Column | str) -> Column:
    """Format a date for customers as midnight UTC, e.g. `2024-03-09T00:00:00Z`. The store records no time of day."""
    return F.date_format(date, "yyyy-MM-dd'T00:00:00Z'")
