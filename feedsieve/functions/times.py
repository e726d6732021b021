"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def make_utc_timestamp(day: date, hour: int = 0) -> Column:
    """Return a timestamp literal for the given UTC date and hour."""
    return lit(datetime.combine(day, time(hour), timezone.utc))


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as a ``yyyy-MM`` string."""
    return date_format(trunc(to_utc_date(timestamp), "month"), "yyyy-MM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving transitions."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))
