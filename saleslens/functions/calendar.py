"""Date and time expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_subtract,
    unix_micros,
    unix_seconds,
)

from saleslens.functions.columns import ColumnOrName

MINUTE_SECONDS = 60
HOUR_SECONDS = 60 * MINUTE_SECONDS
DAY_SECONDS = 24 * HOUR_SECONDS

SECOND_MICROS = 1_000_000
MINUTE_MICROS = MINUTE_SECONDS * SECOND_MICROS
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS
DAY_MICROS = DAY_SECONDS * SECOND_MICROS

# Allowed lateness: how far a message may lag the latest timestamp before it counts as late.
LATENESS_MINUTES = 10

# Lossless timestamp format with microsecond precision and a UTC offset.
EXACT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its period."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR_SECONDS), 24).cast("int")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, or null on 64-bit overflow."""
    return try_subtract(unix_micros(end), unix_micros(start))


def add_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Add the given number of minutes to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + minutes * MINUTE_MICROS)
