"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, towards negative infinity."""
    return value - F.pmod(value, F.lit(step))


def utc_minute(timestamp: Column | str) -> Column:
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), MINUTE))


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), HOUR))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date in ``time_zone``, accounting for daylight saving time."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)
