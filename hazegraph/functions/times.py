"""Event-time helpers. Days and hours are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

_ZONED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def valid_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, returning null for any other text."""
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours are consecutive integers."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return F.timestamp_seconds(hour * SECONDS_PER_HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact signed duration from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def solar_hour(timestamp: Column | str, longitude: Column) -> Column:
    """Return `epoch_hour` in local time, assuming one time zone per 15 degrees of longitude."""
    return epoch_hour(timestamp) + F.floor(longitude / 15 + 0.5)


def hour_of_day(hour: Column) -> Column:
    """Return the hour of day (0 to 23) of an `epoch_hour` or `solar_hour`."""
    return F.pmod(hour, F.lit(24)).cast("int")


def is_weekend(hour: Column) -> Column:
    """Return whether an `epoch_hour` or `solar_hour` falls on a Saturday or Sunday."""
    return F.weekday(F.date_from_unix_date(F.floor(hour / 24).cast("int"))) >= 5
