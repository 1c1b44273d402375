"""UTC date and hour expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_day_start(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return _truncate_timestamp(instant, _SECONDS_PER_DAY)


def utc_hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return _truncate_timestamp(instant, _SECONDS_PER_HOUR)


def _truncate_timestamp(instant: Column, seconds: int) -> Column:
    return timestamp_seconds(floor(unix_seconds(instant) / seconds) * seconds)
