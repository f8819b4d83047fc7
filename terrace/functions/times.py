"""Event-time expressions. They use the session time zone, which jobs set to UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    to_date,
    trunc,
    unix_micros,
    when,
)

# Part-of-day labels and the hour boundaries between them.
PARTS_OF_DAY = ("morning", "afternoon", "evening")
AFTERNOON_START_HOUR = 12
EVENING_START_HOUR = 17


def part_of_day(timestamp: Column | str) -> Column:
    """Label a timestamp as morning (hours 0-11), afternoon (12-16) or evening (17-23 or null)."""
    morning, afternoon, evening = PARTS_OF_DAY
    hour = F.hour(timestamp)
    return (
        when(hour < AFTERNOON_START_HOUR, morning)
        .when(hour < EVENING_START_HOUR, afternoon)
        .otherwise(evening)
    )


def week_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(timestamp), "week")


def to_microseconds(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the timestamp's fixed-length bucket, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    bucket_size = lit(to_microseconds(length))
    return call_function("div", micros - pmod(micros, bucket_size), bucket_size)


def truncate_to_utc_second(timestamp: datetime | date | None = None) -> datetime:
    """Convert a timestamp (default: now) to UTC and truncate to seconds. Naive values are UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if not isinstance(timestamp, datetime):
        timestamp = datetime.combine(timestamp, time())
    utc_timestamp = (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
    return utc_timestamp.replace(microsecond=0)
