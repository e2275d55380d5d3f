"""Calendar and duration arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86_400

RFC_3339_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
"""JSON reader and writer options that preserve microsecond precision in timestamps."""


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a literal timestamp column."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - EPOCH)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_day(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date in `time_zone`, accounting for daylight saving time."""
    return utc_day(F.from_utc_timestamp(timestamp, time_zone))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week containing `timestamp`."""
    return F.trunc(utc_day(timestamp), "week")


def in_range(time_col: str, start_col: str, end_col: str) -> Column:
    """Check whether `start_col <= time_col < end_col`. A null bound is treated as unbounded."""
    at_or_after_start = F.isnull(start_col) | (F.col(time_col) >= F.col(start_col))
    return at_or_after_start & (F.isnull(end_col) | (F.col(time_col) < F.col(end_col)))
