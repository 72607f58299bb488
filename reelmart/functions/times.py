"""Strict date and timestamp parsing, independent of the session time zone and ANSI mode.

Spark's casts accept far more than ISO-8601 (`2026`, `2026-3-1`, padded strings), so the format is
validated first and the cast only has to reject out-of-range dates and times.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"T\d\d:\d\d:\d\d(\.\d+)?"
UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

# `to_json` options that serialize timestamps in UTC with microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time(), UTC)


def parse_date(text: Column | str) -> Column:
    """Parse a date in exactly `yyyy-MM-dd` format. Return null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_local_date(text: Column | str) -> Column:
    """Parse the local date of an ISO-8601 timestamp, which may differ from the UTC date if it has an offset.

    Raw partitions, both fact tables and all daily reports use this date so that they stay consistent.
    """
    return parse_date(substring(text, 1, 10))


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if it is invalid."""
    text = as_column(text)
    with_offset = when(
        text.rlike(rf"^{DATE_PATTERN}{TIME_PATTERN}{UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"^{DATE_PATTERN}{TIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp_ltz")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_microseconds(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def truncate_to_minute(timestamp: Column | str) -> Column:
    return timestamp_seconds(time_bucket(timestamp, timedelta(minutes=1)) * 60)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. `to_date` would use the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour_of_week(timestamp: Column | str) -> Column:
    """Return the UTC hour of the week, from 0 (Monday 00:00) to 167.

    The three-day offset accounts for the Unix epoch falling on a Thursday.
    """
    return pmod(time_bucket(timestamp, timedelta(hours=1)) + 3 * 24, lit(7 * 24)).cast(
        "int"
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")
