"""Date and time expressions, all independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

from airloom.functions.numbers import floor_div

# Durations in integer microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)

_ISO_WALL_CLOCK = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_ISO_COMPLETE = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?" + _ISO_OFFSET + "$"
_MINUTES_END = len("2000-01-01T00:00")


def period_index(timestamp: Column | str, period_micros: Column | int) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(index: Column, period_micros: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index * period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def between_micros(timestamp_col: str, start: int | None, end: int | None) -> Column:
    """Check whether a timestamp is in an inclusive range of Unix microseconds; None is unbounded.

    The column is compared with literals to allow predicate pushdown.
    """
    in_range = col(timestamp_col).isNotNull()
    if start is not None and start > _midnight_micros(dt.date.min):
        in_range &= col(timestamp_col) >= timestamp_micros(lit(start))
    if end is not None:
        in_range &= col(timestamp_col) <= timestamp_micros(lit(end))
    return in_range


def between_utc_dates(
    timestamp_col: str, start: dt.date | None, end: dt.date | None
) -> Column:
    """Check whether a timestamp is in an inclusive range of UTC dates; None is unbounded."""
    return between_micros(
        timestamp_col,
        start and _midnight_micros(start),
        end and _midnight_micros(end) + DAY - 1,
    )


def to_unix_micros(timestamp: dt.datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (timestamp.astimezone(dt.UTC) - _EPOCH) // dt.timedelta(microseconds=1)


def micros_to_date(micros: int) -> dt.date:
    """Convert Unix microseconds to a UTC date, clamped to the supported date range."""
    return dt.date.fromordinal(
        min(max(_EPOCH.toordinal() + micros // DAY, 1), dt.date.max.toordinal())
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or an offset. Anything else is null."""
    return _normalize_iso_timestamp(text).try_cast("timestamp_ltz")


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local time, ignoring any offset. Invalid input is null."""
    with_offset = coalesce(
        _normalize_iso_timestamp(text), _normalize_iso_timestamp(concat(text, lit("Z")))
    )
    return with_offset.try_cast("timestamp_ntz")


def _normalize_iso_timestamp(text: Column) -> Column:
    """Return ISO 8601 text with seconds and an offset, or null for looser formats casts accept."""
    with_seconds = regexp_replace(text, rf"^(.{{{_MINUTES_END}}})(?!:)", "$1:00")
    has_offset = text.rlike(f"^{_ISO_WALL_CLOCK}{_ISO_OFFSET}$")
    return when(text.rlike(_ISO_COMPLETE), text).when(has_offset, with_seconds)


def _midnight_micros(date: dt.date) -> int:
    return (date - _EPOCH.date()).days * DAY
