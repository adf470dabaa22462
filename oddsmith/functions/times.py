"""Helpers for ``timestamp_ntz`` values, treated as UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from oddsmith.functions.sql import literal

WEEK = timedelta(weeks=1)
MICROSECOND = timedelta(microseconds=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_TIMESTAMP_PATTERN = literal(
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_timestamp(text: str) -> str:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, or null if invalid."""
    return f"IF({text} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text} AS timestamp_ntz), NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"CAST({timestamp} AS date)"


def start_of_week(timestamp: str) -> str:
    """Return the date of the Monday that starts the timestamp's week."""
    return f"trunc({utc_date(timestamp)}, 'week')"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"bigint(CAST({end} - {start} AS decimal(18, 6)) * 1000000)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return f"double(CAST({end} - {start} AS decimal(18, 6)))"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(literal(_EPOCH), timestamp)


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return f"({literal(_EPOCH)} + {micros} * {literal(MICROSECOND)})"


def datetime_to_micros(dt: datetime) -> int:
    """Convert a Python datetime to epoch microseconds, consistent with :func:`epoch_micros`."""
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH) // MICROSECOND


def is_stale(created_at: str, used_at: str, limit: timedelta) -> str:
    """Check whether ``used_at`` is more than ``limit`` after ``created_at``."""
    return f"({used_at} - {created_at} > {literal(limit)})"
