"""Timestamp parsing, formatting and hourly bucketing, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Dhaka"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)

_ISO_DATETIME = r"\A\d{4}(?<!0000)-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_OFFSET = r"(Z|[+-]\d\d:\d\d)\z"


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    delta = value - EPOCH if isinstance(value, datetime) else value
    return delta // timedelta(microseconds=1)


def from_micros(value: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime."""
    return None if value is None else EPOCH + timedelta(microseconds=value)


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` up to a multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def in_range(ts: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check if ``ts`` is in ``[start, end)``; None is unbounded. Supports predicate pushdown."""
    start_filter = F.lit(True) if start is None else ts >= F.lit(start)
    return start_filter if end is None else start_filter & (ts < F.lit(end))


def parse_time(text: Column, zone: str = "UTC") -> Column:
    """Parse ISO ``text`` as a timestamp, interpreting it in ``zone`` if it has no offset.

    The format is ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, up to six fractional digits and an
    optional ``Z`` or ``+HH:MM``. Other formats and nonexistent times return null.
    """
    zoned = F.when(
        text.rlike(_ISO_DATETIME + r"\z"), F.concat(text, F.lit(f" {zone}"))
    ).when(text.rlike(_ISO_DATETIME + _ISO_OFFSET), text)
    return zoned.try_cast("timestamp")


def normalize_time_text(text: Column) -> Column:
    """Normalize valid ISO ``text`` to use a ``T`` separator, a six-digit fraction (omitted if zero)
    and a numeric offset (if it has one). The wall-clock time is unchanged."""
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 6, "0")
    return F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        F.substring(text, 12, 8),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(""),
        F.replace(F.regexp_extract(text, _ISO_OFFSET, 1), F.lit("Z"), F.lit("+00:00")),
    )


def format_utc(ts: Column) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds if non-zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")


def utc_day(ts: Column) -> Column:
    """Return the UTC date of ``ts`` as ``yyyy-MM-dd``."""
    return _date_of(_epoch_hour(ts))


def utc_hour(ts: Column, separator: str = "-") -> Column:
    """Return the UTC year, month, day and hour of ``ts``, joined by ``separator``."""
    hour = _epoch_hour(ts)
    day = F.replace(_date_of(hour), F.lit("-"), F.lit(separator))
    return F.concat(day, F.lit(separator), _hour_of_day(hour))


def hour_labels(ts: Column, zone: str) -> dict[str, Column]:
    """Return the local ``day`` and ``hour_window`` (e.g. ``05-06``, ``23-00``) for ``ts``."""
    hour = _epoch_hour(F.from_utc_timestamp(ts, zone))
    return {
        "day": _date_of(hour),
        "hour_window": F.concat(_hour_of_day(hour), F.lit("-"), _hour_of_day(hour + 1)),
    }


def hour_label(instant: datetime, zone: str) -> tuple[str, str]:
    """Return the `hour_labels` values for a single datetime. Labels sort chronologically."""
    local = instant.astimezone(ZoneInfo(zone))
    return local.date().isoformat(), f"{local.hour:02d}-{(local.hour + 1) % 24:02d}"


def hours_between(
    start: datetime, end: datetime, zone: str
) -> Iterator[tuple[str, str]]:
    """Yield the labels of the local hours that overlap ``[start, end)``."""
    while start < end:
        yield hour_label(start, zone)
        start = hour_bounds(start, zone)[1]


def hour_bounds(instant: datetime, zone: str) -> tuple[datetime, datetime]:
    """Return the start and end of the local hour containing ``instant``.

    The hour that repeats when daylight saving ends has one label, so it is treated as one window.
    """
    start = instant.astimezone(ZoneInfo(zone)).replace(
        minute=0, second=0, microsecond=0, fold=0
    )
    return start.astimezone(UTC), (start + HOUR).astimezone(UTC)


def last_complete_hour(as_of: datetime, zone: str) -> tuple[datetime, datetime]:
    """Return the start and end of the latest local hour that has ended by ``as_of``."""
    return hour_bounds(hour_bounds(as_of, zone)[0] - timedelta.resolution, zone)


def expand_to_whole_hours(
    start: datetime | None, end: datetime | None, zone: str
) -> tuple[datetime | None, datetime | None]:
    """Expand ``[start, end)`` to local hour boundaries. A bound of None stays unbounded."""
    return (
        start and hour_bounds(start, zone)[0],
        end and hour_bounds(end - timedelta.resolution, zone)[1],
    )


def _epoch_hour(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def _date_of(epoch_hour: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int")).cast("string")


def _hour_of_day(epoch_hour: Column) -> Column:
    return F.lpad(F.pmod(epoch_hour, F.lit(24)).cast("string"), 2, "0")
