"""UTC time arithmetic that is independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trim,
    unix_micros,
    when,
)

DEFAULT_HISTORY_HOURS = 72
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, treating naive datetimes as UTC. Defaults to the current time."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_run_id(started_at: datetime) -> str:
    """Format a run's start time as its id, such as ``20250301T040500Z``."""
    return f"{as_utc(started_at):%Y%m%dT%H%M%SZ}"


@dataclass(frozen=True)
class RunWindow:
    """The time range that a run requests from the provider."""

    start: datetime
    end: datetime

    @classmethod
    def ending(
        cls, end: datetime | None = None, hours: int = DEFAULT_HISTORY_HOURS
    ) -> "RunWindow":
        """Create a window covering the ``hours`` before ``end``, which defaults to the current time."""
        if hours < 0:
            raise ValueError(f"History hours cannot be negative, got {hours}")
        end = as_utc(end)
        return cls(end - timedelta(hours=hours), end)

    @property
    def hours(self) -> int:
        return (self.end - self.start) // timedelta(hours=1)

    @property
    def start_epoch(self) -> int:
        return (self.start - _EPOCH) // timedelta(seconds=1)

    @property
    def end_epoch(self) -> int:
        return (self.end - _EPOCH) // timedelta(seconds=1)


def utc_day(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))")


def to_epoch_hour(ts: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return expr(f"floor(unix_seconds({ts}) / 3600)")


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an hour produced by :func:`to_epoch_hour`."""
    return timestamp_seconds(epoch_hour * 3600)


def hours_between(start_ts: str, end_ts: str) -> Column:
    """Return the fractional hours elapsed between two timestamps."""
    return expr(
        f"(unix_micros({end_ts}) - unix_micros({start_ts})) / {MICROS_PER_HOUR}"
    )


def seconds_between(start_ts: str, end_ts: str) -> Column:
    """Return the fractional seconds elapsed between two timestamps."""
    return expr(
        f"(unix_micros({end_ts}) - unix_micros({start_ts})) / {MICROS_PER_SECOND}"
    )


def subtract_hours(ts: str, hours: int | str) -> Column:
    """Subtract a number of elapsed hours from a timestamp."""
    return expr(f"timestamp_micros(unix_micros({ts}) - {hours} * {MICROS_PER_HOUR})")


def from_epoch(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp, truncating toward zero. Returns null outside the years 1 to 9999."""
    in_range = f"{seconds} > -62135596801 AND {seconds} < 253402300800"
    return expr(f"CASE WHEN {in_range} THEN timestamp_seconds(bigint({seconds})) END")


def parse_utc(col_name: str) -> Column:
    """Parse an ISO 8601 timestamp with at least second precision, or return null. The zone defaults to UTC."""
    trimmed = trim(col_name)
    wall_clock = concat(
        regexp_extract(trimmed, _ISO_TIMESTAMP_PATTERN, 1), lit("Z")
    ).try_cast("timestamp")
    offset = regexp_extract(trimmed, _ISO_TIMESTAMP_PATTERN, 2)
    offset_minutes = when(
        offset != "", offset.cast("interval hour to minute").cast("bigint")
    ).otherwise(0)
    return timestamp_micros(
        unix_micros(wall_clock) - offset_minutes * 60 * MICROS_PER_SECOND
    )


def run_id(ts: str) -> Column:
    """Format a timestamp column as a run id, matching :func:`format_run_id`."""
    return concat(translate(_format_iso_seconds(ts), "-:", ""), lit("Z"))


def format_iso_timestamp(ts: str) -> Column:
    """Format a timestamp like ``2025-03-01T04:00:00+00:00``, adding six-digit microseconds only if nonzero."""
    micros = f"pmod(unix_micros({ts}), {MICROS_PER_SECOND})"
    fraction = expr(f"if({micros} = 0, '', '.' || lpad(string({micros}), 6, '0'))")
    return concat(_format_iso_seconds(ts), fraction, lit("+00:00"))


def _format_iso_seconds(ts: str) -> Column:
    wall_clock = (
        f"timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return expr(f"replace(string({wall_clock}), ' ', 'T')")
