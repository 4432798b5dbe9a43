"""Conversions between timezone-naive UTC timestamps, epoch seconds and strings."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first second of the year 1 and the last of the year 9999.
MIN_EPOCH = -62_135_596_800
MAX_EPOCH = 253_402_300_799

# Default "now" for jobs that replay recorded input. It is fixed so that replays are
# deterministic and no data is unintentionally purged based on the system clock.
DEFAULT_CLOCK = datetime(2024, 3, 15)

# Timestamp formats used by envelopes and by the service.
ENVELOPE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
SERVICE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def retention_start(as_of: date, days: int) -> date:
    """Return the first date in the retention window, ``days`` days before ``as_of``."""
    if days < 0:
        raise ValueError(f"retention cannot be negative: {days} days")
    return date(as_of.year, as_of.month, as_of.day) - timedelta(days=days)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would interpret ``value`` in the local timezone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_time(timestamp: Column | str) -> Column:
    """``time`` cut to seconds, as text like ``2024-03-01 10:00:00``."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss")


def parse_time(text: Column, pattern: str = ENVELOPE_TIME_PATTERN) -> Column:
    """Parse ``text``, returning null unless it is a valid timestamp that matches the regex ``pattern``."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def truncate(timestamp: Column | str, unit: str) -> Column:
    """Truncate ``timestamp`` to a ``unit`` such as second, minute or hour."""
    return F.date_trunc(unit, timestamp).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return F.unix_micros(F.to_timestamp(timestamp))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to whole seconds since the Unix epoch."""
    return F.unix_seconds(F.to_timestamp(timestamp))


def is_epoch(seconds: Column) -> Column:
    """Check whether epoch ``seconds`` fall within the years 1 to 9999. Rejects present-day epoch milliseconds."""
    return seconds.between(MIN_EPOCH, MAX_EPOCH)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch ``seconds`` to ``timestamp_ntz``."""
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")
