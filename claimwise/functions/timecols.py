"""Time parsing and time buckets.

Buckets are computed from epoch microseconds, so they are UTC buckets whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date and time: T or one space between them, seconds required, an
# optional fraction of up to six digits and an optional Z or +hh:mm / -hh:mm.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
ISO_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; text without offset is UTC.

    Anything else - other layouts, impossible dates or times, empty text,
    null - gives null.  The regular expression admits only the layout; the cast
    then rejects impossible calendar values.
    """
    t = col_of(text)
    with_zone = F.when(t.rlike(ISO_OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def floor_timestamp(ts: Column | str, unit_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``unit_micros`` holding ``ts``."""
    m = micros(ts)
    return F.timestamp_micros(F.floor(m / F.lit(unit_micros)).cast("long") * F.lit(unit_micros))


def hour_start(ts: Column | str) -> Column:
    return floor_timestamp(ts, MICROS_PER_HOUR)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_to_millis(ts: Column | str) -> Column:
    return floor_timestamp(ts, 1000)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, keeping the microsecond fraction."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_timestamp_literal(text: str) -> Column:
    """A timestamp literal read as UTC, independent of the session zone."""
    return F.lit(text if text.endswith("Z") else text + "Z").cast("timestamp")
