"""Time parsing and calendar arithmetic that does not depend on the session zone.

Feed records carry times as ISO-8601 text with ``Z`` or a ``±HH:MM`` offset and
an optional fraction.  Anything else (``not recorded``, empty text, a bare
date) is treated as missing.  Days and weeks are computed from microseconds
since the epoch, so a session in another time zone gets the same UTC
calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_instant(value: dt.datetime | str | None = None) -> Column:
    """A given time as a timestamp; without a zone it is UTC, and none is now."""
    if value is None:
        return F.current_timestamp()
    when = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    when = when if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((when - epoch) // dt.timedelta(microseconds=1)))


def parse_instant(col: Column) -> Column:
    """ISO-8601 text with an explicit offset to a UTC timestamp, else null."""
    return F.when(col.rlike(ISO_INSTANT_RE), col.try_cast("timestamp"))


def parse_date(col: Column) -> Column:
    """``YYYY-MM-DD`` text to a date, else null (impossible dates too)."""
    return F.when(col.rlike(ISO_DATE_RE), F.try_to_date(col, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    # dayofweek: Sunday=1 .. Saturday=7, so Monday is 0 days back.
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_MINUTE))
