"""Date and time expressions for payload timestamps and run-log arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp text ending in a numeric offset without a colon, such as -0700.
_COMPACT_OFFSET = r"[+-][0-9]{4}$"


def utc_timestamp(s: Column) -> Column:
    """ISO-8601 text to zone-less UTC.

    Offsets such as ``-0800``, ``+00:00`` or ``Z`` are applied; text without an
    offset is taken as UTC already; empty or malformed text gives NULL.  Relies
    on the UTC session zone set by :func:`tracklake.configure`.
    """
    return F.when(F.trim(s) == F.lit(""), F.lit(None).cast("timestamp_ntz")).otherwise(
        s.try_cast("timestamp").cast("timestamp_ntz")
    )


def local_date(s: Column) -> Column:
    """The calendar date as written in the text, without any zone shift."""
    return F.when(F.trim(s) == F.lit(""), F.lit(None).cast("date")).otherwise(
        F.substring(s, 1, 10).try_cast("date")
    )


def offset_date(s: Column) -> Column:
    """Local date of a timestamp written with a compact ``+hhmm`` / ``-hhmm`` offset.

    Only text ending in a sign and four digits that also parses as a timestamp
    qualifies; ``Z``, ``-07:00``, bare dates and junk give NULL.
    """
    ok = s.rlike(_COMPACT_OFFSET) & utc_timestamp(s).isNotNull()
    return F.when(ok, local_date(s))


def as_of_literal(value: str | dt.datetime) -> Column:
    """A fixed point in time as a TIMESTAMP_NTZ literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def unit_diff(unit: str, start: Column, end: Column) -> Column:
    """Unit boundaries crossed from ``start`` to ``end`` (MINUTE, SECOND, ...).

    Both instants are truncated to the unit first, so 10:00:59 to 10:01:00 is
    one minute.
    """
    u = unit.upper()
    return F.timestamp_diff(u, F.date_trunc(u, start).cast("timestamp_ntz"), F.date_trunc(u, end).cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` with fractions kept."""
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / F.lit(1_000_000.0)


def days_between(start: Column, end: Column) -> Column:
    """Exact days from ``start`` to ``end`` with fractions kept."""
    return seconds_between(start, end) / F.lit(86_400.0)
