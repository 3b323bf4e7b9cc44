"""Timestamp helpers that work on ``timestamp_ntz`` without depending on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (bigint), independent of the session time zone.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval without any zone
    conversion (casting to ``timestamp`` would shift values around daylight-saving changes);
    as whole seconds with a fraction it converts exactly to microseconds.
    """
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def naive_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a naive timestamp."""
    return micros_between(F.expr(EPOCH_NTZ), ts)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double."""
    return micros_between(start, end).cast("double") / F.lit(1e6)


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a naive timestamp, as a double."""
    return seconds_between(F.expr(EPOCH_NTZ), _c(ts))


def hour_start(ts) -> Column:
    """Start of the clock hour holding ``ts`` (type kept)."""
    return F.window(_c(ts), "1 hour").start


def day_of(ts) -> Column:
    """Calendar date of a naive timestamp."""
    return F.to_date(_c(ts))


def plus_seconds(ts, seconds) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), _c(ts))


def as_instant(ts) -> Column:
    """A naive timestamp as the instant it names in UTC (``timestamp``), independent of the
    session time zone.  Streaming watermarks need this type."""
    return F.timestamp_micros(micros_between(F.expr(EPOCH_NTZ), _c(ts)))


def as_naive(instant) -> Column:
    """Inverse of ``as_instant``: a UTC instant back to the naive ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(instant)), F.expr(EPOCH_NTZ))
