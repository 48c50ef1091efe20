"""Epoch-aligned time buckets that do not depend on the session time zone.

Buckets are computed on microseconds since the epoch with a floor, so they are
half-open (``08:51:00.000`` starts the 08:51 minute) and correct before 1970.
``TIMESTAMP`` columns are instants; ``TIMESTAMP_NTZ`` columns are wall-clock
values bucketed as if they were UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}



def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def duration_us(duration: str | int) -> int:
    """Microseconds in a duration such as ``"1 minute"``, ``"10 minutes"`` or ``"1 day"``."""
    if isinstance(duration, int):
        return duration
    count, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    return int(count) * _UNITS_US[unit]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: Column | str, size: str | int) -> Column:
    """Start of the ``size``-long epoch-aligned bucket holding instant ``ts``."""
    us = F.unix_micros(col_of(ts))
    step = duration_us(size)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def shift_time(ts: Column | str, by: str | int) -> Column:
    """Instant ``ts`` moved later by ``by`` (earlier when negative)."""
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + F.lit(duration_us(by)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with fractions."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ`` wall-clock value."""
    return F.timestamp_diff("MICROSECOND", _ntz_epoch(), col_of(ts))


def ntz_from_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, _ntz_epoch())


def floor_ntz(ts: Column | str, size: str | int) -> Column:
    """Start of the epoch-aligned bucket holding wall-clock value ``ts``."""
    us = ntz_micros(ts)
    step = duration_us(size)
    return ntz_from_micros(us - F.pmod(us, F.lit(step)))


def ntz_as_utc_instant(ts: Column | str) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` read as a UTC instant (``TIMESTAMP``)."""
    return F.timestamp_micros(ntz_micros(ts))


def instant_as_utc_ntz(ts: Column | str) -> Column:
    """An instant's UTC wall-clock value as ``TIMESTAMP_NTZ``."""
    return ntz_from_micros(F.unix_micros(col_of(ts)))
