"""Event-time expressions.

Times arrive as seconds from 2013-01-01 00:00:00 UTC.  Hours and dates are
derived arithmetically from microseconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.schema import EPOCH_MICROS, MICROS_PER_DAY, MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_micros(seconds: str | Column, base_micros: int = EPOCH_MICROS) -> Column:
    """Microseconds since 1970 for an offset in seconds, rounded to the nearest microsecond."""
    return F.lit(base_micros) + F.round(_col(seconds) * F.lit(1_000_000.0)).cast("long")


def micros_to_timestamp(micros: str | Column) -> Column:
    return F.timestamp_micros(_col(micros))


def offset_to_timestamp(seconds: str | Column, base_micros: int = EPOCH_MICROS) -> Column:
    """Base instant plus an offset in seconds, fractions kept to the microsecond."""
    return micros_to_timestamp(event_micros(seconds, base_micros))


def hour_of_day(micros: str | Column) -> Column:
    """UTC hour 0..23 of an instant given in microseconds; NULL stays NULL."""
    return F.pmod(F.floor(_col(micros) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(micros: str | Column) -> Column:
    """UTC calendar date of an instant given in microseconds."""
    return F.date_from_unix_date(F.floor(_col(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def is_night(hour: str | Column, first: int = 0, last: int = 5) -> Column:
    """True for hours first..last inclusive; false otherwise and for a NULL hour."""
    h = _col(hour)
    return F.coalesce(h.between(first, last), F.lit(False))
