"""Calendar parts of timestamps, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def is_weekend(day: Column | str) -> Column:
    """Saturday or Sunday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(_col(day)).isin(1, 7)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end (negative if end is earlier), exact to the microsecond floor."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 1_000_000).cast("bigint")
