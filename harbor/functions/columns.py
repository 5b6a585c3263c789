"""Scalar Column helpers: UTC dates, elapsed hours, text normalising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double; null if either side is null."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000.0)


def norm_key(c: Column | str) -> Column:
    """Trim spaces and lower-case: the form used to compare city names."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def weekday0(d: Column | str) -> Column:
    """Day of week with Monday = 0 … Sunday = 6."""
    col = F.col(d) if isinstance(d, str) else d
    return F.weekday(col)
