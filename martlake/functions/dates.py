"""Day and hour arithmetic with the rounding rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, floored: -1 h gives -1, +23 h gives 0.

    Used for delivery delay and recency. Computed on exact microsecond differences, so it
    differs from ``datediff`` (midnights crossed) and from ``timestampdiff(DAY)``
    (truncation toward zero).
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` as a double."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(float(MICROS_PER_HOUR))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed between two times: 23:30 to 00:30 the next day is 1."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def yyyymmdd_key(c: str | Column) -> Column:
    """Integer date key such as 20240131 for a date or timestamp."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def sunday_week_of_year(d: str | Column) -> Column:
    """Week number with weeks starting on Sunday and 1 January always in week 1 (1..54).

    This is the US-English convention of common warehouse calendars; ISO ``weekofyear``
    differs on many days.
    """
    day = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(day, "year"))
    return (F.floor((F.dayofyear(day) + jan1_weekday - F.lit(2)) / F.lit(7)) + F.lit(1)).cast("int")
