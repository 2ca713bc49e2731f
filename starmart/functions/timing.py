"""Durations between naive (zone-less) timestamps.

All timestamps are ``timestamp_ntz`` wall-clock values, so a difference never depends on the session time
zone or daylight saving. Differences are taken in microseconds and converted, which keeps fractional days
and hours exact up to double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (null when either side is null)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional hours, as a double."""
    return elapsed_micros(start, end) / F.lit(_MICROS_PER_HOUR)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional days of 24 hours, as a double."""
    return elapsed_micros(start, end) / F.lit(_MICROS_PER_DAY)


def elapsed_days_floor(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded toward minus infinity.

    Six hours early gives -1 and 23 hours late gives 0. ``datediff`` would compare calendar days and
    ``timestampdiff(DAY)`` truncates toward zero; neither gives this.
    """
    return F.floor(elapsed_days(start, end)).cast("int")


def months_between_floor(start_month: Column | str, end_month: Column | str) -> Column:
    """Whole calendar months between two first-of-month dates."""
    s, e = _c(start_month), _c(end_month)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")
