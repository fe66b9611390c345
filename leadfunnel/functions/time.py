"""Calendar helpers over wall-clock timestamps.

Timestamps carry no zone; jobs run with the session zone set to UTC so that elapsed-time
arithmetic never meets a daylight-saving jump.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_label(ts: str | Column) -> Column:
    """The month as ``yyyy-MM``."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_first_day(ts: str | Column) -> Column:
    """The first day of the month as ``yyyy-MM-01``."""
    return F.date_format(_c(ts), "yyyy-MM-01")


def day_label(ts: str | Column) -> Column:
    """The day as ``yyyy-MM-dd``."""
    return F.date_format(_c(ts), "yyyy-MM-dd")


def month_index(d: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``): consecutive months differ by one."""
    c = _c(d)
    return F.year(c) * 12 + F.month(c) - 1


def month_diff(a: str | Column, b: str | Column) -> Column:
    """Whole calendar months from the month of ``a`` to the month of ``b``, signed."""
    return (month_index(b) - month_index(a)).cast("long")


def hour_diff(a: str | Column, b: str | Column) -> Column:
    """Whole hours elapsed from ``a`` to ``b``, truncated toward zero; NULL if either is NULL.

    10:50 to 12:10 is 1 hour and the reverse is -1: clock-hour boundaries do not count.
    """
    return F.timestamp_diff("HOUR", _c(a), _c(b)).cast("long")


def years_later(ts: str | Column, years: int) -> Column:
    """The same day and time ``years`` later (earlier if negative); 29 February becomes 28 February."""
    return _c(ts) + F.make_ym_interval(F.lit(years))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from the start of 1970 to a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), _c(ts)).cast("long")
