"""Selecting days out of daily snapshot histories whose day is a ``yyyy-MM-dd`` string.

Day strings are compared as stored: a day is selected by string equality, so malformed
strings (padded, other separators, missing zeros, with a time) belong to no day and never
make a read fail.  Equality and ``IN`` on the raw column also reach the Parquet scan as
pushed filters, or prune partitions when the history is partitioned by ``data_dt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def well_formed_day(col: str | Column = "data_dt") -> Column:
    """True when the value is exactly ``yyyy-MM-dd`` and names a real calendar date."""
    c = F.col(col) if isinstance(col, str) else col
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.coalesce(shaped & (F.date_format(parsed, "yyyy-MM-dd") == c), F.lit(False))


def snapshot_as_of(df: DataFrame, as_of: str, day_col: str = "data_dt") -> DataFrame:
    """Rows of exactly one snapshot day; no earlier day stands in for a missing one."""
    return df.where(F.col(day_col) == F.lit(as_of))


def month_start_snapshots(df: DataFrame, first_days: tuple[str, ...], day_col: str = "data_dt") -> DataFrame:
    """Rows taken on the given first days of months (``yyyy-MM-01`` strings)."""
    return df.where(F.col(day_col).isin(*first_days))
