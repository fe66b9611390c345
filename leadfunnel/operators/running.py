"""Running sums and maxima within a key that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, keys: list[str], slot: Column, order: list[str], measures: list[str]) -> DataFrame:
    """``rows`` with each measure replaced by its sum over the key's rows up to and including the row.

    Rows follow ``order`` (ascending), which should be total.  ``slot`` is a value that never falls
    along that order, such as the day of a time.  One task sorts one slot of a key, never a whole
    key; the sums of a key's earlier slots are added from one row per slot.  So there should be
    enough slots to split the largest key, and few enough that one row for each is no burden.

    NULL measures are skipped, and a sum over none but NULLs is NULL.  NULL keys form a key of their
    own.  ``rows`` is read twice: store it first if it is costly to compute.
    """
    return _running(rows, keys, slot, order, measures, F.sum)


def running_max(rows: DataFrame, keys: list[str], slot: Column, order: list[str], measures: list[str]) -> DataFrame:
    """Like :func:`running_sums`, with the greatest value so far of each measure instead of its sum."""
    return _running(rows, keys, slot, order, measures, F.max)


def _running(
    rows: DataFrame, keys: list[str], slot: Column, order: list[str], measures: list[str], combine: Callable[[str], Column]
) -> DataFrame:
    slotted = rows.withColumn("_slot", slot)
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    totals = slotted.groupBy(*keys, "_slot").agg(*[combine(m).alias(m) for m in measures])
    starts = totals.select(*keys, "_slot", *[combine(m).over(earlier).alias(m) for m in measures], F.lit(True).alias("_start"))
    both = slotted.unionByName(starts, allowMissingColumns=True)
    # A slot's start comes first, so it is part of the result at every row of the slot.
    at = Window.partitionBy(*keys, "_slot").orderBy(F.col("_start").asc_nulls_last(), *order)
    at = at.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {m: combine(m).over(at) for m in measures}
    summed = both.select("_start", *[sums[c].alias(c) if c in sums else F.col(c) for c in rows.columns])
    return summed.where(F.col("_start").isNull()).drop("_start")
