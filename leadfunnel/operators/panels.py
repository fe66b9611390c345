"""Monthly panels: running counts to date and trailing means over calendar months.

Both reduce each entity to one row of per-month aggregates in a single ``groupBy``, one
conditional aggregate per (measure, report month), and then unpivot that row into one row
per month.  Report months are a short fixed list, so the row stays narrow; the aggregates
combine before the shuffle, so an entity with a very large share of the rows still sends
at most one partial row per task, and no entity's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _idx(mon: str) -> int:
    return int(mon[:4]) * 12 + int(mon[5:7]) - 1


def _unpivot_months(wide: DataFrame, entity: str, months: tuple[str, ...], names: list[str]) -> DataFrame:
    """Turn columns ``{name}__{i}`` (one per month ``i``) into rows ``(entity, mon, *names)``."""
    per_month = F.array(
        *[
            F.struct(F.lit(m).alias("mon"), *[F.col(f"{n}__{i}").alias(n) for n in names])
            for i, m in enumerate(months)
        ]
    )
    return wide.select(entity, F.explode(per_month).alias("_m")).select(
        entity, "_m.mon", *[F.col(f"_m.{n}").alias(n) for n in names]
    )


def running_counts_from_first_month(
    firsts: DataFrame,
    entity: str,
    measures: dict[str, str],
    months: tuple[str, ...],
) -> DataFrame:
    """Count items to date per entity and report month, for several measures at once.

    ``firsts`` holds one row per (entity, item) with, for each measure, the first month
    (``yyyy-MM`` or NULL) the item counts from.  An item counts in month ``m`` for a measure
    when that first month is ``<= m``.  Every entity in ``firsts`` is reported for every
    month, with zeros where nothing counts yet.
    """
    counts = [
        F.count(F.when(F.col(col) <= F.lit(m), 1)).alias(f"{name}__{i}")
        for name, col in measures.items()
        for i, m in enumerate(months)
    ]
    wide = firsts.groupBy(entity).agg(*counts)
    return _unpivot_months(wide, entity, months, list(measures))


def trailing_mean(
    values: DataFrame,
    entity: str,
    month_idx: str | Column,
    value_cols: list[str],
    months: tuple[str, ...],
    entities: DataFrame,
    lookback: int,
) -> DataFrame:
    """Mean of each value over the ``lookback + 1`` calendar months ending at each report month.

    ``values`` has at most one row per entity and month.  Missing months are skipped, not
    zero: the mean is over the non-NULL values whose month falls in the range, and NULL
    when there are none.  Every entity of ``entities`` with any row in ``values`` is
    reported for every month.
    """
    idx = F.col(month_idx) if isinstance(month_idx, str) else month_idx
    rows = values.select(entity, idx.alias("_idx"), *value_cols).join(
        entities.select(entity).distinct(), entity, "left_semi"
    )
    means = [
        F.avg(F.when(F.col("_idx").between(_idx(m) - lookback, _idx(m)), F.col(c))).alias(f"{c}__{i}")
        for c in value_cols
        for i, m in enumerate(months)
    ]
    wide = rows.groupBy(entity).agg(*means)
    return _unpivot_months(wide, entity, months, value_cols)
