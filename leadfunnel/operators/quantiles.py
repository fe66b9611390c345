"""Exact nearest-rank percentiles that aggregate before they sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, groups: list[str], measures: dict[str, tuple[str, dict[str, int]]]) -> DataFrame:
    """Percentiles of several columns per group, in one pass over ``df``.

    For each ``column -> (count_name, {name: p})``: the number of non-NULL values, and the
    smallest value ``v`` with at least ``p`` percent of the values ``<= v``.

    Values are first counted per (group, column, value) with a map-side combine, so only the
    distinct values of a group are sorted, never its rows; the rank ``ceil(p * n / 100)`` is
    computed in integers.  Groups with no value give NULL percentiles.  The columns must share a
    type.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("_of"), F.col(c).alias("_value")) for c in measures]))
    rows = df.select(*groups, values.alias("_v")).select(*groups, "_v.*")
    counts = rows.groupBy(*groups, "_of", "_value").agg(F.count("_value").alias("_c"))
    column = Window.partitionBy(*groups, "_of")
    so_far = column.orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("*", F.sum("_c").over(so_far).alias("_cum"), F.sum("_c").over(column).alias("_n"))
    found = []
    for c, (count_name, percents) in measures.items():
        own = F.col("_of") == c
        found.append(F.sum(F.when(own, F.col("_c")).otherwise(0)).alias(count_name))
        for name, p in percents.items():
            reached = own & (F.col("_cum") * 100 >= F.col("_n") * p)
            found.append(F.min(F.when(reached, F.col("_value"))).alias(name))
    return ranked.groupBy(*groups).agg(*found)
