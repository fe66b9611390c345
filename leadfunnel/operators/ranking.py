"""Ordering rows within a key: sequence numbers and the first row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.session import materialize


def _asc(cols: list[str | Column]) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c).asc_nulls_last() for c in cols]


def sequence_within(df: DataFrame, keys: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (names sort ascending, NULLs last).

    ``order`` should end in columns that make it total, so reruns give the same numbers.

    A plain ``row_number`` window needs all of a key's rows in one task.  Here rows are
    range-partitioned on the key and the order instead; Spark samples the range bounds, so
    a key holding a large share of the rows spans several partitions, and rows equal on
    the whole sort key always share one.  Each partition numbers its own run of each key,
    and the key's row count in earlier partitions (one row per partition and key) is added.

    Both uses of the partition number (the per-partition counts and the rows they are
    added to) must come from one range shuffle.  Exchange reuse cannot promise that:
    column pruning gives the counting branch a narrower exchange, which samples its own
    range bounds, and rows numbered under one set of bounds then miss the counts of the
    other.  The locally numbered rows are therefore stored once in the checkpoint folder,
    and both uses read the stored partition numbers.
    """
    spark = df.sparkSession
    sort = [F.col(k).asc_nulls_last() for k in keys] + _asc(order)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A struct of the keys is never NULL and compares NULL fields as equal, so NULL keys
    # group and join like any other key.
    ranged = df.repartitionByRange(parts, *sort).select(
        "*", F.spark_partition_id().alias("_part"), F.struct(*keys).alias("_k")
    )
    local = materialize(
        ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", "_k").orderBy(*_asc(order))))
    )
    runs = local.groupBy("_part", "_k").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_part", "_k", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, ["_part", "_k"])
    return numbered.select(*df.columns, (F.col("_local") + F.col("_offset")).cast("long").alias(name))


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Each key's first row in ``order``.

    A rank filtered to 1 is planned as a per-group limit ahead of the shuffle, so each task
    sends on at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*_asc(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
