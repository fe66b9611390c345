"""Report months: a month spine, and repeating rows once per report month.

The months asked for are a short fixed list, so repeating rows over them is done inside
each row (an ``explode`` of a literal array) rather than by joining to a spine table:
the step is narrow, stays in generated code, and needs neither a shuffle nor a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.functions.time import month_index, month_label


def month_spine(spark: SparkSession, months: tuple[str, ...]) -> DataFrame:
    """Rows ``(mon 'yyyy-MM', first_day date, month_idx int)`` for consecutive ``months``."""
    first = F.to_date(F.lit(f"{months[0]}-01"))
    days = spark.range(len(months)).select(F.add_months(first, F.col("id").cast("int")).alias("first_day"))
    return days.select(
        month_label("first_day").alias("mon"),
        "first_day",
        month_index("first_day").alias("month_idx"),
    )


def month_rows(months: tuple[str, ...]) -> Column:
    """The ``months`` as a literal array of ``(mon, first_day, month_idx)`` structs."""
    return F.array(
        *[
            F.struct(
                F.lit(m).alias("mon"),
                F.to_date(F.lit(f"{m}-01")).alias("first_day"),
                F.lit(int(m[:4]) * 12 + int(m[5:7]) - 1).alias("month_idx"),
            )
            for m in months
        ]
    )


def spread_over_months(
    df: DataFrame,
    months: tuple[str, ...],
    cols: list[str] | None = None,
    since: Column | None = None,
) -> DataFrame:
    """Repeat every row of ``df`` once per month, adding the month columns ``cols``
    (default all of ``mon``, ``first_day`` and ``month_idx``).

    With ``since`` (a date column), a row is repeated only for months whose first day is on
    or after that date, and a row with a NULL date is dropped.
    """
    cols = cols or ["mon", "first_day", "month_idx"]
    arr = month_rows(months)
    if since is not None:
        arr = F.filter(arr, lambda m: m["first_day"] >= since)
    spread = df.select("*", F.explode(arr).alias("_month"))
    return spread.select(*[c for c in df.columns], *[F.col(f"_month.{c}").alias(c) for c in cols])
