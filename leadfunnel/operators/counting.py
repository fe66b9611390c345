"""Several exact distinct counts per group in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, groups: list[str], measures: dict[str, tuple[str, Column | None]]) -> DataFrame:
    """Per group present in ``df``: for each ``name -> (column, condition)``, the number of
    distinct non-NULL values of ``column`` on rows where ``condition`` holds (every row when None).

    Rows are first reduced to one per group and value, with a flag for each measure that the
    value counts for; then the flags are counted.  So measures of one column share its rows, and
    a row is repeated only when several columns are counted.  NULL group keys form groups of their
    own, as in ``GROUP BY``; a group whose values are all NULL still appears, with zero counts.
    All counted columns must share a type.
    """
    columns = list(dict.fromkeys(column for column, _ in measures.values()))

    def flags(column: str) -> list[Column]:
        present = F.col(column).isNotNull()
        counted = {name: present if cond is None else present & cond for name, (of, cond) in measures.items() if of == column}
        return [F.coalesce(counted.get(name, F.lit(False)), F.lit(False)).alias(f"_is_{name}") for name in measures]

    values = [F.struct(F.lit(at).alias("_column"), F.col(c).alias("_value"), *flags(c)) for at, c in enumerate(columns)]
    rows = df.select(*groups, (F.explode(F.array(*values)) if len(values) > 1 else values[0]).alias("_v")).select(*groups, "_v.*")
    once = rows.groupBy(*groups, "_column", "_value").agg(*[F.max(f"_is_{name}").alias(f"_is_{name}") for name in measures])
    return once.groupBy(*groups).agg(*[F.count_if(F.col(f"_is_{name}")).alias(name) for name in measures])
