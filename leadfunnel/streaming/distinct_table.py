"""A table of distinct rows, kept by event day, that a stream can add to again and again.

Copies of a row share their event time, so a batch is compared only with the days it touches.
No memory of past batches is needed: a row may come however late, and a batch that is added
twice, or read again under a new checkpoint, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from leadfunnel.sources.tables import read_grown

DAY = "event_day"


class DistinctTable:
    """Rows under ``path`` with one row for each value of ``keys``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time_column: str, keys: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.time_column = time_column
        self.keys = keys or schema.names

    def _stored(self) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(DAY, DateType())])
        return read_grown(self.spark, self.path, schema)

    def read(self, days: F.Column | None = None) -> DataFrame:
        """The rows, or those whose partition column ``event_day`` meets a condition."""
        stored = self._stored()
        return (stored if days is None else stored.where(days)).select(*self.schema.names)

    def add(self, rows: DataFrame) -> None:
        """Append the rows that are not in the table yet; rows without a time share one day."""
        rows = rows.select(*self.schema.names).dropDuplicates(self.keys).withColumn(DAY, F.to_date(self.time_column))
        days = [row[0] for row in rows.select(DAY).distinct().collect()]
        here = F.col(DAY).isin(*[day for day in days if day]) | (F.col(DAY).isNull() if None in days else F.lit(False))
        held = self._stored().where(here).select(*[F.col(key).alias(f"_{key}") for key in self.keys])
        same = F.lit(True)
        for key in self.keys:
            same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
        if days:
            rows.join(held, same, "left_anti").hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(self.path)
