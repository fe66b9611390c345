"""A table of totals that a stream appends to whenever a group has grown.

Spark's streaming state holds each group's totals.  The groups that a batch changes are appended
with their new totals, among them the number of operations, which only rises.  Readers take each
group's row with the most operations.  So appending a batch again changes nothing, and the table
never has more rows than the stream had operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadfunnel.sources.tables import read_grown

COUNT = "operations"


class GrownTable:
    """The latest totals of each group of ``keys``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys

    def add(self, totals: DataFrame) -> None:
        """Append groups with their new totals."""
        totals.select(*self.schema.names).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """One row per group."""
        others = [name for name in self.schema.names if name not in (*self.keys, COUNT)]
        latest = F.max(F.struct(COUNT, *others)).alias("_latest")
        rows = read_grown(self.spark, self.path, self.schema).groupBy(*self.keys).agg(latest)
        return rows.select(*self.keys, *[F.col(f"_latest.{name}").alias(name) for name in (COUNT, *others)])
