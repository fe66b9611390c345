"""Reading input tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadfunnel.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a Parquet file or a folder of them."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``name`` with its declared schema, optionally keeping only ``columns``.

    Selecting columns here lets the Parquet scan read just those columns; filters applied
    afterwards are pushed into the scan by Catalyst.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    # A folder partitioned by a column puts that column last.
    return df.select(*(columns or SCHEMAS[name].names))


def read_grown(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table that a stream appends to under ``path``; empty before its first row."""
    context = spark.sparkContext
    root = context._jvm.org.apache.hadoop.fs.Path(path)
    exists = root.getFileSystem(context._jsc.hadoopConfiguration()).exists(root)
    return spark.read.schema(schema).parquet(path) if exists else spark.createDataFrame([], schema)
