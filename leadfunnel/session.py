"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on and switch on adaptive execution.

    Hour differences are wall-clock arithmetic, so the session zone is fixed to UTC.  AQE
    re-plans each shuffle from runtime sizes: it broadcasts sides that turn out small,
    coalesces tiny partitions and splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    In local mode an unset folder falls back to a fresh temporary one.  On a cluster that
    would put each executor's part on its own disk, so it is an error there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="leadfunnel-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the checkpoint folder and return its reader.

    Unlike a checkpoint, readers fetch only the columns they need, and the planner knows the
    table's size, so it broadcasts a small one and shuffles a large one.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the checkpoint folder; the result reads it back.

    For a relation that several branches of one job read: each branch scans the stored
    rows instead of re-running the scans, joins and shuffles that built them, and the
    stored copy (unlike a cache) survives the loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
