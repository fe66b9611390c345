"""The conversion feature table on disk: one run per as-of day, partitioned by touch month.

A run is written to a partition of its own and becomes visible when Spark commits it.  Readers
see the latest run of each as-of day, so a rerun replaces the earlier one as a whole, and a
stopped run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadfunnel.config import CampaignConfig
from leadfunnel.plans.quality import require_snapshot_day
from leadfunnel.session import store
from leadfunnel.sources.tables import read_grown


def write_features(features: DataFrame, lead_snapshots: DataFrame, path: str, cfg: CampaignConfig) -> None:
    """Add a run for ``cfg.as_of``; raises MissingSnapshotError if that day has no lead snapshot."""
    require_snapshot_day(lead_snapshots, cfg.as_of)
    run = dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S.%f")
    tagged = features.withColumns({"as_of": F.lit(cfg.as_of), "run": F.lit(run), "touch_month": F.col("mon")})
    tagged.write.mode("append").partitionBy("as_of", "run", "touch_month").parquet(path)


def read_features(spark: SparkSession, path: str, as_of: str) -> DataFrame:
    """The feature rows of the latest run for ``as_of``."""
    runs = spark.read.parquet(path).where(F.col("as_of").cast("string") == as_of)
    latest = runs.agg(F.max("run")).first()[0]
    return runs.where(F.col("run") == latest).drop("as_of", "run", "touch_month")


def feature_changes(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """(leads_id, change, changed_columns) of each lead whose sets of distinct rows differ.

    ``change`` is new, removed or changed.  For changed leads, ``changed_columns`` names the columns
    that hold other values than before, null counting as a value; it is empty when only their
    combinations differ.  Both tables have the same columns.
    """
    names = sorted(current.columns)
    sides = earlier.withColumn("_now", F.lit(False)).unionByName(current.withColumn("_now", F.lit(True)))
    rows = sides.groupBy(*names).agg(F.bool_or("_now").alias("_now"), F.bool_or(~F.col("_now")).alias("_before"))
    values = lambda name, side: F.sort_array(F.collect_set(F.when(F.col(side), F.struct(name))))
    leads = rows.groupBy(F.col("leads_id").alias("_lead")).agg(
        F.bool_or("_now").alias("_now"),
        F.bool_or("_before").alias("_before"),
        F.bool_or(F.col("_now") != F.col("_before")).alias("_differs"),
        F.array_compact(F.array(*[F.when(values(name, "_now") != values(name, "_before"), F.lit(name)) for name in names])).alias("_names"),
    )
    change = F.when(~F.col("_before"), "new").when(~F.col("_now"), "removed").otherwise("changed")
    return leads.where("_differs").select(
        F.col("_lead").alias("leads_id"), change.alias("change"), F.when(F.col("_now") & F.col("_before"), F.col("_names")).alias("changed_columns")
    )


def refresh_features(features: DataFrame, earlier: DataFrame, lead_snapshots: DataFrame, path: str, cfg: CampaignConfig) -> DataFrame:
    """Publish ``features`` for ``cfg.as_of``; returns the leads that differ from the ``earlier`` day's table.

    Raises MissingSnapshotError, and leaves the published table as it is, if that day has no lead
    snapshot.  A rerun that would publish the same rows again writes nothing.
    """
    require_snapshot_day(lead_snapshots, cfg.as_of)
    features = store(features, "refreshed-features")
    schema = StructType([*features.schema, *(StructField(name, StringType()) for name in ("as_of", "run", "touch_month"))])
    runs = read_grown(features.sparkSession, path, schema).where(F.col("as_of") == cfg.as_of)
    latest = runs.agg(F.max("run")).first()[0]
    published = runs.where(F.col("run") == latest).select(features.columns)
    if latest is None or not feature_changes(features, published).isEmpty():
        write_features(features, lead_snapshots, path, cfg)
    return feature_changes(features, earlier)
