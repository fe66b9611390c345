"""Tables written for later readers, and tables that are empty or partitioned."""

import dataclasses

import pytest
from pyspark.sql import functions as F
from leadfunnel.config import DEFAULT
from leadfunnel.operators.components import connected_components
from leadfunnel.plans import quality, sketches
from leadfunnel.plans.feature_table import read_features, write_features
from leadfunnel.sources.schemas import SCHEMAS
from leadfunnel.sources.tables import read_table
from tests.oracle import rows_of_spark


def test_rerun_replaces_only_its_own_run(spark, tmp_path):
    days = spark.createDataFrame([(1, "2022-05-01"), (1, "2022-05-02")], "leads_id long, data_dt string")
    path = str(tmp_path / "features")
    rows = lambda *pairs: spark.createDataFrame(pairs, "leads_id long, mon string")
    first, second, missing = (dataclasses.replace(DEFAULT, as_of=f"2022-05-0{n}") for n in (1, 2, 3))
    write_features(rows((1, "2021-07"), (2, "2021-08")), days, path, first)
    write_features(rows((7, "2021-09")), days, path, second)
    write_features(rows((1, "2021-07"), (3, "2021-07")), days, path, first)
    with pytest.raises(quality.MissingSnapshotError):
        write_features(rows((9, "2021-07")), days, path, missing)
    assert sorted(rows_of_spark(read_features(spark, path, "2022-05-01"))) == [(1, "2021-07"), (3, "2021-07")]
    assert rows_of_spark(read_features(spark, path, "2022-05-02")) == [(7, "2021-09")]


def test_folder_partitioned_by_day_keeps_its_columns(spark, sf001, tmp_path):
    history = read_table(spark, sf001, "lead_snapshots").limit(500).cache()
    history.write.partitionBy("data_dt").parquet(str(tmp_path / "lead_snapshots.parquet"))
    got = read_table(spark, str(tmp_path), "lead_snapshots")
    assert got.columns == SCHEMAS["lead_snapshots"].names and got.count() == history.count()


def test_empty_table_has_no_rows_to_repeat(spark):
    report = quality.repeated_rows_report({"cities": spark.createDataFrame([], SCHEMAS["cities"])})
    assert rows_of_spark(report) == [("cities", 0, 0, 0)]


def test_quarantine_files_hold_malformed_rows(spark, tmp_path):
    rows = [(1, "2022-05-01"), (2, "2022/05/01"), (3, " 2022-05-01")]
    history = spark.createDataFrame([(*row, *[None] * 6) for row in rows], SCHEMAS["lead_snapshots"])
    quality.write_quarantine({"lead_snapshots": history}, str(tmp_path))
    assert sorted(row.leads_id for row in spark.read.parquet(str(tmp_path / "lead_snapshots")).collect()) == [2, 3]


def test_referral_reach_of_many_small_referrers(spark):
    # Made-up referrers with 20 to 100 leads each.
    leads = spark.range(4000).select(F.col("id").alias("leads_from_user_id"), F.explode(F.sequence(F.lit(1), 20 + F.col("id") % 81)).alias("n"))
    leads = leads.withColumn("leads_id", F.xxhash64("leads_from_user_id", "n"))
    off = F.abs(F.col("approx_leads") / (20 + F.col("leads_from_user_id") % 81) - 1)
    assert sketches.referral_reach_approx(leads).where(off > 0.05).count() == 0


def test_components_of_a_small_graph(spark):
    pairs = spark.createDataFrame([(5, 4), (4, 9), (7, 7), (1, None), (12, 10), (10, 12)], "a long, b long")
    assert sorted(rows_of_spark(connected_components(pairs))) == [(4, 4), (5, 4), (7, 7), (9, 4), (10, 10), (12, 10)]
