"""Shards are balanced, numbered without gaps, and few rows move when one is added."""

import os

from pyspark.sql import functions as F

from leadfunnel.llm import queries
from leadfunnel.llm.sharding import assign_shards


def filled(df, shards):
    """Rows per shard, after checking that slots count from 0."""
    slots = {}
    for row in df.select("shard", "slot").collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return [len(slots.get(shard, [])) for shard in range(shards)]


def test_shards_are_full_and_few_rows_move(spark):
    ids = spark.range(20_000)
    for slack, most in ((0.0, 0.3), (0.2, 0.15)):
        before, after = (assign_shards(ids, F.col("id"), n, slack=slack) for n in (10, 11))
        sizes = filled(before, 10)
        assert sum(sizes) == 20_000 and max(sizes) <= 2000 * (1 + slack)
        assert slack or max(sizes) - min(sizes) <= 1
        moved = before.join(after.select("id", F.col("shard").alias("now")), "id").where("shard != now").count()
        assert moved < most * 20_000
    # The same rows in other partitions find the same places.
    again = assign_shards(ids.repartition(3), F.col("id"), 11, slack=0.2)
    assert again.exceptAll(after).count() == 0


def test_equal_and_null_keys_spread_over_shards_and_columns_stay(spark):
    rows = [(7, "a", 1)] * 500 + [(None, None, 2)] * 300 + [(n, "é" * n, n) for n in range(13)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    got = assign_shards(df, F.col("doc_id"), 4)
    assert sorted(filled(got, 4)) == [203, 203, 203, 204]
    assert got.select("doc_id", "text").exceptAll(df.select("doc_id", "text")).count() == 0
    assert assign_shards(df.limit(0), F.col("doc_id"), 4).count() == 0
    assert max(filled(assign_shards(df.limit(3), F.col("doc_id"), 24), 24)) == 1


def test_every_document_has_a_place_with_its_size(spark, data_root):
    for folder in ("odd", "sf0.01"):
        base = os.path.join(data_root, folder)
        docs = {row.doc_id: len((row.text or "").encode()) + 8 for row in spark.read.parquet(f"{base}/documents.parquet").collect()}
        got = queries.shard_places(spark, base)
        assert {row.doc_id: row["size"] for row in got.collect()} == docs
        sizes = filled(got, 24)
        assert max(sizes) - min(sizes) <= 1
