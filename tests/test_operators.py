"""General operators against brute-force versions on rows the tests build."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadfunnel.operators.panels import running_counts_from_first_month, trailing_mean
from leadfunnel.operators.ranking import sequence_within


def _skewed_rows(n=20000, seed=1):
    # Made-up rows: key 7 holds about half of them, one key is NULL, and the order
    # column has NULLs and many repeats; ``id`` makes the order total.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = 7 if rnd.random() < 0.5 else rnd.choice([None, 1, 2, 3, 4, 5])
        t = rnd.choice([None] + list(range(50)))
        rows.append((k, t, i))
    return rows


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_sequence_within_matches_row_number(spark, reuse):
    df = spark.createDataFrame(_skewed_rows(), "k int, t int, id int")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = sequence_within(df, ["k"], ["t", "id"], "seq").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    expected = {}
    for k in {r[0] for r in _skewed_rows()}:
        mine = sorted((r for r in _skewed_rows() if r[0] == k), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        for pos, r in enumerate(mine, 1):
            expected[r[2]] = pos
    assert len(got) == len(expected)
    assert {r["id"]: r["seq"] for r in got} == expected


def test_sequence_within_spreads_a_hot_key(spark):
    df = spark.createDataFrame(_skewed_rows(), "k int, t int, id int")
    out = sequence_within(df, ["k"], ["t", "id"], "seq")
    ranged = df.repartitionByRange(8, F.col("k").asc_nulls_last(), F.col("t").asc_nulls_last(), "id")
    assert ranged.where("k = 7").select(F.spark_partition_id()).distinct().count() > 1
    assert out.where("k = 7").agg(F.max("seq")).first()[0] == df.where("k = 7").count()


def test_sequence_within_two_keys_and_repeated_rows(spark):
    # Made-up rows with whole-row repeats: equal rows take consecutive numbers.
    rows = [(1, None, 5), (1, None, 5), (1, 2, 1), (None, None, 3), (None, None, 3), (2, 1, 1)] * 3
    df = spark.createDataFrame(rows, "a int, b int, t int")
    got = sequence_within(df, ["a", "b"], ["t"], "seq")
    w = Window.partitionBy("a", "b").orderBy(F.col("t").asc_nulls_last())
    want = df.withColumn("seq", F.row_number().over(w).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_counts_match_brute_force(spark):
    months = ("2021-07", "2021-08", "2021-09", "2021-10")
    # Made-up (entity, item, first month) rows, with months before, inside and after the range.
    firsts = [
        (1, 10, "2021-05", None),
        (1, 11, "2021-08", "2021-09"),
        (1, 12, "2021-11", None),
        (2, 20, None, None),
        (3, 30, "2021-10", "2021-07"),
    ]
    df = spark.createDataFrame(firsts, "e int, item int, a string, b string")
    got = {(r["e"], r["mon"]): (r["na"], r["nb"]) for r in running_counts_from_first_month(df, "e", {"na": "a", "nb": "b"}, months).collect()}
    for e in (1, 2, 3):
        for m in months:
            mine = [f for f in firsts if f[0] == e]
            want = (sum(1 for f in mine if f[2] and f[2] <= m), sum(1 for f in mine if f[3] and f[3] <= m))
            assert got[(e, m)] == want
    assert len(got) == 3 * len(months)


def idx(year, month):
    return year * 12 + month - 1


def test_trailing_mean_skips_missing_months(spark):
    months = ("2021-03", "2021-04")
    # Made-up monthly values; the month index is year * 12 + month - 1.
    values = [(1, idx(2021, 1), 10), (1, idx(2021, 3), None), (1, idx(2021, 4), 30), (2, idx(2020, 1), 5), (3, idx(2021, 4), 7)]
    df = spark.createDataFrame(values, "e int, mi int, v int")
    entities = spark.createDataFrame([(1,), (2,)], "e int")
    got = {(r["e"], r["mon"]): r["v"] for r in trailing_mean(df, "e", "mi", ["v"], months, entities, 2).collect()}
    assert got == {(1, "2021-03"): 10.0, (1, "2021-04"): 30.0, (2, "2021-03"): None, (2, "2021-04"): None}
