"""Approximate counts and quantiles stay within their stated error of the exact values."""

import os

import pytest

from leadfunnel import jobs
from tests.oracle import duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_referral_reach_within_tolerance(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = dict(duck_connection(base).sql(
        "SELECT leads_from_user_id, count(DISTINCT leads_id) FROM leads "
        "WHERE leads_from_user_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.referral_reach_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, n, got[k])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_coin_users_within_tolerance(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = dict(duck_connection(base).sql(
        "SELECT strftime(created_time, '%Y-%m'), count(DISTINCT user_id) FROM coin_ledger GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.coin_users_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.03 * n, (k, n, got[k])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_latency_quantiles_rank_within_one_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    funnel = jobs.funnel_latency(spark, base).toPandas()
    got = jobs.latency_quantiles_approx(spark, base).toPandas()
    assert len(got) == len(funnel.groupby(["mon", "channel_fifth"]))
    for _, row in got.iterrows():
        grp = funnel[(funnel.mon == row.mon) & (funnel.channel_fifth == row.channel_fifth)]
        values = sorted(int(v) for v in grp.fst_ord_diff.dropna())
        n = len(values)
        assert row.n_ord == n
        for col, p in (("ord_p50", 50), ("ord_p90", 90)):
            if n == 0:
                assert row[col] is None or row[col] != row[col]
                continue
            exact_rank = -(-p * n // 100)
            slack = max(1, n // 100)
            positions = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert positions, (col, row[col])
            assert min(abs(pos - exact_rank) for pos in positions) <= slack
