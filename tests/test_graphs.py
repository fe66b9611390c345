"""Referral chains and communities against brute-force walks on small graphs and the tables."""

import os
import random

import pytest

from leadfunnel import jobs
from leadfunnel.plans.graphs import group_buy_communities, referral_chain_root
from leadfunnel.sources.schemas import SCHEMAS


def brute_chains(leads):
    """Walk each user's referrers one link at a time."""
    best = {}
    for lead_id, user, ref in leads:
        if ref is not None and ref != user and (user not in best or lead_id < best[user][0]):
            best[user] = (lead_id, ref)
    parent = {u: r for u, (_, r) in best.items()}
    out = {}
    for u in parent:
        seen, cur, depth = {u}, parent[u], 1
        while cur in parent:
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[u] = (u, parent[u], cur, depth)
    return out


def brute_components(pairs):
    users = sorted({u for u, _ in pairs})
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_group = {}
    for u, g in pairs:
        by_group.setdefault(g, []).append(u)
    for us in by_group.values():
        for v in us[1:]:
            a, b = find(us[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {u: find(u) for u in users}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {u: (u, comp[u], sizes[comp[u]]) for u in users}


def _leads(spark, triples):
    rows = [(lid, u, r, None, 0, 1, None) for lid, u, r in triples]
    import datetime as dt

    rows = [(lid, u, r, ch, ov, sub, dt.datetime(2021, 7, 1)) for lid, u, r, ch, ov, sub, _ in rows]
    return spark.createDataFrame(rows, SCHEMAS["leads"])


def test_chains_on_a_small_graph(spark):
    # A long chain 1<-2<-...<-40, a self referral, a two-user cycle with a tail
    # (50 <-> 51, 52 -> 51), and a user whose earliest lead names another referrer.
    triples = [(100 + u, u, u - 1) for u in range(2, 41)]
    triples += [(300, 60, 60), (301, 50, 51), (302, 51, 50), (303, 52, 51), (304, 70, 1), (305, 70, 2)]
    got = {r[0]: tuple(r) for r in referral_chain_root(_leads(spark, triples)).collect()}
    expected = brute_chains(triples)
    assert got == expected
    assert got[40] == (40, 39, 1, 39) and got[52] == (52, 51, None, None) and got[70][1] == 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_chains_on_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    leads = jobs.Inputs(spark, base).leads.select("leads_id", "user_id", "leads_from_user_id").collect()
    got = {r[0]: tuple(r) for r in jobs.referral_chain_root(spark, base).collect()}
    assert got == brute_chains([tuple(r) for r in leads])


def test_communities_on_a_small_graph(spark):
    parts = [(1, 10), (2, 10), (2, 11), (3, 11), (9, 12), (4, 13), (5, 13), (5, 14), (6, 14), (8, 15)]
    df = spark.createDataFrame(parts, "user_id bigint, group_id bigint")
    got = {r[0]: tuple(r) for r in group_buy_communities(df).collect()}
    assert got == brute_components(parts)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_communities_on_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pairs = jobs.paid_participations(spark, base).select("user_id", "group_id").distinct().collect()
    got = {r[0]: tuple(r) for r in jobs.group_buy_communities(spark, base).collect()}
    assert got == brute_components([tuple(r) for r in pairs])


def test_long_chain_of_groups_settles_in_few_rounds(spark):
    ids = list(range(1, 4097))
    random.Random(5).shuffle(ids)
    pairs = [(user, group) for group, users in enumerate(zip(ids, ids[1:])) for user in users]
    part = spark.createDataFrame(pairs, "user_id long, group_id long")
    got = group_buy_communities(part, max_rounds=19).distinct().groupBy("community_id", "size").count().collect()
    assert [tuple(row) for row in got] == [(1, 4096, 4096)]
