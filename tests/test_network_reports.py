"""Reports over segments, referral chains and communities, against brute-force versions."""

import collections
import os

import pytest

from leadfunnel import jobs
from tests.test_graphs import brute_chains, brute_components


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_referral_depth_mix(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    inp = jobs.Inputs(spark, base)
    leads = [tuple(r) for r in inp.leads.select("leads_id", "user_id", "leads_from_user_id").collect()]
    founders = {r.user_id for r in inp.founder_ids().collect()}
    paying = {r.user_id for r in inp.first_orders().collect()}
    expected = collections.Counter()
    for _, _, root, depth in brute_chains(leads).values():
        if root is None:
            kind = "cycle"
        elif root in founders:
            kind = "founder"
        elif root in paying:
            kind = "paying"
        else:
            kind = "other"
        expected[(depth, kind)] += 1
    got = {(r.depth, r.root_kind): r.users for r in jobs.referral_depth_mix(spark, base).collect()}
    assert got == dict(expected)


def _band(size):
    if size is None:
        return "none"
    if size == 1:
        return "1"
    if size <= 5:
        return "2-5"
    if size <= 20:
        return "6-20"
    return "21+"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_community_conversion(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pairs = [tuple(r) for r in jobs.paid_participations(spark, base).select("user_id", "group_id").distinct().collect()]
    sizes = {u: s for u, _, s in brute_components(pairs).values()}
    leads, converted = collections.defaultdict(set), collections.defaultdict(set)
    for r in jobs.conversion_features(spark, base).select("leads_id", "user_id", "fst_ord_diff").collect():
        band = _band(sizes.get(r.user_id))
        leads[band].add(r.leads_id)
        if r.fst_ord_diff is not None:
            converted[band].add(r.leads_id)
    got = {r.size_band: (r.leads, r.converted, r.rate) for r in jobs.community_conversion(spark, base).collect()}
    assert set(got) == set(leads)
    for band, ids in leads.items():
        assert got[band][:2] == (len(ids), len(converted[band]))
        assert abs(got[band][2] - len(converted[band]) / len(ids)) < 1e-12
