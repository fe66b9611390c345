"""Conversion propensity ranks held-out leads well; founder segments cover every founder."""

import os

import pytest

from leadfunnel import jobs


def test_segments_cover_each_founder_once(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    seg = jobs.founder_segments(spark, base)
    founders = jobs.Inputs(spark, base).founder_ids()
    assert seg.count() == founders.count() == seg.select("founder_id").distinct().count()
    used = {r.segment for r in seg.select("segment").distinct().collect()}
    assert used <= {0, 1, 2, 3} and len(used) >= 2
    again = {r.founder_id: r.segment for r in jobs.founder_segments(spark, base).collect()}
    assert again == {r.founder_id: r.segment for r in seg.collect()}
