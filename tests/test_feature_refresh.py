"""Which leads a refresh of the feature table lists, and what it publishes."""

import dataclasses
import os
from collections import defaultdict

import pytest

from leadfunnel import jobs
from leadfunnel.config import DEFAULT
from leadfunnel.plans.feature_table import feature_changes, read_features, refresh_features
from leadfunnel.plans.quality import MissingSnapshotError


def test_changes_are_told_by_sets_of_rows(spark):
    table = lambda *rows: spark.createDataFrame(rows, "leads_id long, mon string, n int")
    earlier = table((1, "a", 1), (1, "a", 1), (2, "a", 1), (3, "a", None), (4, "a", 1), (4, "b", 2), (5, "a", 1), (None, "a", 1))
    current = table((1, "a", 1), (3, "a", 0), (4, "a", 2), (4, "b", 1), (5, "a", 1), (5, "b", None), (6, None, None), (None, "a", 1))
    got = {row.leads_id: (row.change, row.changed_columns) for row in feature_changes(current, earlier).collect()}
    assert got == {2: ("removed", None), 3: ("changed", ["n"]), 4: ("changed", []), 5: ("changed", ["mon", "n"]), 6: ("new", None)}
    assert feature_changes(current.limit(0), earlier.limit(0)).isEmpty()


def test_rerun_publishes_nothing_new(spark, tmp_path):
    path = str(tmp_path / "features")
    table = lambda *rows: spark.createDataFrame(rows, "leads_id long, mon string")
    days = spark.createDataFrame([(1, DEFAULT.as_of)], "leads_id long, data_dt string")
    files = lambda: sorted(name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet"))
    refresh_features(table((1, "2021-07")), table(), days, path, DEFAULT)
    first = files()
    assert first and refresh_features(table((1, "2021-07")), table((1, "2021-07")), days, path, DEFAULT).isEmpty() and files() == first
    refresh_features(table((1, "2021-08")), table(), days, path, DEFAULT)
    assert [tuple(row) for row in read_features(spark, path, DEFAULT.as_of).collect()] == [(1, "2021-08")]
    before = files()
    with pytest.raises(MissingSnapshotError):
        refresh_features(table((2, "2021-07")), table(), days, path, dataclasses.replace(DEFAULT, as_of="2022-05-02"))
    assert files() == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replacing_the_listed_leads_gives_the_new_table(spark, data_root, folder, tmp_path):
    base, path = os.path.join(data_root, folder), str(tmp_path / "features")
    listed = {row.leads_id for row in jobs.feature_refresh(spark, base, path=path).collect()}
    tables = []
    for day in ("2022-04-30", DEFAULT.as_of):
        leads = defaultdict(set)
        for row in jobs.conversion_features(spark, base, dataclasses.replace(DEFAULT, as_of=day)).collect():
            leads[row.leads_id].add(repr(row))
        tables.append(leads)
    old, new = tables
    assert listed == {lead for lead in old.keys() | new.keys() if old.get(lead) != new.get(lead)}
    published = defaultdict(set)
    for row in read_features(spark, path, DEFAULT.as_of).collect():
        published[row.leads_id].add(repr(row))
    assert published == new


def test_missing_day_lists_no_lead(spark, sf001):
    assert jobs.feature_refresh(spark, sf001, dataclasses.replace(DEFAULT, as_of="2023-01-01")).isEmpty()
