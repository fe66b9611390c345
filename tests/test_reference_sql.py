"""Every job with reference SQL returns exactly the SQL's rows, on regular and odd tables."""

import pytest

from leadfunnel import jobs
from leadfunnel.plans.sql import reference_sql
from tests.oracle import compare, duck_connection

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    import os

    base = os.path.join(data_root, folder)
    con = duck_connection(base)
    df = getattr(jobs, name)(spark, base)
    assert compare(df, con, reference_sql()[name]) == []


@pytest.mark.parametrize("name", NAMES)
def test_returns_rows(spark, sf001, name):
    assert getattr(jobs, name)(spark, sf001).limit(1).count() == 1


# Jobs that number rows within a key over range partitions, or build on such numbers.
# The larger tables spread a key over several partitions, where the counts of earlier
# partitions must line up with the rows they are added to.
NUMBERED = [
    "window_first_last",
    "trial_summary",
    "window_sequence",
    "group_roster",
    "trial_level_path",
    "conversion_features",
]


@pytest.mark.parametrize("name", NUMBERED)
def test_numbering_matches_reference_sql_on_larger_tables(spark, data_root, name):
    import os

    base = os.path.join(data_root, "sf0.1")
    con = duck_connection(base)
    df = getattr(jobs, name)(spark, base)
    assert compare(df, con, reference_sql()[name]) == []
