"""The lead current-state table: merge laws, resume after a stop, and quarantine."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from leadfunnel.plans.lead_state import LeadStateTable, lead_state_upsert
from leadfunnel.plans.quality import MissingSnapshotError, require_snapshot_day, split_by_day_shape
from leadfunnel.sources.schemas import SCHEMAS
from leadfunnel.streaming import read_stream, start_lead_state
from tests.oracle import rows_of_spark


def T(day, hour=0):
    return dt.datetime(2022, 4, day, hour)


# Small snapshot history built for the test: lead 1 changes each day, lead 2 has two
# distinct rows on its last day, lead 3 appears once, and four rows carry malformed days.
ROWS = [
    (1, "2022-04-28", T(1), None, None, None, None, None),
    (1, "2022-04-29", T(1), T(2), None, None, None, None),
    (1, "2022-04-29", T(1), T(2), None, None, None, None),
    (1, "2022-04-30", T(1), T(2), T(3), None, None, None),
    (2, "2022-04-29", T(5), None, None, None, None, T(9)),
    (2, "2022-04-30", T(5), None, None, None, None, None),
    (2, "2022-04-30", T(5), T(6), None, None, None, None),
    (3, "2022-04-28", None, None, None, None, None, None),
    (3, "2022/04/30", T(7), T(8), T(8), T(8), T(8), T(8)),
    (4, "2022-4-30", T(1), None, None, None, None, None),
    (4, " 2022-04-30", T(1), None, None, None, None, None),
    (5, "2022-02-30", T(1), None, None, None, None, None),
]
DAYS = ["2022-04-28", "2022-04-29", "2022-04-30"]


@pytest.fixture()
def history(spark):
    return spark.createDataFrame(ROWS, SCHEMAS["lead_snapshots"])


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_batch_state_keeps_latest_day_and_greatest_tie(history):
    state = {r[0]: r for r in rows_of_spark(lead_state_upsert(history))}
    assert set(state) == {1, 2, 3}
    assert state[1][1] == "2022-04-30" and state[1][4] == T(3)
    # Two distinct rows on lead 2's last day: the one with a connection wins over NULL.
    assert state[2][1] == "2022-04-30" and state[2][3] == T(6)
    assert state[3][1] == "2022-04-28"


@pytest.mark.parametrize("order", [DAYS, DAYS[::-1], [DAYS[1], DAYS[0], DAYS[2]]])
def test_day_by_day_in_any_order_equals_batch(spark, history, tmp_path, order):
    table = LeadStateTable(spark, str(tmp_path / "state"))
    for day in order:
        table.merge(history.where(history.data_dt == day))
    assert _sorted(table.current()) == _sorted(lead_state_upsert(history))


def test_merging_a_day_twice_changes_nothing(spark, history, tmp_path):
    table = LeadStateTable(spark, str(tmp_path / "state"))
    assert table.current().count() == table.quarantine().count() == 0
    table.merge(history)
    before = _sorted(table.current())
    table.merge(history)
    table.merge(history.where(history.data_dt == DAYS[0]))
    assert _sorted(table.current()) == before


def test_malformed_days_are_set_aside_once(spark, history, tmp_path):
    table = LeadStateTable(spark, str(tmp_path / "state"))
    table.merge(history)
    table.merge(history)
    bad = sorted(r.data_dt for r in table.quarantine().collect())
    assert bad == sorted([" 2022-04-30", "2022-02-30", "2022-4-30", "2022/04/30"])
    assert {r.leads_id for r in table.current().collect()} == {1, 2, 3}


def test_stopped_stream_goes_on_where_it_left_off(spark, history, tmp_path):
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    for day in DAYS:
        history.where(history.data_dt == day).coalesce(1).write.mode("append").parquet(landing)

    class Stopping(LeadStateTable):
        """Stops after having stored the second batch, before the stream notes it as done."""

        merged = 0

        def merge(self, batch):
            super().merge(batch)
            self.merged += 1
            if self.merged == 2:
                raise RuntimeError("stopped by the test")

    stream = lambda: read_stream(spark, landing, "lead_snapshots", 1)
    stopping = Stopping(spark, str(tmp_path / "state"))
    with pytest.raises(StreamingQueryException):
        start_lead_state(stream(), stopping, ckpt).awaitTermination()
    resumed = Stopping(spark, str(tmp_path / "state"))
    resumed.merged = 2
    start_lead_state(stream(), resumed, ckpt).awaitTermination()
    assert resumed.merged == 4  # the batch that was not noted, and the last one
    assert _sorted(resumed.current()) == _sorted(lead_state_upsert(history.where(history.data_dt.isin(DAYS))))


def test_split_passes_well_formed_rows_unchanged(history):
    good, bad = split_by_day_shape(history)
    assert good.count() + bad.count() == history.count()
    assert _sorted(good) == sorted([tuple(r) for r in ROWS if r[1] in DAYS], key=repr)


def test_missing_as_of_day_stops_reports(history):
    require_snapshot_day(history, "2022-04-30")
    with pytest.raises(MissingSnapshotError):
        require_snapshot_day(history, "2022-05-01")
