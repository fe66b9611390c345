"""Streaming jobs end equal to their batch forms, across several micro-batches and a restart."""

import datetime as dt

import pytest

from leadfunnel.plans import campaign as cp
from leadfunnel.plans.lead_state import LeadStateTable, lead_state_upsert
from leadfunnel.plans.sessions import coin_sessions
from leadfunnel.session import prepare
from leadfunnel.sources.schemas import SCHEMAS
from leadfunnel.streaming import (
    clean_ledger,
    coin_flow_table,
    read_coin_sessions,
    read_stream,
    start_coin_flow,
    start_coin_sessions,
    start_lead_state,
    start_ledger_dedup,
    start_participations,
)
from tests.oracle import rows_of_spark

D = dt.datetime

# Coin operations made up for the test, in the order they are logged.  Operation 2 is
# logged 25 days after it happened, in the next month; operation 1 has a copy that lands
# in the second file; type 5 and rows before the ledger floor do not count.
LEDGER_FILES = [
    [
        (1, 10, 1, 5, D(2021, 7, 30), D(2021, 7, 30), "a"),
        (5, 10, 1, 9, D(2020, 6, 1), D(2021, 7, 30, 1), "too early"),
        (4, 12, 5, 1, D(2021, 7, 30), D(2021, 7, 30, 2), "other type"),
    ],
    [
        (2, 10, 2, -3, D(2021, 7, 31, 23), D(2021, 8, 25), "late"),
        (1, 10, 1, 5, D(2021, 7, 30), D(2021, 7, 30), "a"),
        (3, 11, 9, None, D(2021, 8, 2), D(2021, 8, 26), None),
        (6, 10, 3, 7, D(2021, 8, 1), D(2021, 8, 27), "b"),
    ],
]
LEDGER_LATER = [
    (7, 11, 2, 4, D(2021, 8, 20), D(2021, 9, 2), "c"),
    (6, 10, 3, 7, D(2021, 8, 1), D(2021, 8, 27), "b"),
]


def _land(spark, folder, rows, table):
    # One file per landing, so a stream reading one file per batch sees the rows in the
    # order the test lands them (several files from one write have no set order).
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.fixture()
def session(spark):
    return prepare(spark)


def _flow(session, path):
    return coin_flow_table(session, path).read().select("user_id", "issued", "exchanged", "mon")


def _batch_flow(session, rows):
    ledger = session.createDataFrame(rows, SCHEMAS["coin_ledger"])
    return cp.monthly_coin_flow(ledger).select("user_id", "issued", "exchanged", "mon")


def test_coin_flow_stream_counts_late_rows_and_copies_once(session, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "flow")
    for rows in LEDGER_FILES:
        _land(session, landing, rows, "coin_ledger")
    start_coin_flow(read_stream(session, landing, "coin_ledger", 1), out, ckpt).awaitTermination()
    seen = [r for f in LEDGER_FILES for r in f]
    assert _sorted(_flow(session, out)) == _sorted(_batch_flow(session, seen))
    # A restart with the same checkpoint reads only the new file; the late copy of
    # operation 6 is not counted again.
    _land(session, landing, LEDGER_LATER, "coin_ledger")
    start_coin_flow(read_stream(session, landing, "coin_ledger", 1), out, ckpt).awaitTermination()
    assert _sorted(_flow(session, out)) == _sorted(_batch_flow(session, seen + LEDGER_LATER))


def test_grown_table_is_unchanged_by_totals_it_holds(session, tmp_path):
    table = coin_flow_table(session, str(tmp_path / "flow"))
    assert table.read().count() == 0
    first, second = (session.createDataFrame(rows, SCHEMAS["coin_ledger"]) for rows in LEDGER_FILES)
    table.add(cp.coin_flow_sums(first))
    table.add(cp.coin_flow_sums(first.union(second).dropDuplicates(["op_id"])))
    before = _sorted(table.read())
    table.add(cp.coin_flow_sums(first))
    table.add(cp.coin_flow_sums(first.limit(0)))
    assert _sorted(table.read()) == before


def test_new_checkpoint_on_existing_tables(session, tmp_path):
    landing, out, flow = str(tmp_path / "in"), str(tmp_path / "clean"), str(tmp_path / "flow")
    seen = []
    for turn, rows in enumerate([*LEDGER_FILES, LEDGER_LATER]):
        seen += rows
        # Several files, in no set order.
        session.createDataFrame(rows, SCHEMAS["coin_ledger"]).repartition(3).write.mode("append").parquet(landing)
        stream = lambda: read_stream(session, landing, "coin_ledger", 2)
        start_coin_flow(stream(), flow, str(tmp_path / f"flow-{turn}")).awaitTermination()
        start_ledger_dedup(stream(), out, str(tmp_path / f"clean-{turn}")).awaitTermination()
        ledger = session.createDataFrame(seen, SCHEMAS["coin_ledger"])
        assert _sorted(_flow(session, flow)) == _sorted(_batch_flow(session, seen))
        assert _sorted(clean_ledger(session, out).read()) == _sorted(ledger.distinct())


def M(minute, second=0):
    return D(2021, 8, 1, minute // 60, minute % 60, second)


# Operations made up for the test.  Pauses of exactly 30 minutes stay within a session; operation 3
# comes last and joins the first two sessions of user 10, and operation 5 comes twice.
ACTIVITY_FILES = [
    [(1, 10, 1, 5, M(0), M(0), None), (2, 10, 2, -3, M(60), M(60), None), (4, 10, 5, 9, M(90, 1), M(91), None)],
    [(5, 11, 7, None, M(29), M(95), None), (6, 11, 3, None, M(59), M(96), None), (5, 11, 7, None, M(29), M(95), None)],
    [(3, 10, 9, 1, M(30), M(600), "late"), (5, 11, 7, None, M(29), M(95), None)],
]
SESSIONS = [
    (10, M(0), M(60), 3, 6, -3),
    (10, M(90, 1), M(90, 1), 1, None, None),
    (11, M(29), M(59), 2, None, None),
]


def test_coin_sessions_are_extended_and_joined_by_late_rows(session, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "spans")
    for rows in ACTIVITY_FILES[:2]:
        _land(session, landing, rows, "coin_ledger")
    start_coin_sessions(read_stream(session, landing, "coin_ledger", 1), out, ckpt).awaitTermination()
    assert read_coin_sessions(session, out).where("user_id = 10").count() == 3
    _land(session, landing, ACTIVITY_FILES[2], "coin_ledger")
    start_coin_sessions(read_stream(session, landing, "coin_ledger", 1), out, ckpt).awaitTermination()
    assert _sorted(read_coin_sessions(session, out)) == SESSIONS
    every = session.createDataFrame([r for f in ACTIVITY_FILES for r in f], SCHEMAS["coin_ledger"])
    assert _sorted(coin_sessions(every)) == SESSIONS


@pytest.mark.parametrize("gap", [dt.timedelta(seconds=1), dt.timedelta(minutes=7), dt.timedelta(days=400)])
def test_sessions_equal_a_walk_through_all_operations(session, gap):
    # Made-up times, among them pairs exactly one gap apart.
    times = [D(1969, 12, 31, 23, 55) + dt.timedelta(seconds=(n * n * 37) % 9000) for n in range(200)]
    times += [time + gap for time in times[:20]]
    rows = [(n, n % 2, 1, 1, time, time, None) for n, time in enumerate(times)]
    expected = []
    for user in (0, 1):
        for time in sorted(time for n, time in enumerate(times) if n % 2 == user):
            if not expected or expected[-1][0] != user or time - expected[-1][2] > gap:
                expected.append([user, time, time, 0])
            expected[-1][2:] = [time, expected[-1][3] + 1]
    found = coin_sessions(session.createDataFrame(rows, SCHEMAS["coin_ledger"]), gap).drop("issued", "exchanged")
    assert sorted(map(list, found.collect())) == expected


def test_ledger_dedup_stream_keeps_each_operation_once(session, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "clean")
    for rows in LEDGER_FILES:
        _land(session, landing, rows, "coin_ledger")
    start_ledger_dedup(read_stream(session, landing, "coin_ledger", 1), out, ckpt).awaitTermination()
    _land(session, landing, LEDGER_LATER, "coin_ledger")
    start_ledger_dedup(read_stream(session, landing, "coin_ledger", 1), out, ckpt).awaitTermination()
    got = rows_of_spark(clean_ledger(session, out).read())
    expected = {r[0]: r for f in LEDGER_FILES + [LEDGER_LATER] for r in f}
    assert sorted(r[0] for r in got) == sorted(expected)
    assert sorted(got, key=repr) == sorted(expected.values(), key=repr)


def T(day, hour=0):
    return D(2022, 4, day, hour)


# Snapshot rows made up for the test, landing with days out of order and a malformed day.
SNAPSHOT_FILES = [
    [(1, "2022-04-30", T(1), T(2), T(3), None, None, None), (2, "2022-04-29", T(5), None, None, None, None, T(9))],
    [(1, "2022-04-28", T(1), None, None, None, None, None), (3, "2022/04/30", T(7), None, None, None, None, None)],
    [(2, "2022-04-30", T(5), T(6), None, None, None, None), (2, "2022-04-30", T(5), None, None, None, None, None)],
]


def test_lead_state_stream_equals_batch_upsert(session, tmp_path):
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    table = LeadStateTable(session, str(tmp_path / "state"))
    for rows in SNAPSHOT_FILES[:2]:
        _land(session, landing, rows, "lead_snapshots")
    start_lead_state(read_stream(session, landing, "lead_snapshots", 1), table, ckpt).awaitTermination()
    _land(session, landing, SNAPSHOT_FILES[2], "lead_snapshots")
    start_lead_state(read_stream(session, landing, "lead_snapshots", 1), table, ckpt).awaitTermination()
    every = session.createDataFrame([r for f in SNAPSHOT_FILES for r in f], SCHEMAS["lead_snapshots"])
    assert _sorted(table.current()) == _sorted(lead_state_upsert(every))
    assert [r.data_dt for r in table.quarantine().collect()] == ["2022/04/30"]
    # A new checkpoint reads everything again: the state and the quarantine stay as they are.
    start_lead_state(read_stream(session, landing, "lead_snapshots", 1), table, ckpt + "-new").awaitTermination()
    assert _sorted(table.current()) == _sorted(lead_state_upsert(every))
    assert table.quarantine().count() == 1


def test_participation_stream_equals_batch(session, tmp_path):
    base = tmp_path / "tables"
    # Orders and products made up for the test: order 100 has a stale cancelled copy,
    # order 103 is missing, and one product is not in the campaign.
    orders = [
        (100, 1, 7, 1, 10, D(2021, 7, 1), D(2021, 7, 1)),
        (100, 1, 7, 0, 10, D(2021, 7, 1), D(2021, 7, 1)),
        (101, 2, 8, 1, 10, D(2021, 7, 2), D(2021, 7, 2)),
        (102, 3, None, 850, 10, D(2021, 7, 3), D(2021, 7, 3)),
        (104, 4, 9, None, 10, D(2021, 7, 4), D(2021, 7, 4)),
    ]
    products = [("s1", "初级15节思维训练课", 100), ("s2", "other", 100)]
    session.createDataFrame(orders, SCHEMAS["group_orders"]).write.parquet(str(base / "group_orders.parquet"))
    session.createDataFrame(products, SCHEMAS["products"]).write.parquet(str(base / "products.parquet"))
    files = [
        [(1, 1, 50, 0, "s1", 1, 100, D(2021, 7, 1)), (2, 2, 50, 1, "s1", 1, 101, D(2021, 7, 2))],
        [(2, 2, 50, 1, "s1", 1, 101, D(2021, 7, 2)), (3, 3, 50, 1, "s1", 2, 102, D(2021, 7, 3))],
        [(4, 4, 51, 3, "s1", None, 103, D(2021, 7, 4)), (5, 2, 51, None, "s2", 0, 101, D(2021, 7, 5))],
    ]
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    for rows in files[:2]:
        _land(session, landing, rows, "group_buy")
    start_participations(read_stream(session, landing, "group_buy", 1), str(base), out, ckpt).awaitTermination()
    _land(session, landing, files[2], "group_buy")
    start_participations(read_stream(session, landing, "group_buy", 1), str(base), out, ckpt).awaitTermination()
    every = session.createDataFrame([r for f in files for r in f], SCHEMAS["group_buy"])
    batch = cp.paid_participations(
        every, session.read.parquet(str(base / "group_orders.parquet")), session.read.parquet(str(base / "products.parquet"))
    )
    got = session.read.parquet(out).select(*batch.columns)
    assert _sorted(got) == _sorted(batch)
    assert got.count() == 2

    # The missing order lands after its participation, and a participation comes days late.
    session.createDataFrame([(103, 4, 5, 1, 10, D(2021, 7, 4), D(2021, 7, 9))], SCHEMAS["group_orders"]).write.mode("append").parquet(
        str(base / "group_orders.parquet")
    )
    late = [(6, 1, 52, 0, "s1", 0, 100, D(2021, 6, 1))]
    _land(session, landing, late, "group_buy")
    start_participations(read_stream(session, landing, "group_buy", 1), str(base), out, ckpt).awaitTermination()
    every = every.union(session.createDataFrame(late, SCHEMAS["group_buy"]))
    batch = cp.paid_participations(
        every, session.read.parquet(str(base / "group_orders.parquet")), session.read.parquet(str(base / "products.parquet"))
    )
    got = session.read.parquet(out).select(*batch.columns)
    assert _sorted(got) == _sorted(batch)
    assert got.count() == 4
