"""Features as of the touch, plan periods, order curves, referrer scores and the backtest."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadfunnel import jobs
from leadfunnel.operators.running import running_sums
from leadfunnel.plans.graphs import referrer_influence
from leadfunnel.plans.histories import state_periods
from leadfunnel.plans.reports import time_to_order_curves
from leadfunnel.plans.touches import touch_time_features
from leadfunnel.sources.schemas import SCHEMAS
from tests.test_campaign_rules import at, bought, table


def test_running_sums_equal_plain_ones_for_a_key_with_most_rows(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, None]), n, rng.choice([None, 1, 2, 3])) for n in range(2000)]
    df = spark.createDataFrame(rows, "key int, at int, n int")
    got = {row.at: row.n for row in running_sums(df, ["key"], F.floor(F.col("at") / 50), ["at"], ["n"]).collect()}
    sums = {}
    for key, n, value in rows:
        sums[key] = sums.get(key) if value is None else (sums.get(key) or 0) + value
        assert got[n] == sums[key]


FUNNEL = "leads_id long, user_id long, leads_from_user_id long, is_cc_touch_time timestamp_ntz, channel_fifth string, fst_ord_diff long"


def test_events_at_or_after_the_touch_are_unknown(spark):
    touch = at("2021-09-10", 12)
    funnel = spark.createDataFrame([(1, 10, 20, touch, "a", None), (1, 10, 20, touch, "a", 3), (2, 11, None, touch, "a", None)], FUNNEL)
    groups = bought(
        spark, (10, 1, 1, at("2021-09-10", 11)), (10, 2, 1, touch), (20, 3, 0, at("2021-09-01")), (20, 3, 0, at("2021-09-02")), (20, 4, 1, at("2021-09-01"))
    )
    lead = {"leads_from_user_id": 20, "is_overseas": 0, "subject": 1}
    leads = table(spark, "leads", *[{"leads_id": n} | lead for n in (1, 3, 4)], {"leads_id": 5} | lead | {"subject": 2})
    seen = {"data_dt": "2022-05-01"}
    snapshots = table(
        spark,
        "lead_snapshots",
        {"leads_id": 1, "is_cc_touch_time": at("2021-09-01")} | seen,  # another touch of the same lead
        {"leads_id": 2} | seen,
        {"leads_id": 3, "is_cc_touch_time": at("2021-09-01"), "first_order_time": touch} | seen,
        {"leads_id": 4, "is_cc_touch_time": at("2021-09-11"), "first_order_time": at("2021-09-02")} | seen,
        {"leads_id": 5, "is_cc_touch_time": at("2021-09-01")} | seen,
    )
    coin = lambda op, kind, amount, made, logged=None: {
        "op_id": op, "user_id": 20, "op_type": kind, "op_amount": amount, "created_time": made, "logged_time": logged or made
    }
    coins = table(
        spark,
        "coin_ledger",
        coin(1, 1, 5, at("2020-09-10", 12)),  # exactly a year before
        coin(2, 1, 7, at("2020-09-10", 11)),  # older
        coin(3, 3, 1, at("2021-09-09"), at("2021-09-10", 11)),
        coin(3, 3, 1, at("2021-09-09"), at("2021-09-10", 11)),
        coin(4, 3, 9, at("2021-09-09"), touch),  # not logged yet
        coin(5, 2, None, at("2021-09-09")),
    )
    order = {"user_id": 20, "course_package_type": "1", "is_short_course": 0, "course_package_teaching_method": 0}
    order |= {"is_mistake_order": 0, "is_test_order": 0, "order_type": 1, "subject_type": 1}
    orders = table(spark, "course_orders", order | {"pay_time": at("2021-09-08", 13)}, order | {"pay_time": at("2021-09-09", 13)})
    got = {tuple(row)[0]: tuple(row)[2:] for row in touch_time_features(funnel, groups, leads, snapshots, coins, orders).collect()}
    assert got == {1: (1, 1, 1, 1, 6, None, 1, 1), 2: (0, None, None, None, None, None, None, 0)}


def test_periods_give_back_the_snapshots(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        rows = {tuple(row) for row in spark.read.parquet(f"{base}/service_plans.parquet").select(
            "plan_id", "data_dt", "user_id", "grade", "deleted", "la_id", "status", "subject"
        ).collect()}
        rows = {row for row in rows if row[1] and len(row[1]) == 10 and row[1][4] == row[1][7] == "-"}
        days = sorted({row[1] for row in rows})
        periods = jobs.enrolment_history(spark, base).collect()
        back = [(p[0], day, *p[3:]) for p in periods for day in days if p[1] <= day < (p[2] or "9999")]
        assert len(back) == len(set(back)) and set(back) == rows


def test_a_missing_day_ends_a_period_and_null_states_are_equal(spark):
    days = ["2021-01-01", "2021-02-01", "2021-03-01", "2021-04-01"]
    rows = [(1, day, None) for day in (days[0], days[1], days[3])] + [(2, day, day == days[2]) for day in days] + [(3, "2021/01/01", None)]
    got = state_periods(spark.createDataFrame([*rows, rows[0]], "id int, data_dt string, state boolean"), "id", ["state"])
    assert {tuple(row) for row in got.collect()} == {
        (1, days[0], days[2], None), (1, days[3], None, None),
        (2, days[0], days[2], False), (2, days[2], days[3], True), (2, days[3], None, False),
    }


def test_leads_without_an_order_leave_the_curve_as_it_is(spark):
    early, late = at("2022-04-01"), at("2022-04-30")
    rows = [(1, early, 5), (2, early, 30), (3, early, None), (4, late, None), (5, early, -1), (6, early, 29)]
    funnel = spark.createDataFrame([(n, n, None, touch, "a", hours) for n, touch, hours in rows], FUNNEL)
    # Day 0: 5 at risk; day 1: leads 2 and 6 of 4; lead 4 is observed for two days.
    got = [tuple(row) for row in time_to_order_curves(funnel).orderBy("day").collect()]
    assert got == [("a", 0, 5, 1, pytest.approx(0.8)), ("a", 1, 4, 2, pytest.approx(0.4))]


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_solves_the_equations_with_cycles_and_repeated_links(spark, seed):
    rng = random.Random(seed)
    links = {(rng.randrange(40), rng.choice([0, 1, rng.randrange(60)])): rng.randint(1, 3) for _ in range(70)}
    links = {pair: n for pair, n in links.items() if pair[0] != pair[1]} | {(100, 101): 1, (101, 100): 2}
    nodes = sorted({node for pair in links for node in pair})
    at_node = {node: i for i, node in enumerate(nodes)}
    move = np.zeros((len(nodes), len(nodes)))
    for (user, referrer), n in links.items():
        move[at_node[referrer], at_node[user]] = n
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.where(out > 0, out, 1), 1 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * move, np.full(len(nodes), 0.15 / len(nodes)))
    df = spark.createDataFrame([(u, r, n) for (u, r), n in links.items()], "user_id long, referrer_id long, links long")
    got = {row.user_id: row for row in referrer_influence(df).collect()}
    assert sorted(got) == nodes
    assert all(abs(got[node].score / exact[i] - 1) < 1e-3 for node, i in at_node.items())
    assert all(got[node].referred_leads == sum(n for (_, r), n in links.items() if r == node) for node in nodes)
