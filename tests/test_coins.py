"""Coin balances against a plain queue of lots per user."""

import datetime as dt
import os
import random

import pytest

from leadfunnel import jobs
from leadfunnel.plans.coins import coin_balances
from leadfunnel.sources.schemas import SCHEMAS
from leadfunnel.sources.tables import read_table

AS_OF = dt.datetime(2022, 5, 1)


def lapse(made):
    try:
        return made.replace(year=made.year + 1)
    except ValueError:  # 29 February
        return made.replace(year=made.year + 1, day=28)


def brute_balances(operations, as_of=AS_OF):
    """Spend each user's lots one by one."""
    users = {}
    for made, op, user, amount in sorted({(made, op, user, amount) for op, user, amount, made in operations}):
        users.setdefault(user, []).append((made, amount))
    out = set()
    for user, rows in users.items():
        lots, added, spent, uncovered = [], 0, 0, 0
        for made, amount in rows:
            if amount > 0:
                lots.append([lapse(made), amount])
                added += amount
                continue
            wanted = -amount
            for lot in lots:
                if lot[0] > made:
                    taken = min(wanted, lot[1])
                    lot[1] -= taken
                    wanted -= taken
                    spent += taken
            uncovered += wanted
        left = [lot for lot in lots if lot[0] > as_of]
        balance = sum(amount for _, amount in left)
        expiring = sum(amount for end, amount in left if end <= as_of + dt.timedelta(days=30))
        out.add((user, added, spent, added - spent - balance, uncovered, balance, expiring))
    return out


def ledger(spark, operations):
    rows = [(op, user, 1 if amount > 0 else 2, amount, made, made, None) for op, user, amount, made in operations]
    return spark.createDataFrame(rows, SCHEMAS["coin_ledger"])


def result(df):
    return {tuple(row) for row in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_equals_a_queue_of_lots_on_the_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = read_table(spark, base, "coin_ledger").where(
        "op_type IN (1, 2, 3, 6, 9) AND op_amount != 0 AND created_time < TIMESTAMP_NTZ '2022-05-01 00:00:00'"
    )
    rows = [tuple(row) for row in rows.select("op_id", "user_id", "op_amount", "created_time").collect()]
    assert result(jobs.coin_balances(spark, base)) == brute_balances(rows)


def test_coins_of_a_leap_day_expire_among_older_ones(spark):
    # Made-up operations around 28 and 29 February, and their expiry a year later.
    rng = random.Random(3)
    times = [dt.datetime(2020, 2, 27), dt.datetime(2020, 2, 28), dt.datetime(2020, 2, 29), dt.datetime(2020, 3, 1)]
    times += [dt.datetime(2021, 2, 27), *[dt.datetime(2021, 2, 28)] * 4, dt.datetime(2021, 3, 1)]
    rows = [
        (op, op % 60, rng.choice([5, 3, 2, -1, -4, -9]), rng.choice(times) + dt.timedelta(hours=rng.randrange(24)))
        for op in range(1500)
    ]
    for as_of in ("2021-02-28", "2021-03-01", "2021-01-29", "2022-05-01"):
        before = [row for row in rows if row[3] < dt.datetime.fromisoformat(as_of)]
        expected = brute_balances(before, dt.datetime.fromisoformat(as_of))
        assert result(coin_balances(ledger(spark, rows), as_of=as_of)) == expected


def test_uncovered_spending_leaves_no_debt_and_repeats_count_once(spark):
    day = lambda n: AS_OF - dt.timedelta(days=n)
    rows = [(1, 7, -5, day(9)), (2, 7, 8, day(8)), (2, 7, 8, day(8)), (3, 7, -3, day(7)), (4, 8, -2, day(1))]
    rows += [(5, 9, 4, lapse(AS_OF) - dt.timedelta(days=730)), (6, 9, 6, day(350))]  # one lapses as the day starts
    assert result(coin_balances(ledger(spark, rows))) == {
        (7, 8, 3, 0, 5, 5, 0),
        (8, 0, 0, 0, 2, 0, 0),
        (9, 10, 0, 4, 0, 6, 6),
    }


def test_no_operations_give_no_rows(spark):
    assert coin_balances(ledger(spark, [])).count() == 0
