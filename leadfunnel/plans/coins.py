"""Unspent loyalty coins, when coins lapse a year after issue and the oldest are spent first.

Think of a user's coins as numbered in their order of issue.  Spending and expiry both take the
lowest numbers left, so what a user has lost is told by one number.  Seen from the start of a day,
all that happens in the day then moves that number by a fixed step, held between two bounds: a rule
of three numbers, and rules of successive days combine.  So days are folded apart from each other,
and an account with a large share of all operations is spread over as many tasks as it has days.

There is one exception.  Coins of 29 February expire on 28 February, among those issued a day
earlier.  On such a day older coins can outlive newer ones, and no three numbers describe it; its
operations are followed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.functions.time import years_later
from leadfunnel.operators.running import running_sums
from leadfunnel.session import store

UNBOUNDED = 1 << 62
EVENT = "user_id long, day date, amount long, number long, leap boolean, later boolean"


class Purse:
    """One user's coins by number: those below ``gone`` are gone, except ``early`` to ``limit``."""

    def __init__(self, gone: int):
        self.gone = gone
        self.early = self.limit = 0

    def spend(self, amount: int, issued: int) -> int:
        """Take up to ``amount`` of the coins left out of ``issued`` so far; returns how many."""
        early = min(amount, self.limit - self.early)
        rest = min(amount - early, issued - self.gone)
        self.early += early
        self.gone += rest
        return early + rest

    def expire(self, amount: int, number: int, leap: bool) -> int:
        """Drop what is left of an issue of ``amount`` coins up to ``number``; returns how many."""
        older = number - amount
        if leap and self.early == self.limit and self.gone < older:
            self.early, self.limit, self.gone = self.gone, older, older
        if number <= self.limit:
            lost = max(0, number - self.early)
            self.early += lost
        else:
            lost = max(0, number - self.gone)
            self.gone += lost
        return lost


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield batch()
            held.clear()
    yield batch()


def day_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(user_id, day, step, low, high) from events in order: a day turns ``gone`` into
    ``gone + step``, but at least ``low`` and at most ``high``."""

    def rules() -> Iterator[tuple]:
        for (user, day), events in groupby(_rows(batches), itemgetter(0, 1)):
            step, low, high = 0, 0, UNBOUNDED
            for _, _, amount, number, _, _ in events:
                if amount > 0:
                    low, high = max(low, number), max(high, number)
                else:
                    step, low, high = step - amount, min(low - amount, number), min(high - amount, number)
            yield user, day, step, low, high

    yield from _batches(rules(), ["user_id", "day", "step", "low", "high"], [pa.int64(), pa.date32(), *[pa.int64()] * 3])


def day_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(user_id, day, gone) at the start of each day, from rules and single events in order."""

    def starts() -> Iterator[tuple]:
        for user, days in groupby(_rows(batches), itemgetter(0)):
            purse = Purse(0)
            for day, rows in groupby(days, itemgetter(1)):
                yield user, day, purse.gone
                for _, _, amount, number, leap, _, step, low, high in rows:
                    if step is not None:
                        purse.gone = min(max(purse.gone + step, low), high)
                    elif amount > 0:
                        purse.expire(amount, number, leap)
                    else:
                        purse.spend(-amount, number)

    yield from _batches(starts(), ["user_id", "day", "gone"], [pa.int64(), pa.date32(), pa.int64()])


def day_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(user_id, spent, expired, uncovered, expiring) of each day, from its start and its events."""

    def totals() -> Iterator[tuple]:
        for (user, _), events in groupby(_rows(batches), itemgetter(0, 1)):
            purse = Purse(next(events)[-1])
            spent = uncovered = expired = expiring = 0
            for _, _, amount, number, leap, later, _ in events:
                if amount < 0:
                    taken = purse.spend(-amount, number)
                    spent, uncovered = spent + taken, uncovered - amount - taken
                elif later:
                    expiring += purse.expire(amount, number, leap)
                else:
                    expired += purse.expire(amount, number, leap)
            yield user, spent, expired, uncovered, expiring

    names = ["user_id", "spent", "expired", "uncovered", "expiring"]
    yield from _batches(totals(), names, [pa.int64()] * 5)


def _lapse_of_leap_day(day: str) -> Column:
    """Whether coins of a 29 February expire on this day."""
    return F.dayofmonth(F.date_add(F.add_months(day, -12), 1)) == 29


def coin_balances(
    coin_ledger: DataFrame, cfg: CampaignConfig = DEFAULT, as_of: str | None = None, notice_days: int = 30
) -> DataFrame:
    """Per user: coins added, spent, expired and left at the start of ``as_of``.

    Positive amounts add coins, whatever the operation's type; negative ones take coins that have
    not expired, the oldest first.  ``uncovered`` is what was asked for beyond the coins there
    were, and is not owed later.  ``expiring`` is the part of ``balance`` that expires within
    ``notice_days``.  An operation counts once however often it is delivered, and NULL and zero
    amounts do nothing.  added = spent + expired + balance for every user.
    """
    end = F.lit(as_of or cfg.as_of).cast("timestamp_ntz")
    kinds = cfg.coin_issue_types + cfg.coin_exchange_types
    rows = coin_ledger.where(F.col("op_type").isin(*kinds) & (F.col("created_time") < end) & (F.col("op_amount") != 0))
    rows = rows.select("op_id", "user_id", "op_amount", "created_time").distinct()
    rows = store(rows.withColumn("number", F.when(F.col("op_amount") > 0, F.col("op_amount"))), "coin-operations")
    numbered = running_sums(rows, ["user_id"], F.to_date("created_time"), ["created_time", "op_id"], ["number"])

    made = F.col("created_time")
    event = lambda at, leap: [
        "user_id", "op_id", at.alias("at"), F.col("op_amount").alias("amount"), F.coalesce("number", F.lit(0)).alias("number"), leap.alias("leap")
    ]
    spending = numbered.where("op_amount < 0").select(event(made, F.lit(False)))
    expiry = numbered.where("op_amount > 0").select(event(years_later(made, 1), F.date_format(made, "MM-dd") == "02-29"))
    events = spending.unionByName(expiry.where(F.col("at") <= end + F.make_dt_interval(F.lit(notice_days))))
    events = events.select("*", F.to_date("at").alias("day"), (F.col("at") > end).alias("later"))
    events = store(events, "coin-events")

    columns = [field.split()[0] for field in EVENT.split(", ")]
    # Coins are gone from the instant they expire, so expiry comes before spending.
    order = ["at", F.col("amount") < 0, "op_id"]
    by_day = lambda df: df.repartition("user_id", "day").sortWithinPartitions("user_id", "day", *order)
    rules = by_day(events.where(~_lapse_of_leap_day("day"))).select(columns).mapInArrow(
        day_rules, "user_id long, day date, step long, low long, high long"
    )
    steps = events.where(_lapse_of_leap_day("day")).unionByName(rules, allowMissingColumns=True)
    steps = steps.repartition("user_id").sortWithinPartitions("user_id", "day", *order)
    starts = steps.select(*columns, "step", "low", "high").mapInArrow(day_starts, "user_id long, day date, gone long")
    # The start of a day has no time, and so comes before the day's events.
    folded = by_day(events.unionByName(starts, allowMissingColumns=True)).select(*columns, "gone")
    folded = folded.mapInArrow(day_totals, "user_id long, spent long, expired long, uncovered long, expiring long")

    added = rows.select("user_id", F.coalesce("number", F.lit(0)).alias("added"))
    totals = ["added", "spent", "expired", "uncovered", "expiring"]
    sums = folded.unionByName(added, allowMissingColumns=True).groupBy("user_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in totals]
    )
    balance = (F.col("added") - F.col("spent") - F.col("expired")).alias("balance")
    return sums.select("user_id", "added", "spent", "expired", "uncovered", balance, "expiring")
