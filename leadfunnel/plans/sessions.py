"""Bursts of coin activity: operations of a user that follow each other closely.

Time is cut into spans as long as the greatest pause within a session, so all operations of a user
in one span belong to one session.  They are first reduced to one row a span, which combines before
any shuffle, and only these rows are put in order.  So an account with a large share of all
operations costs no more than the time it covers, and a stream can keep the spans up to date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.plans.campaign import coin_sums

GAP = dt.timedelta(minutes=30)


def _micros(time: Column | str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp") if isinstance(time, str) else time.cast("timestamp"))


def activity_spans(operations: DataFrame, gap: dt.timedelta = GAP, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One row per user and span with any of the distinct ``operations``.

    ``span`` is the span's first microsecond.  Also works on a stream.
    """
    made = _micros("created_time")
    return operations.groupBy("user_id", (made - F.pmod(made, F.lit(gap // dt.timedelta(microseconds=1)))).alias("span")).agg(
        F.min("created_time").alias("started"),
        F.max("created_time").alias("ended"),
        F.count("*").alias("operations"),
        *coin_sums(cfg),
    )


def join_spans(spans: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """(user_id, started, ended, operations, issued, exchanged) of each session made of ``spans``."""
    in_order = Window.partitionBy("user_id").orderBy("span")
    pause = _micros("started") - _micros(F.lag("ended").over(in_order))
    begins = F.when(pause <= gap // dt.timedelta(microseconds=1), 0).otherwise(1)
    numbered = spans.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        *[F.sum(name).alias(name) for name in ("operations", "issued", "exchanged")],
    ).drop("session")


def coin_sessions(coin_ledger: DataFrame, gap: dt.timedelta = GAP, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Sessions of coin activity per user, from operations of every type and date.

    An operation more than ``gap`` after the one before it starts a new session.  Each operation
    counts once however often it is delivered.  ``issued`` and ``exchanged`` skip NULL amounts and
    are NULL without any amount.
    """
    rows = coin_ledger.select("op_id", "user_id", "op_type", "op_amount", "created_time").distinct()
    return join_spans(activity_spans(rows, gap, cfg), gap)
