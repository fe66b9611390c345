"""Periods of unchanged state, compressed from repeated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.sources.snapshots import well_formed_day


def state_periods(snapshots: DataFrame, key: str, state: list[str], day: str = "data_dt") -> DataFrame:
    """The longest runs of successive snapshot days on which ``key`` is present with equal ``state``.

    ``valid_from`` is the run's first day and ``valid_to`` the first snapshot day after it, NULL for
    a run that lasts to the latest day.  Snapshot days are all well-formed days of the table, so a
    day without the key ends its run.  Rows with a malformed day are ignored, NULL states are equal
    to each other, and repeated rows change nothing.

    A key has at most one row per snapshot day, so no key is large; only the short list of days is
    sorted in one task.
    """
    rows = snapshots.where(well_formed_day(day)).select(key, *state, day)
    by_day = Window.orderBy(day)
    days = rows.select(day).distinct().select(
        day, F.row_number().over(by_day).alias("_at"), F.lead(day).over(by_day).alias("_next")
    )
    same = Window.partitionBy(key, *state).orderBy("_at")
    # Along successive days, the day's number and its rank within the state rise together.
    runs = rows.join(days, day).withColumn("_run", F.col("_at") - F.dense_rank().over(same))
    return runs.groupBy(key, *state, "_run").agg(
        F.min(day).alias("valid_from"), F.max_by("_next", "_at").alias("valid_to")
    ).select(key, "valid_from", "valid_to", *state)


def enrolment_history(service_plans: DataFrame) -> DataFrame:
    """Each enrolment plan's periods of unchanged user, grade, advisor, status and subject."""
    return state_periods(service_plans, "plan_id", ["user_id", "grade", "deleted", "la_id", "status", "subject"])
