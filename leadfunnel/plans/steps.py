"""Single steps of the campaign report, each usable and checkable on its own.

These are the reads, filters, decodings, rankings and list building that the campaign
operators are assembled from, exposed with the same rules so a reader can inspect the
intermediate relation a feature comes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.functions.codes import group_outcome, role_label
from leadfunnel.functions.time import hour_diff
from leadfunnel.operators.ranking import first_per_key, sequence_within
from leadfunnel.plans import campaign as cp
from leadfunnel.sources.snapshots import month_start_snapshots, snapshot_as_of


def scan_snapshot_as_of(lead_snapshots: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """All lead snapshot rows of the as-of day, repeats kept."""
    return snapshot_as_of(lead_snapshots, cfg.as_of)


def scan_month_start_snapshots(service_plans: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """All enrolment plan rows taken on the first day of a report month, repeats kept."""
    return month_start_snapshots(service_plans, cfg.month_start_days)


def distinct_rows(group_buy: DataFrame) -> DataFrame:
    """Each distinct participation row once (NULLs compare equal)."""
    return group_buy.distinct()


def case_simple(group_buy: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Role label and group outcome decoded for every distinct participation row."""
    return group_buy.distinct().select(
        "gb_id",
        "identity",
        role_label("identity", cfg).alias("role"),
        "group_status",
        group_outcome("group_status").alias("group_success"),
    )


def filter_not_in_list(group_orders: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Group orders neither cancelled nor refunded; a NULL status is dropped too."""
    status = F.col("status")
    return group_orders.where(status.isNotNull() & ~status.isin(*cfg.excluded_order_statuses))


def filter_like(products: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Products of the campaign, found by an exact substring of the product name."""
    return cp.campaign_products(products, cfg)


def filter_between(lead_snapshots: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """As-of snapshot rows touched in the lead window.

    The report compares the touch day string against bare month strings, which keeps the
    days from the first lead month to the end of the last; the same range as timestamps is
    pushed into the Parquet scan.
    """
    return cp.touched_in_window(snapshot_as_of(lead_snapshots, cfg.as_of), cfg).select(
        "leads_id", "is_cc_touch_time"
    )


def window_sequence(group_buy: DataFrame) -> DataFrame:
    """Each user's distinct founder rows numbered in time order."""
    heads = group_buy.distinct().where(F.col("identity") == 0)
    order = ["created_time", "group_id", "sku_code", "group_status", "gb_id"]
    return sequence_within(heads, ["user_id"], order, "seq").select(
        "gb_id", "user_id", "group_id", "created_time", "seq"
    )


def window_first_last(class_bookings: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Trial bookings numbered within each user from the earliest and from the latest."""
    return cp.trial_bookings(class_bookings, cfg).select(
        "booking_id", "leads_id", "user_id", "levels", "created_time", "rnn1", "rnn2"
    )


def top1_per_key(class_bookings: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each lead's earliest trial booking, ties to the smallest booking id."""
    trials = cp.active_trials(class_bookings, cfg)
    return first_per_key(trials, ["leads_id"], ["created_time", "booking_id"]).select(
        "leads_id", "booking_id", "created_time", "levels"
    )


def agg_array(participations: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Sorted member lists per group and SKU, with their length."""
    return cp.member_lists(participations, cfg)


def fn_hour_diff(lead_snapshots: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Whole hours from touch to every milestone, per distinct as-of snapshot row."""
    touch = "is_cc_touch_time"
    return snapshot_as_of(lead_snapshots, cfg.as_of).distinct().select(
        "leads_id",
        hour_diff(touch, "first_connected_time").alias("net_hours"),
        hour_diff(touch, "first_appointed_time").alias("apt_hours"),
        hour_diff(touch, "first_attend_time").alias("atd_hours"),
        hour_diff(touch, "first_valid_finish_time").alias("fin_hours"),
        hour_diff(touch, "first_order_time").alias("ord_hours"),
    )
