"""Monthly campaign reports built on the campaign operators' outputs.

Each report aggregates one of the relations of :mod:`leadfunnel.plans.campaign` down to a
handful of rows per month.  Distinct counts go through :func:`distinct_counts`, rankings
through a filtered ``row_number`` (planned as a per-task top-k ahead of the shuffle), and
percentiles through :func:`nearest_rank_percentiles`, so no group is ever gathered into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.functions.time import month_label
from leadfunnel.operators.counting import distinct_counts
from leadfunnel.operators.quantiles import nearest_rank_percentiles
from leadfunnel.operators.spine import month_spine, spread_over_months
from leadfunnel.plans.campaign import campaign_products

MILESTONES = {
    "connected": "fst_net_diff",
    "appointed": "fst_apt_diff",
    "attended": "fst_atd_diff",
    "finished": "fst_fin_diff",
    "ordered": "fst_ord_diff",
}


def funnel_rates_by_month(funnel: DataFrame) -> DataFrame:
    """Leads reaching each milestone and the order rate, per touch month and channel class."""
    measures = {"leads": ("leads_id", None)}
    measures.update({name: ("leads_id", F.col(c).isNotNull()) for name, c in MILESTONES.items()})
    counts = distinct_counts(funnel, ["mon", "channel_fifth"], measures)
    return counts.select(
        "mon",
        "channel_fifth",
        *measures,
        (F.col("ordered") / F.col("leads")).alias("order_rate"),
    )


def latency_percentiles(funnel: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of hours to connection and to order."""
    measures = {
        "fst_net_diff": ("n_net", {"net_p50": 50, "net_p90": 90}),
        "fst_ord_diff": ("n_ord", {"ord_p50": 50, "ord_p90": 90}),
    }
    return nearest_rank_percentiles(funnel, ["mon", "channel_fifth"], measures)


def invite_conversion(leads: DataFrame) -> DataFrame:
    """Leads and conversions by founder invitation and group outcome, per touch month.

    ``leads`` is the conversion feature table, or the group attribution it is built on:
    both hold the same (lead, month, invitation, outcome, order latency) rows.
    """
    groups = ["mon", "invited_by", "group_success"]
    counts = distinct_counts(
        leads,
        groups,
        {"leads": ("leads_id", None), "converted": ("leads_id", F.col("fst_ord_diff").isNotNull())},
    )
    return counts.select(*groups, "leads", "converted", (F.col("converted") / F.col("leads")).alias("rate"))


def campaign_monthly_kpis(heads: DataFrame, leads: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Groups founded and succeeded, and campaign leads matched, invited and converted, per lead month.

    ``leads`` is the conversion feature table or the group attribution it is built on.
    """
    spine = month_spine(heads.sparkSession, cfg.lead_months).select("mon")
    groups = distinct_counts(
        heads.where(F.col("mon").isin(*cfg.lead_months)),
        ["mon"],
        {"groups": ("group_id", None), "succeeded": ("group_id", F.col("group_success") == 1)},
    )
    lead_counts = distinct_counts(
        leads.where(F.col("mon").isin(*cfg.lead_months)),
        ["mon"],
        {
            "leads": ("leads_id", None),
            "matched": ("leads_id", F.col("invited_by").isNotNull()),
            "invited": ("leads_id", F.col("invited_by") == 1),
            "converted": ("leads_id", F.col("fst_ord_diff").isNotNull()),
        },
    )
    counts = ["groups", "succeeded", "leads", "matched", "invited", "converted"]
    out = spine.join(groups, "mon", "left").join(lead_counts, "mon", "left")
    return out.select("mon", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def group_outcomes_by_month(heads: DataFrame, members: DataFrame) -> DataFrame:
    """Groups, founders, first-time founders and distinct members per founding month and outcome."""
    rows = heads.join(members, "group_id", "left").select(
        "mon", "group_success", "group_id", "founder_id", "found_rnn", F.col("member_id").alias("_member")
    )
    return distinct_counts(
        rows,
        ["mon", "group_success"],
        {
            "groups": ("group_id", None),
            "founders": ("founder_id", None),
            "first_time_founders": ("founder_id", F.col("found_rnn") == 1),
            "members": ("_member", None),
        },
    )


def top_referring_founders(referrals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` founders with the most referred orders to date in each report month."""
    w = Window.partitionBy("mon").orderBy(
        F.col("referral_orders").desc_nulls_last(),
        F.col("referral_leads").desc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
    )
    ranked = referrals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "mon", F.col("rank").cast("int"), "user_id", "referral_orders", "referral_leads"
    )


def lifecycle_mix(lifecycle: DataFrame) -> DataFrame:
    """Paying users per lifecycle bucket and report month; a user has one row per month."""
    return lifecycle.groupBy("mon", "lifetime").agg(F.count("user_id").alias("users"))


def referral_outcomes_by_touch_month(edge_facts: DataFrame) -> DataFrame:
    """Referred leads per touch month and campaign flag, and how many ordered, at all or that month."""
    return distinct_counts(
        edge_facts,
        ["touch_mon", "chi"],
        {
            "leads": ("leads_id", None),
            "ordered": ("leads_id", F.col("order_mon").isNotNull()),
            "same_month": ("leads_id", F.col("order_mon") == F.col("touch_mon")),
        },
    )


def coin_totals_by_month(flows: DataFrame) -> DataFrame:
    """Coins issued and exchanged in total per month, and the users active each way.

    ``monthly_coin_flow`` has one row per user and month, so counting non-NULL values
    counts users.
    """
    return flows.groupBy("mon").agg(
        F.count("issued").alias("issuers"),
        F.count("exchanged").alias("exchangers"),
        F.sum("issued").cast("long").alias("issued"),
        F.sum("exchanged").cast("long").alias("exchanged"),
    )


def trial_level_path(trials: DataFrame) -> DataFrame:
    """Leads per (first, last) trial level, and how many attended and finished."""
    return trials.groupBy("fst_apt_level", "lst_apt_level").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("atd_times") > 0, F.lit(1))).alias("attended"),
        F.count(F.when(F.col("fin_times") > 0, F.lit(1))).alias("finished"),
    )


def enrolment_level_mix(enrolment: DataFrame) -> DataFrame:
    """Enrolled users per class level at each report month start; a user has one row per month."""
    return enrolment.groupBy("mon", "level").agg(F.count("user_id").alias("users"))


def founder_cohorts(heads: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Founders per first-founding month, and how many of them found again in each later report month.

    The cohort table has one row per founder; activity is reduced to distinct
    (founder, report month) before it meets the cohorts, so active founders add at most
    one row per month.
    """
    # The least date, not the least string: Spark hashes groups of dates but sorts groups of strings.
    first = F.date_format(F.min(F.to_date("mon", "yyyy-MM")), "yyyy-MM").alias("cohort")
    cohorts = heads.where(F.col("found_rnn") == 1).groupBy("founder_id").agg(first)
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("founders"))
    grid = spread_over_months(sizes, cfg.report_months, ["mon"], since=F.to_date(F.concat("cohort", F.lit("-01"))))
    activity = heads.where(F.col("mon").isin(*cfg.report_months)).select("founder_id", "mon").distinct()
    active = (
        activity.join(cohorts, "founder_id")
        .where(F.col("mon") >= F.col("cohort"))
        .groupBy("cohort", "mon")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    out = grid.join(active, ["cohort", "mon"], "left")
    return out.select(
        "cohort", "mon", F.col("founders").cast("long"), F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active")
    )


# ---------------------------------------------------------------------------------------
# Reports over segments, referral chains and communities
# ---------------------------------------------------------------------------------------

SIZE_BANDS = ((1, 1, "1"), (2, 5, "2-5"), (6, 20, "6-20"))


def founder_segment_profiles(segments: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Founders per segment and the mean of each profile feature, to name the segments."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("founders"), *[F.avg(c).alias(f"mean_{c}") for c in features]
    )


def referral_depth_mix(chains: DataFrame, founder_ids: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Users per referral-chain depth and kind of chain root.

    The root kind is ``founder`` when the root founded a paid campaign group, else
    ``paying`` when it made a qualifying course purchase, else ``other``; users on or
    leading into a cycle have NULL depth and kind ``cycle``.
    """
    roots = chains.select("user_id", "root_user_id", "depth")
    kinds = (
        founder_ids.select(F.col("user_id").alias("root_user_id"), F.lit(1).alias("_founder"))
        .join(first_orders.select(F.col("user_id").alias("root_user_id"), F.lit(1).alias("_paying")), "root_user_id", "full")
    )
    kind = (
        F.when(F.col("root_user_id").isNull(), "cycle")
        .when(F.col("_founder") == 1, "founder")
        .when(F.col("_paying") == 1, "paying")
        .otherwise("other")
    )
    labelled = roots.join(kinds, "root_user_id", "left").select("user_id", "depth", kind.alias("root_kind"))
    return labelled.groupBy("depth", "root_kind").agg(F.count(F.lit(1)).alias("users"))


def _size_band(size: F.Column) -> F.Column:
    band = F.when(size.isNull(), "none")
    for lo, hi, label in SIZE_BANDS:
        band = band.when(size.between(lo, hi), label)
    return band.otherwise(f"{SIZE_BANDS[-1][1] + 1}+")


def community_conversion(funnel: DataFrame, communities: DataFrame) -> DataFrame:
    """Campaign leads, conversions and order rate by the size band of the lead user's
    group-buy community (``none`` when the user bought in no paid campaign group).

    ``funnel`` is the campaign funnel or the feature table built on it; a lead's user and
    order latency are fixed by the funnel, so both give the same counts.
    """
    leads = funnel.groupBy("leads_id", "user_id").agg(
        F.max(F.col("fst_ord_diff").isNotNull().cast("int")).alias("_converted")
    )
    sized = leads.join(communities.select("user_id", "size"), "user_id", "left")
    out = sized.groupBy(_size_band(F.col("size")).alias("size_band")).agg(
        F.count_distinct("leads_id").alias("leads"),
        F.count_distinct(F.when(F.col("_converted") == 1, F.col("leads_id"))).alias("converted"),
    )
    return out.select("size_band", "leads", "converted", (F.col("converted") / F.col("leads")).alias("rate"))


def campaign_revenue(
    group_buy: DataFrame, group_orders: DataFrame, products: DataFrame, channels: DataFrame, cfg: CampaignConfig = DEFAULT
) -> DataFrame:
    """Orders, buyers and money of campaign group buys per payment month and sales channel.

    An order counts once, by its latest paid version, however many participations name it.
    Refunded orders count as paid, and are given separately too.
    """
    campaign = group_buy.join(campaign_products(products, cfg), "sku_code").select(F.col("order_id").alias("id")).distinct()
    version = F.struct("pay_time", "status", "pay_amount_cents", "channel_id", "user_id")
    paid = group_orders.where("pay_time is not null and status is not null and status != 0")
    orders = paid.groupBy("id").agg(F.max(version).alias("v")).join(campaign, "id", "left_semi").select("v.*")
    refunded = F.col("status") == 850
    # Per buyer first, so that counting buyers needs no set of ids.
    by_buyer = (
        orders.join(channels.select("channel_id", "channel_third"), "channel_id", "left")
        .groupBy(month_label("pay_time").alias("mon"), "channel_third", "user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("pay_amount_cents").alias("paid_cents"),
            F.count(F.when(refunded, 1)).alias("refunded_orders"),
            F.sum(F.when(refunded, F.col("pay_amount_cents")).otherwise(0)).alias("refunded_cents"),
        )
    )
    sums = {name: F.sum(name).alias(name) for name in ("orders", "paid_cents", "refunded_orders", "refunded_cents")}
    return by_buyer.groupBy("mon", "channel_third").agg(
        sums["orders"], F.count("user_id").alias("buyers"), sums["paid_cents"], sums["refunded_orders"], sums["refunded_cents"]
    )


def time_to_order_curves(funnel: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """How many campaign leads are still without an order each day after the touch, per channel class.

    A lead without an order may still place one, so it counts as at risk for as long as it was
    observed, to the end of the as-of day, and then leaves without lowering the curve (the
    Kaplan-Meier estimate).  Each touch time of a lead is an entry of its own; entries with an order
    before the touch are left out.  There is a row for each day on which an entry ordered.
    """
    entries = funnel.groupBy("leads_id", "is_cc_touch_time", "channel_fifth").agg(F.min("fst_ord_diff").alias("hours"))
    end = F.lit(cfg.as_of).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1))
    observed = F.timestamp_diff("DAY", F.col("is_cc_touch_time"), end)
    entries = entries.where("hours IS NULL OR hours >= 0").select(
        "channel_fifth", F.coalesce(F.floor(F.col("hours") / 24), observed).cast("long").alias("day"), "hours"
    )
    counts = entries.groupBy("channel_fifth", "day").agg(F.count("*").alias("n"), F.count("hours").alias("ordered"))
    # A class has at most one row for each day since the first touch.
    of_class = Window.partitionBy("channel_fifth")
    at_risk = F.sum("n").over(of_class.orderBy(F.desc("day")))
    days = counts.select("channel_fifth", "day", at_risk.alias("at_risk"), "ordered").where("ordered > 0")
    stayed = F.product(1 - F.col("ordered") / F.col("at_risk")).over(of_class.orderBy("day"))
    return days.select("channel_fifth", "day", "at_risk", "ordered", stayed.alias("remaining"))
