"""The campaign's operators, from paid participations to the conversion feature table.

Each function takes DataFrames (and a :class:`CampaignConfig`) and returns a DataFrame, so
callers can compose them and Catalyst plans the whole chain at once.  Only row numbers within a
key are computed and stored right away.  Deduplication is always on whole projected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.functions.codes import channel_class as channel_class_expr
from leadfunnel.functions.codes import grade_level, group_outcome, role_label
from leadfunnel.functions.time import day_label, hour_diff, month_diff, month_first_day, month_index, month_label
from leadfunnel.operators.panels import running_counts_from_first_month, trailing_mean
from leadfunnel.operators.ranking import sequence_within
from leadfunnel.operators.spine import spread_over_months
from leadfunnel.sources.snapshots import month_start_snapshots, snapshot_as_of


def _ntz(ts) -> F.Column:
    return F.to_timestamp_ntz(F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")))


# ---------------------------------------------------------------------------------------
# Group buys
# ---------------------------------------------------------------------------------------


def campaign_products(products: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Products whose name contains the campaign product, code point by code point."""
    return products.where(F.col("spu_name").contains(cfg.campaign_product)).select("sku_code", "spu_name")


def paid_orders(group_orders: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Orders that were paid and neither cancelled nor refunded (a NULL status fails too)."""
    status = F.col("status")
    return group_orders.where(
        status.isNotNull() & ~status.isin(*cfg.excluded_order_statuses) & F.col("pay_time").isNotNull()
    ).select(F.col("id").alias("order_id"), F.col("channel_id").alias("chi"))


def paid_participations(
    group_buy: DataFrame, group_orders: DataFrame, products: DataFrame, cfg: CampaignConfig = DEFAULT
) -> DataFrame:
    """Paid participations in campaign-product group buys, with decoded role and outcome.

    The product filter is joined first (a fixed-size dimension, broadcast when small) so the
    order join only sees campaign participations.  Every matching order version is kept;
    versions that give equal rows collapse in the final ``distinct``.
    """
    return paid_participation_rows(group_buy, group_orders, products, cfg).distinct()


def paid_participation_rows(
    group_buy: DataFrame, group_orders: DataFrame, products: DataFrame, cfg: CampaignConfig = DEFAULT
) -> DataFrame:
    """The rows of :func:`paid_participations` before deduplication (works on a stream too)."""
    gb = group_buy.select("user_id", "group_id", "identity", "sku_code", "group_status", "order_id", "created_time")
    joined = gb.join(campaign_products(products, cfg), "sku_code").join(paid_orders(group_orders, cfg), "order_id")
    return joined.select(
        "user_id",
        month_label("created_time").alias("mon"),
        "created_time",
        role_label("identity", cfg).alias("identity"),
        "group_id",
        "sku_code",
        "spu_name",
        group_outcome("group_status").alias("group_success"),
        "chi",
    )


def founders(participations: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Distinct users with a founder participation, as ``user_id``."""
    return participations.where(F.col("identity") == cfg.founder_label).select("user_id").distinct()


def member_lists(participations: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per (group_id, sku_code): member user ids sorted, one entry per distinct member row."""
    members = participations.where(F.col("identity") == cfg.member_label)
    return members.groupBy("group_id", "sku_code").agg(
        F.sort_array(F.collect_list("user_id")).alias("member_id"),
        F.count(F.lit(1)).alias("n_members"),
    )


def group_heads(participations: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Founder rows with the founder's running group count ``found_rnn``.

    ``found_rnn`` counts a user's founder rows over all history in time order.
    """
    heads = participations.where(F.col("identity") == cfg.founder_label)
    heads = sequence_within(
        heads, ["user_id"], ["created_time", "group_id", "sku_code", "group_success", "chi"], "found_rnn"
    )
    return heads.select(
        "group_id", "mon", "sku_code", F.col("user_id").alias("founder_id"), "group_success", "chi", "found_rnn"
    )


def group_members(participations: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Distinct ``(group_id, member_id)`` pairs of member participations, whatever the SKU.

    This is what the member lists hold, one row per member: jobs that only match leads to
    groups or count members use it, so no group's members are gathered into one array.
    """
    members = participations.where(F.col("identity") == cfg.member_label)
    return members.select("group_id", F.col("user_id").alias("member_id")).distinct()


def group_roster(participations: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Founder rows with the founder's running group count and the group's member list.

    Member lists are built per group and SKU but attached by group alone, so a group whose
    members hold two SKUs yields a row per list; a group without members has a NULL list.
    """
    lists = member_lists(participations, cfg).select("group_id", "member_id")
    return group_heads(participations, cfg).join(lists, "group_id", "left").select(
        "group_id", "mon", "sku_code", "founder_id", "group_success", "chi", "found_rnn", "member_id"
    ).distinct()


# ---------------------------------------------------------------------------------------
# Leads and the funnel
# ---------------------------------------------------------------------------------------


def channel_class(channels: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each channel's class: direct link, push or parent app."""
    return channels.select("channel_id", channel_class_expr("channel_five_value", cfg).alias("channel_fifth"))


def touched_in_window(snapshots: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Snapshot rows whose touch time falls in the lead window (a NULL touch drops out)."""
    lo, hi = cfg.lead_window
    touch = F.col("is_cc_touch_time")
    return snapshots.where((touch >= _ntz(lo)) & (touch < _ntz(hi)))


def funnel_latency(
    leads: DataFrame, channels: DataFrame, lead_snapshots: DataFrame, cfg: CampaignConfig = DEFAULT
) -> DataFrame:
    """Campaign-channel domestic maths leads touched in the window, with hours to milestones.

    Only the as-of snapshot day is read, and the touch window is a half-open timestamp range
    so both reach the Parquet scan as pushed filters.
    """
    chans = channels.where(F.col("channel_third") == cfg.campaign_channel).select(
        F.col("channel_id").alias("init_channel_id"),
        channel_class_expr("channel_five_value", cfg).alias("channel_fifth"),
    )
    ld = leads.where((F.col("is_overseas") == 0) & (F.col("subject") == 1)).select(
        "leads_id", "user_id", "leads_from_user_id", "init_channel_id"
    )
    touch = F.col("is_cc_touch_time")
    snap = touched_in_window(snapshot_as_of(lead_snapshots, cfg.as_of), cfg)
    joined = ld.join(chans, "init_channel_id").join(snap, "leads_id")
    return joined.select(
        "leads_id",
        "user_id",
        "leads_from_user_id",
        "is_cc_touch_time",
        "init_channel_id",
        "channel_fifth",
        month_label("is_cc_touch_time").alias("mon"),
        hour_diff(touch, "first_connected_time").alias("fst_net_diff"),
        hour_diff(touch, "first_appointed_time").alias("fst_apt_diff"),
        hour_diff(touch, "first_attend_time").alias("fst_atd_diff"),
        hour_diff(touch, "first_valid_finish_time").alias("fst_fin_diff"),
        hour_diff(touch, "first_order_time").alias("fst_ord_diff"),
    ).distinct()


def attribute_to_groups(funnel: DataFrame, heads: DataFrame, members: DataFrame) -> DataFrame:
    """Funnel rows matched to the groups founded in the touch month that list the lead's user
    as a member (the roster rows whose member list holds the user).

    Keeps all funnel columns and adds group_id, founder_id, found_rnn, group_success and
    invited_by (1 if the referrer founded the group, 0 for another match, NULL for none).
    The match is an equi-join on (month, member): heads meet their group's member pairs,
    and the distinct (month, member, group) rows meet the funnel.
    """
    keep = ["group_id", "founder_id", "found_rnn", "group_success"]
    pairs = (
        heads.select("mon", *keep)
        .join(members, "group_id")
        .select("mon", F.col("member_id").alias("user_id"), *keep)
        .distinct()
    )
    matched = funnel.join(pairs, ["mon", "user_id"], "left")
    invited = (
        F.when(F.col("group_id").isNull(), F.lit(None).cast("int"))
        .when(F.col("leads_from_user_id") == F.col("founder_id"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return matched.withColumn("invited_by", invited)


def invite_attribution(funnel: DataFrame, heads: DataFrame, members: DataFrame) -> DataFrame:
    """Campaign leads with the groups they joined as members in the touch month."""
    return attribute_to_groups(funnel, heads, members).select(
        "leads_id",
        "user_id",
        "leads_from_user_id",
        "mon",
        "is_cc_touch_time",
        "group_id",
        "founder_id",
        "found_rnn",
        "group_success",
        "invited_by",
    ).distinct()


# ---------------------------------------------------------------------------------------
# Founder panels
# ---------------------------------------------------------------------------------------


def full_course_purchases(course_orders: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The qualifying orders.  A NULL in any tested column disqualifies one; refunded ones qualify."""
    c = F.col
    return course_orders.where(
        (c("course_package_type") == "1")
        & (c("is_short_course") == 0)
        & (c("course_package_teaching_method") != 1)
        & c("pay_time").isNotNull()
        & (c("is_mistake_order") == 0)
        & (c("is_test_order") == 0)
        & (c("order_type") != 90)
        & c("subject_type").isin(0, 1)
        & ~c("user_id").isin(*cfg.excluded_user_ids)
    )


def first_pay_times(course_orders: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The ``pay_time`` of each user's first qualifying full-course purchase."""
    return full_course_purchases(course_orders, cfg).groupBy("user_id").agg(F.min("pay_time").alias("pay_time"))


def first_paid_order(course_orders: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each user's first qualifying full-course purchase: ``pay_mon`` and ``pay_date``."""
    return first_pay_times(course_orders, cfg).select(
        "user_id", month_first_day("pay_time").alias("pay_mon"), day_label("pay_time").alias("pay_date")
    )


def lifecycle_by_month(first_orders: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Months since the first purchase and its bucket, per user and report month from then on."""
    pay_day = F.to_date("pay_mon")
    rows = spread_over_months(first_orders, cfg.lead_months, ["mon", "first_day"], since=pay_day)
    months = month_diff(pay_day, "first_day")
    bucket = (
        F.when(F.col("lifecycle") == 0, "M0")
        .when(F.col("lifecycle") <= 2, "M1-M2")
        .when(F.col("lifecycle") <= 6, "M3-M6")
        .otherwise("M7+")
    )
    return rows.select("user_id", months.alias("lifecycle"), "mon", "pay_date").select(
        "user_id", bucket.alias("lifetime"), "lifecycle", "mon", "pay_date"
    )


def referral_edge_facts(
    leads: DataFrame, lead_snapshots: DataFrame, channels: DataFrame, cfg: CampaignConfig = DEFAULT
) -> DataFrame:
    """Distinct (leads_from_user_id, leads_id, chi, touch_mon, order_mon) of referred leads.

    Domestic maths leads with a referrer and an as-of snapshot; ``chi`` is 1 for a campaign
    first channel and NULL otherwise.
    """
    ld = leads.where(
        (F.col("is_overseas") == 0) & (F.col("subject") == 1) & F.col("leads_from_user_id").isNotNull()
    ).select("leads_id", "leads_from_user_id", "init_channel_id")
    snap = snapshot_as_of(lead_snapshots, cfg.as_of).select(
        "leads_id",
        month_label("is_cc_touch_time").alias("touch_mon"),
        month_label("first_order_time").alias("order_mon"),
    )
    campaign = channels.where(F.col("channel_third") == cfg.campaign_channel).select(
        F.col("channel_id").alias("init_channel_id"), F.lit(1).alias("chi")
    ).distinct()
    joined = ld.join(snap, "leads_id").join(campaign, "init_channel_id", "left")
    return joined.select("leads_from_user_id", "leads_id", "chi", "touch_mon", "order_mon").distinct()


def referral_edges(edge_facts: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Referral edge facts repeated once per report month."""
    return spread_over_months(edge_facts, cfg.report_months, ["mon"]).select(
        "leads_from_user_id", "mon", "leads_id", "chi", "touch_mon", "order_mon"
    )


def cumulative_referrals(founder_ids: DataFrame, edge_facts: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per founder with a referred lead and report month: leads and orders to date.

    Each (founder, lead) is reduced to the first month it counts for each measure, so the
    edges are never repeated per month; one conditional count per month gives the totals.
    """
    campaign = F.col("chi") == 1
    # Spark hashes groups with a least date, but sorts those with a least string.
    touch, order = F.to_date("touch_mon", "yyyy-MM"), F.to_date("order_mon", "yyyy-MM")
    firsts = edge_facts.groupBy("leads_from_user_id", "leads_id").agg(
        F.min(touch).alias("t"),
        F.min(order).alias("o"),
        F.min(F.when(campaign, touch)).alias("tg"),
        F.min(F.when(campaign, order)).alias("og"),
    )
    firsts = firsts.select("leads_from_user_id", *[F.date_format(c, "yyyy-MM").alias(c) for c in ("t", "o", "tg", "og")])
    counts = running_counts_from_first_month(
        firsts,
        "leads_from_user_id",
        {"referral_leads": "t", "referral_orders": "o", "referral_group_leads": "tg", "referral_group_orders": "og"},
        cfg.report_months,
    )
    # Founders are kept after the counts, on one row per referrer and month: filtering the
    # edges first would shuffle them on the referrer alone, and a referrer with a large
    # share of the edges would then be reduced in a single task.
    founders = founder_ids.select(F.col("user_id").alias("leads_from_user_id")).distinct()
    return counts.join(founders, "leads_from_user_id").select(
        F.col("leads_from_user_id").alias("user_id"),
        "mon",
        "referral_leads",
        "referral_orders",
        "referral_group_leads",
        "referral_group_orders",
    )


def enrolment_level(service_plans: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Class level from the highest grade of each user's active plans on month-start days."""
    c = F.col
    plans = month_start_snapshots(service_plans, cfg.month_start_days).where(
        (c("deleted") == 0) & (c("la_id") != 0) & (c("status") == 1) & c("subject").isin(0, 1)
    )
    top = plans.groupBy("data_dt", "user_id").agg(F.max("grade").alias("_g"))
    return top.select(F.substring("data_dt", 1, 7).alias("mon"), "user_id", grade_level("_g").alias("level"))


def monthly_coin_flow(coin_ledger: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Coins issued and exchanged per user and month of creation since the ledger floor.

    Rows with one ``op_id`` are copies, so deduplicating the used columns (``op_id``
    included) equals whole-row deduplication without shuffling the free-text remarks.
    """
    rows = coin_ledger.select("op_id", "user_id", "op_type", "op_amount", "created_time").distinct()
    return coin_flow_sums(rows, cfg).drop("operations")


def coin_sums(cfg: CampaignConfig = DEFAULT) -> list[Column]:
    """Coins ``issued`` and ``exchanged``: sums that skip NULL amounts and are NULL without any amount."""
    kinds = {"issued": cfg.coin_issue_types, "exchanged": cfg.coin_exchange_types}
    return [F.sum(F.when(F.col("op_type").isin(*types), F.col("op_amount"))).cast("long").alias(name) for name, types in kinds.items()]


def coin_flow_sums(operations: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Number of distinct ``operations`` and their coins per user and month of creation; also on a stream."""
    c = F.col
    kinds = cfg.coin_issue_types + cfg.coin_exchange_types
    rows = operations.where((c("created_time") >= _ntz(cfg.coin_floor)) & c("op_type").isin(*kinds))
    return rows.groupBy("user_id", F.trunc("created_time", "month").alias("mon")).agg(*coin_sums(cfg), F.count("*").alias("operations"))


def trailing_coin_average(founder_ids: DataFrame, flows: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """A founder's mean monthly issued and exchanged coins over the 13 months to each report month."""
    return trailing_mean(
        flows,
        "user_id",
        month_index("mon"),
        ["issued", "exchanged"],
        cfg.report_months,
        founder_ids,
        cfg.coin_lookback_months,
    ).select("user_id", "mon", F.col("issued").cast("double"), F.col("exchanged").cast("double"))


def user_geo_profile(app_users: DataFrame, cities: DataFrame) -> DataFrame:
    """Users with registration, channel and the city tier and province of their phone city.

    The city name must match exactly as stored; a name under two provinces gives two rows.
    """
    users = app_users.select("user_id", "overseas_customers", "phone_city_name", "regist_time", "channel_id")
    city = cities.select(
        F.col("city_name_new").alias("phone_city_name"),
        F.col("city_level_new").alias("city_level"),
        "province_name",
    )
    return users.join(city, "phone_city_name", "left").select(
        "user_id", "overseas_customers", "city_level", "province_name", "phone_city_name", "regist_time", "channel_id"
    ).distinct()


def overseas_override(profile: DataFrame, prefix: str, cfg: CampaignConfig = DEFAULT) -> list[F.Column]:
    """City tier and province with overseas customers reported as the overseas tier and label."""
    overseas = F.col("overseas_customers") == 1
    return [
        F.when(overseas, F.lit(cfg.overseas_city_level)).otherwise(F.col("city_level")).alias(f"{prefix}city_level"),
        F.when(overseas, F.lit(cfg.overseas_province)).otherwise(F.col("province_name")).alias(f"{prefix}province_name"),
    ]


def active_trials(class_bookings: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Active trial bookings (course type 4, status 1) with an appointment, on the as-of day."""
    c = F.col
    return snapshot_as_of(class_bookings, cfg.as_of).where(
        (c("course_type") == 4) & (c("student_classroom_status") == 1) & c("student_appointed_time").isNotNull()
    )


_TRIAL_ORDER = ("created_time", "leads_id", "levels", "booking_id")


def trial_bookings(class_bookings: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Active trial bookings with an appointment, from the as-of snapshot, ranked both ways.

    ``rnn1`` numbers a user's bookings from the earliest ``created_time`` and ``rnn2`` from
    the latest (ties by lead, then level; NULLs last); ``booking_id`` ends both orders so
    equal bookings get stable numbers.
    """
    c = F.col
    b = active_trials(class_bookings, cfg)
    b = sequence_within(b, ["user_id"], list(_TRIAL_ORDER), "rnn1")
    desc = [c(x).desc_nulls_last() for x in _TRIAL_ORDER]
    return sequence_within(b, ["user_id"], desc, "rnn2")


def _latest_first(cols: tuple[str, ...]) -> F.Column:
    """A struct whose maximum is the first row in ``cols`` descending with NULLs last."""
    return F.struct(*[x for c in cols for x in (F.col(c).isNotNull(), F.col(c))])


def trial_summary(class_bookings: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per lead: first and last trial level, booking rank, distinct finish and attendance times.

    The rank from the earliest booking is a sequence number; the user's latest booking
    (rank 1 from the other end) is found by a per-user ``max`` of an ordering struct, which
    combines before the shuffle, instead of a second ranking pass.
    """
    trials = active_trials(class_bookings, cfg)
    # Keyed on a struct of the user so a NULL user matches itself, as in a window.
    latest = trials.groupBy(F.struct("user_id").alias("_user")).agg(
        F.max(_latest_first(_TRIAL_ORDER)).alias("_latest")
    )
    b = sequence_within(trials, ["user_id"], list(_TRIAL_ORDER), "rnn1")
    b = b.withColumn("_user", F.struct("user_id")).join(latest, "_user")
    is_latest = _latest_first(_TRIAL_ORDER) == F.col("_latest")
    return b.groupBy("leads_id").agg(
        F.max(F.when(F.col("rnn1") == 1, F.col("levels"))).alias("fst_apt_level"),
        F.max(F.when(is_latest, F.col("levels"))).alias("lst_apt_level"),
        F.max("rnn1").alias("apt_times"),
        F.count_distinct("valid_finish_time").alias("fin_times"),
        F.count_distinct("attend_time").alias("atd_times"),
    )


PANEL_COLUMNS = [
    "city_level",
    "province_name",
    "cls_max_level",
    "lifetime",
    "lifetime_detail",
    "ref_leads",
    "ref_ords",
    "ref_group_leads",
    "ref_group_ords",
    "avg_issued_coin",
    "avg_exchanged_coin",
]


def founder_monthly_panel(
    founder_ids: DataFrame,
    geo: DataFrame,
    enrolment: DataFrame,
    lifecycle: DataFrame,
    referrals: DataFrame,
    coins: DataFrame,
    cfg: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Founder features per report month: geography, level, lifecycle, referrals, coins.

    All four monthly inputs are joined on the same (founder, month) key, so they can share
    one partitioning.  A founder with two profiles has two rows per month.
    """
    base = spread_over_months(founder_ids.select(F.col("user_id").alias("founder_id")), cfg.report_months, ["mon"])
    profile = geo.select(F.col("user_id").alias("founder_id"), *overseas_override(geo, "", cfg))
    key = ["founder_id", "mon"]
    enrol = enrolment.select(F.col("user_id").alias("founder_id"), "mon", F.col("level").alias("cls_max_level"))
    life = lifecycle.select(
        F.col("user_id").alias("founder_id"), "mon", "lifetime", F.col("lifecycle").alias("lifetime_detail")
    )
    refs = referrals.select(
        F.col("user_id").alias("founder_id"),
        "mon",
        F.col("referral_leads").alias("ref_leads"),
        F.col("referral_orders").alias("ref_ords"),
        F.col("referral_group_leads").alias("ref_group_leads"),
        F.col("referral_group_orders").alias("ref_group_ords"),
    )
    coin = coins.select(
        F.col("user_id").alias("founder_id"),
        "mon",
        F.col("issued").alias("avg_issued_coin"),
        F.col("exchanged").alias("avg_exchanged_coin"),
    )
    panel = base.join(enrol, key, "left").join(life, key, "left").join(refs, key, "left").join(coin, key, "left")
    return panel.join(profile, "founder_id", "left").select("founder_id", "mon", *PANEL_COLUMNS)


# ---------------------------------------------------------------------------------------
# The conversion feature table
# ---------------------------------------------------------------------------------------

FEATURE_COLUMNS = [
    "leads_id",
    "mon",
    "is_cc_touch_time",
    "user_id",
    "leads_from_user_id",
    "invited_by",
    "founder_grouping_times",
    "group_success",
    "founder_city_level",
    "founder_province_name",
    "founder_cls_max_level",
    "founder_lifetime",
    "founder_lifetime_detail",
    "founrder_ref_leads",
    "founrder_ref_ords",
    "founrder_ref_group_leads",
    "founrder_ref_group_ords",
    "founder_avg_issued_coin",
    "founder_avg_exchanged_coin",
    "leads_city_level",
    "leads_province_name",
    "channel_fifth",
    "leads_chi_eql_reg",
    "fst_reg_diff",
    "fst_net_diff",
    "fst_apt_diff",
    "fst_atd_diff",
    "fst_fin_diff",
    "apt_times",
    "fst_apt_level",
    "lst_apt_level",
    "fin_times",
    "atd_times",
    "fst_ord_diff",
]

# Salt values over which leads without a group are spread in the panel join.
NULL_KEY_SALTS = 1024

_PANEL_TO_FEATURE = {
    "city_level": "founder_city_level",
    "province_name": "founder_province_name",
    "cls_max_level": "founder_cls_max_level",
    "lifetime": "founder_lifetime",
    "lifetime_detail": "founder_lifetime_detail",
    "ref_leads": "founrder_ref_leads",
    "ref_ords": "founrder_ref_ords",
    "ref_group_leads": "founrder_ref_group_leads",
    "ref_group_ords": "founrder_ref_group_ords",
    "avg_issued_coin": "founder_avg_issued_coin",
    "avg_exchanged_coin": "founder_avg_exchanged_coin",
}


def conversion_features(
    funnel: DataFrame,
    heads: DataFrame,
    members: DataFrame,
    panel: DataFrame,
    geo: DataFrame,
    trials: DataFrame,
    cfg: CampaignConfig = DEFAULT,
) -> DataFrame:
    """The 34-column conversion feature table: one row per distinct combination of a lead's
    funnel row, matched groups and profiles.

    Leads without a group carry a NULL founder key into the panel join.  They can never
    match, but hashed on NULL alone they would all land in one partition; a salt taken from
    the lead id spreads them, while matched rows keep salt 0, the panel's only value.  The
    attribution is computed once and joined once (no split and union).
    """
    attributed = attribute_to_groups(funnel, heads, members)
    panel_cols = panel.select(
        "founder_id", "mon", F.lit(0).alias("_salt"), *[F.col(k).alias(v) for k, v in _PANEL_TO_FEATURE.items()]
    )
    salt = F.when(F.col("founder_id").isNull(), F.pmod(F.xxhash64("leads_id"), F.lit(NULL_KEY_SALTS))).otherwise(0)
    with_panel = attributed.withColumn("_salt", salt.cast("int")).join(panel_cols, ["founder_id", "mon", "_salt"], "left")
    lead_geo = geo.select(
        "user_id",
        *overseas_override(geo, "leads_", cfg),
        F.col("channel_id").alias("_reg_channel"),
        F.col("regist_time").alias("_regist_time"),
    )
    full = with_panel.join(lead_geo, "user_id", "left").join(trials, "leads_id", "left")
    same_channel = F.when(F.col("init_channel_id") == F.col("_reg_channel"), F.lit(1)).otherwise(F.lit(0))
    return full.select(
        "leads_id",
        "mon",
        "is_cc_touch_time",
        "user_id",
        "leads_from_user_id",
        "invited_by",
        F.col("found_rnn").alias("founder_grouping_times"),
        "group_success",
        *_PANEL_TO_FEATURE.values(),
        "leads_city_level",
        "leads_province_name",
        "channel_fifth",
        same_channel.alias("leads_chi_eql_reg"),
        hour_diff("is_cc_touch_time", "_regist_time").alias("fst_reg_diff"),
        "fst_net_diff",
        "fst_apt_diff",
        "fst_atd_diff",
        "fst_fin_diff",
        "apt_times",
        "fst_apt_level",
        "lst_apt_level",
        "fin_times",
        "atd_times",
        "fst_ord_diff",
    ).distinct()
