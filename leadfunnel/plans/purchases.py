"""What came before full-course purchases, and what brings them about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.functions.time import hour_diff
from leadfunnel.operators.running import running_max
from leadfunnel.plans import campaign as cp
from leadfunnel.session import store
from leadfunnel.sources.snapshots import snapshot_as_of

#: Steps of a user's path; at equal times the earlier one here comes first.
STEPS = ("found", "join", "refer", "touch", "trial", "exchange")


def order_attribution(
    course_orders: DataFrame, leads: DataFrame, lead_snapshots: DataFrame, channels: DataFrame, cfg: CampaignConfig = DEFAULT
) -> DataFrame:
    """Each full-course purchase with the last sales contact at or before it, if any.

    A contact is a first touch of one of the user's leads, of any channel.  Contacts and purchases
    are put in one time line per user, so a user with many of both is not expanded into pairs.
    """
    touches = snapshot_as_of(lead_snapshots, cfg.as_of).where("is_cc_touch_time IS NOT NULL").select("leads_id", "is_cc_touch_time")
    known = leads.select("leads_id", "user_id", "leads_from_user_id", "init_channel_id").join(touches.distinct(), "leads_id")
    touch = F.struct("is_cc_touch_time", "leads_id", "leads_from_user_id", "init_channel_id")
    contacts = known.select("user_id", F.col("is_cc_touch_time").alias("at"), F.lit(False).alias("is_order"), touch.alias("touch"))
    orders = cp.full_course_purchases(course_orders, cfg).select(
        "user_id", F.col("pay_time").alias("at"), F.lit(True).alias("is_order"), "package_order_id"
    )
    line = store(contacts.unionByName(orders, allowMissingColumns=True), "contacts-and-purchases")
    found = running_max(line, ["user_id"], F.to_date("at"), ["at", "is_order"], ["touch"]).where("is_order")
    classes = channels.select(F.col("channel_id").alias("init_channel_id"), "channel_third").join(
        cp.channel_class(channels, cfg).withColumnRenamed("channel_id", "init_channel_id"), "init_channel_id"
    )
    return found.select("package_order_id", "user_id", "at", "touch.*").join(classes, "init_channel_id", "left").select(
        "package_order_id",
        "user_id",
        "leads_id",
        F.col("is_cc_touch_time").alias("touch_time"),
        F.col("leads_from_user_id").alias("referrer_id"),
        "channel_third",
        "channel_fifth",
        hour_diff(F.col("is_cc_touch_time"), "at").cast("long").alias("hours"),
    )


def purchase_paths(
    app_users: DataFrame,
    participations: DataFrame,
    leads: DataFrame,
    lead_snapshots: DataFrame,
    class_bookings: DataFrame,
    coin_ledger: DataFrame,
    course_orders: DataFrame,
    cfg: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Number of users and buyers per order of steps before the first full-course purchase.

    ``path`` names each step once, by its earliest time, and is empty for users without any.
    """
    role = lambda label: participations.where(F.col("identity") == label).select("user_id", "created_time")
    touches = snapshot_as_of(lead_snapshots, cfg.as_of).select("leads_id", "is_cc_touch_time")
    times = {
        "found": role(cfg.founder_label),
        "join": role(cfg.member_label),
        "refer": leads.where("user_id != leads_from_user_id").select("leads_from_user_id", "created_time"),
        "touch": leads.select("leads_id", "user_id").join(touches, "leads_id").select("user_id", "is_cc_touch_time"),
        "trial": cp.active_trials(class_bookings, cfg).select("user_id", "attend_time"),
        "exchange": coin_ledger.where(F.col("op_type").isin(*cfg.coin_exchange_types)).select("user_id", "created_time"),
        "paid": cp.first_pay_times(course_orders, cfg),
    }
    events = None
    for name, rows in times.items():
        rows = rows.toDF("user_id", name)
        events = rows if events is None else events.unionByName(rows, allowMissingColumns=True)
    first = events.groupBy("user_id").agg(*[F.min(name).alias(name) for name in times])

    before = lambda name: F.col(name).isNotNull() & (F.col("paid").isNull() | (F.col(name) < F.col("paid")))
    steps = [F.when(before(name), F.struct(F.col(name).alias("at"), F.lit(n).alias("rank"), F.lit(name).alias("name"))) for n, name in enumerate(STEPS)]
    path = F.array_join(F.transform(F.array_sort(F.array_compact(F.array(*steps))), lambda step: step["name"]), ">")
    return app_users.select("user_id").join(first, "user_id", "left").groupBy(path.alias("path")).agg(
        F.count("*").alias("users"), F.count("paid").alias("buyers")
    )


def invitation_effect(features: DataFrame) -> DataFrame:
    """Conversion of leads invited by their group's founder, per touch month, against comparable leads.

    Leads are compared within strata of equal month, channel class, city tier and founder lifecycle.
    ``expected_rate`` is what the invited leads would convert at if they did like the other members'
    leads of their stratum; strata without such leads are left out of everything but ``invited``.
    """
    strata = ["mon", "channel_fifth", "leads_city_level", "founder_lifetime"]
    leads = features.where("invited_by IS NOT NULL").groupBy(*strata, "leads_id").agg(
        F.max("invited_by").alias("invited"), F.max(F.col("fst_ord_diff").isNotNull().cast("int")).alias("converted")
    )
    of = lambda invited, value: F.sum(F.when(F.col("invited") == invited, value).otherwise(0))
    counts = leads.groupBy(*strata).agg(
        of(1, 1).alias("m"), of(1, F.col("converted")).alias("m_converted"), of(0, 1).alias("n"), of(0, F.col("converted")).alias("n_converted")
    )
    m, n = F.col("m"), F.col("n")
    p, q = F.col("m_converted") / F.nullif(m, F.lit(0)), F.col("n_converted") / F.nullif(n, F.lit(0))
    both = lambda value: F.sum(F.when((m > 0) & (n > 0), value))
    sums = counts.groupBy("mon").agg(
        F.sum("m").alias("invited"),
        F.coalesce(both(m), F.lit(0)).alias("matched"),
        both(F.col("m_converted")).alias("converted"),
        both(m * q).alias("expected"),
        both(m * m * (p * (1 - p) / m + q * (1 - q) / n)).alias("variance"),
    )
    matched = F.nullif(F.col("matched"), F.lit(0))
    return sums.select(
        "mon",
        "invited",
        "matched",
        (F.col("converted") / matched).alias("invited_rate"),
        (F.col("expected") / matched).alias("expected_rate"),
        (F.sqrt("variance") / matched).alias("std_error"),
    )
