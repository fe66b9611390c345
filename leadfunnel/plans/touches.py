"""What was known about a lead at its first touch: features without later activity.

The conversion feature table describes a founder by whole months, the touch month included, so a
model trained on it sees activity from after the touch.  Here every count and sum stops right
before the touch.

Leads are not joined to the events of their referrer, which would pair each lead of an active
referrer with all of that referrer's history.  Instead events and touches are put in one time line
per user, and running sums along it are read off at the touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.functions.time import epoch_micros, years_later
from leadfunnel.operators.running import running_sums
from leadfunnel.plans import campaign as cp
from leadfunnel.session import store
from leadfunnel.sources.snapshots import snapshot_as_of

COINS = ("issued", "exchanged")
MEASURES = [
    "joined_groups",
    "founded_groups",
    "ref_leads",
    "ref_orders",
    "paid",
    *[f"{name}{kind}" for name in COINS for kind in ("", "_rows", "_old", "_old_rows")],
]


def _events(df: DataFrame, user: str, at: str | Column, **measures: Column) -> DataFrame:
    """Events of ``df`` at a time that is not NULL, with the measures that they add to."""
    at = F.col(at) if isinstance(at, str) else at
    found = df.select(F.col(user).alias("user_id"), at.alias("at"), *[c.cast("long").alias(m) for m, c in measures.items()])
    return found.where(F.col("at").isNotNull() & F.col("user_id").isNotNull())


def coin_events(coin_ledger: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Coins from the moment they are known, and again as ``_old`` from their creation.

    The sum of a window is what is known at its end, less what is older than its start.  An
    operation logged over a year after its creation is in no window, and is left out.
    """
    lo, hi = (cp._ntz(t) for t in cfg.lead_window)
    made, logged = F.col("created_time"), F.col("logged_time")
    kinds = {"issued": cfg.coin_issue_types, "exchanged": cfg.coin_exchange_types}
    rows = coin_ledger.where(
        (made >= years_later(lo, -1)) & (made < hi) & (logged <= years_later(made, 1)) & F.col("op_type").isin(*sum(kinds.values(), ()))
        & F.col("op_amount").isNotNull()
    )
    rows = rows.select("op_id", "user_id", "op_type", "op_amount", "created_time", "logged_time").distinct()
    amount = {name: F.when(F.col("op_type").isin(*types), F.col("op_amount")) for name, types in kinds.items()}

    def columns(suffix: str) -> dict[str, Column]:
        sums = {f"{name}{suffix}": amount[name] for name in COINS}
        return sums | {f"{name}{suffix}_rows": amount[name].isNotNull() for name in COINS}

    known = _events(rows, "user_id", F.greatest(made, logged), **columns(""))
    return known.unionByName(_events(rows, "user_id", made, **columns("_old")), allowMissingColumns=True)


def touch_time_features(
    funnel: DataFrame,
    participations: DataFrame,
    leads: DataFrame,
    lead_snapshots: DataFrame,
    coin_ledger: DataFrame,
    course_orders: DataFrame,
    cfg: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Per campaign lead and touch time: groups, referrals, coins and first purchase before that time.

    ``joined_groups`` is about the lead's user, ``converted`` about the lead, and everything else
    about its referrer.  Columns about the referrer are NULL for leads without one.  An event at
    the very time of the touch does not count.
    """
    # A lead's own touch and order, which may precede another touch time of the same lead.
    own = snapshot_as_of(lead_snapshots, cfg.as_of).groupBy("leads_id").agg(
        F.min("is_cc_touch_time").alias("touched"), F.min("first_order_time").alias("ordered")
    )
    own = store(own, "lead-milestones")
    touches = funnel.groupBy("leads_id", "is_cc_touch_time").agg(
        F.max("user_id").alias("member"),
        F.max("leads_from_user_id").alias("referrer"),
        F.max(F.col("fst_ord_diff").isNotNull().cast("int")).alias("converted"),
    )
    touches = store(touches.join(own, "leads_id"), "touches")

    one = F.lit(1)
    groups = participations.groupBy("user_id", "group_id").agg(
        F.min("created_time").alias("joined"),
        F.min(F.when(F.col("identity") == cfg.founder_label, F.col("created_time"))).alias("founded"),
    ).where(F.col("group_id").isNotNull())
    referred = leads.where((F.col("is_overseas") == 0) & (F.col("subject") == 1) & F.col("leads_from_user_id").isNotNull())
    referred = referred.select("leads_id", "leads_from_user_id").join(own, "leads_id")
    paid = cp.first_pay_times(course_orders, cfg)
    events = [
        _events(groups, "user_id", "joined", joined_groups=one),
        _events(groups, "user_id", "founded", founded_groups=one),
        _events(referred, "leads_from_user_id", "touched", ref_leads=one),
        _events(referred, "leads_from_user_id", "ordered", ref_orders=one),
        # A user has one first purchase, so the sum of their times is its time.
        _events(paid, "user_id", "pay_time", paid=epoch_micros("pay_time")),
        coin_events(coin_ledger, cfg),
    ]
    seen = {"member": F.col("is_cc_touch_time"), "referrer": F.col("is_cc_touch_time"), "year": years_later("is_cc_touch_time", -1)}
    for role, at in seen.items():
        of = touches.withColumn("role", F.lit(role)).withColumn("user_id", F.col("member" if role == "member" else "referrer"))
        events.append(of.select("user_id", at.alias("at"), "role", "leads_id", "is_cc_touch_time").where("user_id IS NOT NULL"))
    line = events[0]
    for more in events[1:]:
        line = line.unionByName(more, allowMissingColumns=True)

    # At equal times touches come first, so they see only what was before them.
    line = store(line.withColumn("is_event", F.col("role").isNull()), "time-lines")
    sums = running_sums(line, ["user_id"], F.to_date("at"), ["at", "is_event", "leads_id", "role"], MEASURES)
    of_role = lambda role, name: F.max(F.when(F.col("role") == role, F.col(name)))
    zero = F.lit(0).cast("long")
    seen = sums.where("role IS NOT NULL").groupBy("leads_id", "is_cc_touch_time").agg(
        of_role("member", "joined_groups").alias("joined_groups"),
        *[of_role("referrer", name).alias(name) for name in ("founded_groups", "ref_leads", "ref_orders", "paid")],
        *[
            F.when(
                F.coalesce(of_role("referrer", f"{name}_rows"), zero) > F.coalesce(of_role("year", f"{name}_old_rows"), zero),
                of_role("referrer", name) - F.coalesce(of_role("year", f"{name}_old"), zero),
            ).alias(name)
            for name in COINS
        ],
    )
    at = F.col("is_cc_touch_time")
    others = lambda name, own_time: F.coalesce(name, zero) - F.coalesce((F.col(own_time) < at).cast("long"), zero)
    of_referrer = lambda column, name: F.when(F.col("referrer").isNotNull(), column).alias(name)
    days = F.floor((epoch_micros(at) - F.col("paid")) / F.lit(86_400_000_000)).cast("long")
    return touches.join(seen, ["leads_id", "is_cc_touch_time"], "left").select(
        "leads_id",
        "is_cc_touch_time",
        F.coalesce("joined_groups", zero).alias("joined_groups"),
        of_referrer(F.coalesce("founded_groups", zero), "founded_groups"),
        of_referrer(others("ref_leads", "touched"), "ref_leads"),
        of_referrer(others("ref_orders", "ordered"), "ref_orders"),
        of_referrer(F.col("issued"), "issued"),
        of_referrer(F.col("exchanged"), "exchanged"),
        of_referrer(days, "paid_days"),
        "converted",
    )
