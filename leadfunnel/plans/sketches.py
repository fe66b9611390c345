"""Approximate distinct counts and quantiles with bounded per-group memory.

HyperLogLog++ (``approx_count_distinct``) keeps a fixed register array per group, sized by
the relative standard deviation asked for: about 3 KB at 2 % and 50 KB at 0.5 %.  The
quantile sketch of ``percentile_approx`` keeps O(1/accuracy) samples per group.  Both
merge partial states before the shuffle, so no group's values are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.time import month_label


def referral_reach_approx(leads: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Approximate distinct leads per referrer, within 5 percent.

    There is one sketch per referrer.  A DataSketches HLL sketch lists its values while they
    are few, so most referrers cost a few bytes and are counted exactly.
    """
    return (
        leads.where(F.col("leads_from_user_id").isNotNull())
        .groupBy("leads_from_user_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("leads_id", F.lit(registers_log2))).alias("approx_leads"))
    )


def latency_quantiles_approx(funnel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours to order per touch month and class.

    The rank error of the sketch is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("fst_ord_diff", [0.5, 0.9], accuracy)
    out = funnel.groupBy("mon", "channel_fifth").agg(
        F.count("fst_ord_diff").alias("n_ord"), q.alias("_q")
    )
    return out.select(
        "mon",
        "channel_fifth",
        "n_ord",
        F.col("_q")[0].cast("long").alias("ord_p50"),
        F.col("_q")[1].cast("long").alias("ord_p90"),
    )


def coin_users_approx(coin_ledger: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Approximate distinct users with any coin operation per calendar month of creation.

    ``rsd=0.007`` gives 2^15 registers per month (a standard error near 0.6 percent), so a
    3 percent tolerance sits about five errors out; halving it doubles the registers and,
    measured, more than doubles the time.
    """
    return coin_ledger.groupBy(month_label("created_time").alias("mon")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users")
    )
