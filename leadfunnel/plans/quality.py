"""Checks on the raw inputs: malformed snapshot days, repeats, orphans, late rows, name mismatches.

They find the rows the campaign jobs drop or multiply without a word, so a load can size
and set them aside before reports run.  Every check is an aggregation or an anti join over
whole tables; nothing is collected except the one-row presence test of
:func:`require_snapshot_day`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.functions.time import hour_diff, month_index, month_label
from leadfunnel.sources.snapshots import snapshot_as_of, well_formed_day

# Snapshot histories and the column that identifies a row within one day.
SNAPSHOT_KEYS = {"lead_snapshots": "leads_id", "class_bookings": "booking_id", "service_plans": "plan_id"}

# Every input table, as stored.
INPUT_TABLES = (
    "group_buy",
    "group_orders",
    "products",
    "channels",
    "course_orders",
    "leads",
    "lead_snapshots",
    "service_plans",
    "coin_ledger",
    "app_users",
    "cities",
    "class_bookings",
)


class MissingSnapshotError(RuntimeError):
    """The snapshot day the reports read is not in the history."""


def split_by_day_shape(df: DataFrame, day_col: str = "data_dt") -> tuple[DataFrame, DataFrame]:
    """``(well_formed, malformed)`` rows of a snapshot history, columns unchanged.

    Well-formed rows pass on untouched; malformed ones (padded, other separators, missing
    zeros, a time added, empty or NULL) go to the second frame instead of being dropped.
    """
    ok = well_formed_day(day_col)
    return df.where(ok), df.where(~ok)


def snapshot_quarantine(histories: dict[str, DataFrame]) -> DataFrame:
    """One row per malformed snapshot row: table name, row key and the raw day string."""
    parts = []
    for name, df in histories.items():
        _, bad = split_by_day_shape(df)
        parts.append(
            bad.select(F.lit(name).alias("source_table"), F.col(SNAPSHOT_KEYS[name]).alias("row_key"), "data_dt")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_quarantine(histories: dict[str, DataFrame], out_dir: str) -> None:
    """Write each history's malformed rows, all columns, to new folders ``out_dir/<table>``."""
    for name, df in histories.items():
        _, bad = split_by_day_shape(df)
        bad.write.parquet(f"{out_dir.rstrip('/')}/{name}")


def _repeat_profile(df: DataFrame, key: str, groups: list[str]) -> DataFrame:
    """Per group: rows, distinct whole rows and distinct non-NULL keys, in two aggregations.

    Long texts are compared by their digest, so free-text columns are not shuffled.
    """
    texts = [name for name, kind in df.dtypes if kind == "string" and name not in groups]
    digest = lambda name: F.when(F.length(name) > 64, F.sha2(name, 256)).otherwise(F.col(name))
    df = df.withColumns({name: digest(name) for name in texts})
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return rows.groupBy(*groups).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(key).alias("distinct_keys"),
    )


def snapshot_inventory(histories: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys and repeated rows per snapshot table and well-formed day."""
    parts = []
    for name, df in histories.items():
        good, _ = split_by_day_shape(df)
        prof = _repeat_profile(good, SNAPSHOT_KEYS[name], ["data_dt"])
        parts.append(
            prof.select(
                F.lit(name).alias("source_table"),
                "data_dt",
                "rows",
                F.col("distinct_keys").alias("keys"),
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_snapshot_day(lead_snapshots: DataFrame, as_of: str) -> None:
    """Raise :class:`MissingSnapshotError` unless the history holds the day ``as_of``.

    The test reads at most one row through a pushed-down equality filter.
    """
    if not snapshot_as_of(lead_snapshots, as_of).limit(1).count():
        raise MissingSnapshotError(f"no lead snapshot for {as_of}; reports depending on it are stopped")


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and distinct first-column keys of every input table."""
    parts = []
    for name, df in tables.items():
        prof = _repeat_profile(df, df.columns[0], [])
        parts.append(prof.select(F.lit(name).alias("source_table"), "rows", "distinct_rows", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_participations(group_buy: DataFrame, group_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct participations whose order or product is missing, one row per problem."""
    gb = group_buy.distinct().select("gb_id", "order_id", "sku_code")
    orders = group_orders.select(F.col("id").alias("order_id"))
    skus = products.select("sku_code")
    no_order = gb.join(orders, "order_id", "left_anti").withColumn("reason", F.lit("no_order"))
    no_product = gb.join(skus, "sku_code", "left_anti").withColumn("reason", F.lit("no_product"))
    return no_order.unionByName(no_product).select("gb_id", "order_id", "sku_code", "reason")


def late_coin_rows(coin_ledger: DataFrame) -> DataFrame:
    """Distinct coin operations logged in a later calendar month than they were created.

    Rows with one ``op_id`` are copies, so deduplicating the columns used equals
    whole-row deduplication without shuffling the free-text remarks.
    """
    rows = coin_ledger.select("op_id", "user_id", "op_type", "op_amount", "created_time", "logged_time").distinct()
    late = rows.where(month_index("logged_time") > month_index("created_time"))
    return late.select(
        "op_id",
        "user_id",
        "op_type",
        month_label("created_time").alias("created_mon"),
        month_label("logged_time").alias("logged_mon"),
        hour_diff("created_time", "logged_time").alias("lag_hours"),
    )


def _folded(col: str) -> F.Column:
    """The name without leading or trailing white space (Unicode included), lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def unmatched_city_names(app_users: DataFrame, cities: DataFrame) -> DataFrame:
    """Users whose phone city matches no city exactly, with the city it matches once folded."""
    names = cities.select(F.col("city_name_new").alias("phone_city_name")).distinct()
    unmatched = app_users.where(F.col("phone_city_name").isNotNull()).join(names, "phone_city_name", "left_anti")
    folded = cities.groupBy(_folded("city_name_new").alias("_k")).agg(F.min("city_name_new").alias("suggested"))
    out = unmatched.withColumn("_k", _folded("phone_city_name")).join(folded, "_k", "left")
    return out.select("user_id", "phone_city_name", "suggested")


def city_name_collisions(cities: DataFrame, app_users: DataFrame) -> DataFrame:
    """City names under two or more provinces, and the users a profile lookup would multiply."""
    multi = (
        cities.where(F.col("province_name").isNotNull())
        .groupBy("city_name_new")
        .agg(F.count_distinct("province_name").alias("provinces"))
        .where(F.col("provinces") >= 2)
    )
    users = (
        app_users.select(F.col("phone_city_name").alias("city_name_new"), "user_id")
        .join(multi.select("city_name_new"), "city_name_new", "left_semi")
        .groupBy("city_name_new")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return multi.join(users, "city_name_new", "left").select(
        "city_name_new", "provinces", F.coalesce(F.col("users"), F.lit(0)).alias("users")
    )


def lead_snapshot_diff(lead_snapshots: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Leads new, removed or changed between the as-of day and the day before.

    Each lead's distinct rows (day ignored) are tagged with the days they occur on; a lead
    changed when some row occurs on one day only.  Both days reach the scan as one pushed
    ``IN`` filter.
    """
    prev = (dt.date.fromisoformat(cfg.as_of) - dt.timedelta(days=1)).isoformat()
    day = F.col("data_dt")
    values = [c for c in lead_snapshots.columns if c not in ("leads_id", "data_dt")]
    two = lead_snapshots.where(day.isin(cfg.as_of, prev))
    rows = two.groupBy("leads_id", *values).agg(
        F.max((day == cfg.as_of).cast("int")).alias("_now"),
        F.max((day == prev).cast("int")).alias("_prev"),
    )
    has_order = F.col("first_order_time").isNotNull()
    per_lead = rows.groupBy("leads_id").agg(
        F.max("_now").alias("now"),
        F.max("_prev").alias("before"),
        F.max((F.col("_now") != F.col("_prev")).cast("int")).alias("differs"),
        F.max((has_order & (F.col("_now") == 1)).cast("int")).alias("order_now"),
        F.max((has_order & (F.col("_prev") == 1)).cast("int")).alias("order_before"),
    )
    change = (
        F.when((F.col("now") == 1) & (F.col("before") == 0), "new")
        .when((F.col("now") == 0) & (F.col("before") == 1), "removed")
        .when(F.col("differs") == 1, "changed")
    )
    out = per_lead.select(
        "leads_id",
        change.alias("change"),
        ((F.col("order_now") == 1) & (F.col("order_before") == 0)).alias("new_order"),
    )
    return out.where(F.col("change").isNotNull())
