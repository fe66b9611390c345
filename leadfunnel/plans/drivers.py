"""Which features of the conversion table separate converting leads from the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.operators.running import running_sums
from leadfunnel.plans.models import NOT_FEATURES
from leadfunnel.session import store

BINS = 10


def magnitude_slot(value: Column) -> Column:
    """A whole number that never falls as the value rises, with 64 steps for each doubling."""
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * 64)


def lowest_of_bins(counts: DataFrame) -> DataFrame:
    """(feature, lows): the least value of each tenth of the counted values, in ascending order.

    ``counts`` says how often (``n``) each value of a feature occurs.  Equal values share a bin, so
    a frequent value can leave bins empty.
    """
    summed = running_sums(
        counts.withColumn("so_far", F.col("n")), ["feature"], magnitude_slot(F.col("value")), ["value"], ["so_far"]
    )
    ends = summed.groupBy("feature").agg(F.max("so_far").alias("total"))
    smaller = F.col("so_far") - F.col("n")
    # One row for each feature: never large.
    binned = summed.join(F.broadcast(ends), "feature").select(
        "feature", "value", (1 + F.floor(BINS * smaller / F.col("total"))).cast("string").alias("bin")
    )
    lows = binned.groupBy("feature", "bin").agg(F.min("value").alias("low"))
    return lows.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("low", "bin"))).alias("lows"))


def conversion_drivers(features: DataFrame) -> DataFrame:
    """Leads and conversions per value of each feature, with the weight of evidence.

    Strings and small codes are taken as they are; counts, hours and averages go into tenths of
    their distinct (lead, value) pairs, and ``low`` is the least value of such a bin.  NULLs have a
    bin of their own, named NULL.  A lead counts once in each bin that any of its rows falls in, and
    as converted if any of its rows has an order.  ``evidence`` is above 0 where a bin holds more of
    the converted leads than of the others, and ``strength`` sums up a feature over its bins.
    """
    of_lead = Window.partitionBy("leads_id")
    columns = [field for field in features.schema.fields if field.name not in NOT_FEATURES]
    binned = {field.name for field in columns if field.dataType.typeName() in ("long", "double")}
    cell = lambda name: F.struct(
        F.lit(name).alias("feature"),
        (F.lit(None) if name in binned else F.col(name)).cast("string").alias("bin"),
        (F.col(name) if name in binned else F.lit(None)).cast("double").alias("value"),
    )
    converted = F.max(F.col("fst_ord_diff").isNotNull().cast("int")).over(of_lead)
    rows = features.withColumn("converted", converted)
    cells = rows.select("leads_id", "converted", F.explode(F.array(*[cell(field.name) for field in columns])).alias("_c"))
    pairs = store(cells.select("leads_id", "converted", "_c.*").distinct(), "feature-values")

    counts = store(pairs.where("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias("n")), "value-counts")
    # At most ten values for each column of the feature table.
    lows = F.broadcast(lowest_of_bins(counts))
    own = F.element_at(F.filter("lows", lambda low: low["low"] <= F.col("value")), -1)
    own = F.when(F.col("value").isNotNull(), own)
    placed = pairs.join(lows, "feature", "left").select(
        "feature", F.coalesce("bin", own["bin"]).alias("bin"), own["low"].alias("low"), "leads_id", "converted"
    )
    found = placed.distinct().groupBy("feature", "bin", "low").agg(
        F.count("*").alias("leads"), F.sum("converted").cast("long").alias("converted")
    )
    whole = Window.partitionBy("feature")
    yes, no = F.col("converted"), F.col("leads") - F.col("converted")
    p = (yes + 0.5) / (F.sum(yes).over(whole) + 0.5)
    q = (no + 0.5) / (F.sum(no).over(whole) + 0.5)
    weighed = found.select("*", p.alias("p"), q.alias("q")).withColumn("evidence", F.log(F.col("p") / F.col("q")))
    strength = F.sum((F.col("p") - F.col("q")) * F.col("evidence")).over(whole)
    return weighed.select("feature", "bin", "low", "leads", "converted", "evidence", strength.alias("strength"))
