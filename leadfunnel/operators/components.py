"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.session import store


def connected_components(pairs: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component): the smallest id reachable from each node of ``pairs`` (two id columns).

    Alternates the large-star and small-star steps of Kiveris et al. (2014): each node links its
    larger neighbours, then its smaller ones, to the smallest node it knows.  The number of
    rounds grows with the logarithm of the longest path.  A node with a large share of all links
    costs one row per task in the aggregations.  Each round is stored, so a lost executor costs
    at most one round.  Pairs with a null are ignored; a node paired with itself alone is kept.
    """
    first, second = pairs.columns
    pairs = pairs.dropna().select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    pairs = store(pairs.distinct(), "links")
    links, before = pairs.where("high != low"), None
    for _ in range(max_rounds):
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before:
            nodes = pairs.select(F.explode(F.array("high", "low")).alias("node")).distinct()
            found = nodes.join(links.toDF("node", "component"), "node", "left")
            return found.select("node", F.coalesce("component", "node").alias("component"))
        before = state
        both = links.toDF("node", "other").unionAll(links.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = store(large.distinct(), "links-large")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select("low", "least").unionAll(least)
        links = store(small.toDF("high", "low").distinct(), "links-small")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
