"""Referral chains and group-buy communities, computed as iterated DataFrame joins.

Both algorithms run a few rounds of joins and aggregations on Spark; the driver only
counts the rows still changing to decide when to stop.  Each round's result is
checkpointed to the session's checkpoint folder, so the plan stays short and a lost
executor recomputes at most one round.

* :func:`referral_chain_root` follows each user's referrer by pointer jumping: a round
  replaces every pointer by its target's pointer, doubling the links it spans, so chains
  of length ``d`` resolve in about ``log2 d`` rounds.  Pointers that reach a user without
  a referrer are final and leave the loop.  While some chain is unresolved, every round
  resolves at least one more user, so a round that resolves none leaves only users on or
  leading into a cycle.
* :func:`group_buy_communities` links every user to the smallest user id of each of its
  groups, so a very large group costs one row per member, and finds the connected
  components of those links in a number of rounds that grows with the logarithm of the
  longest chain of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.operators.components import connected_components
from leadfunnel.session import checkpoint_dir, store


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def referrers(leads: DataFrame) -> DataFrame:
    """Each user's referrer: that of its lead with the smallest id among leads whose
    referrer is set and is not the user."""
    ref = leads.where(
        F.col("leads_from_user_id").isNotNull() & (F.col("leads_from_user_id") != F.col("user_id"))
    )
    return ref.groupBy("user_id").agg(F.min_by("leads_from_user_id", "leads_id").alias("referrer_id"))


def referral_chain_root(leads: DataFrame) -> DataFrame:
    """Per user with a referrer: the referrer, the chain's first user and the number of
    links to it; both NULL for users on or leading into a cycle."""
    edges = _cut(referrers(leads))
    lookup = edges.select(F.col("user_id").alias("ptr"), F.col("referrer_id").alias("_next"))
    # A pointer is final when its target has no referrer of its own.
    state = edges.select("user_id", F.col("referrer_id").alias("ptr"), F.lit(1).cast("long").alias("depth"))
    state = state.join(lookup, "ptr", "left").select(
        "user_id", "ptr", "depth", F.col("_next").isNull().alias("final")
    )
    state = _cut(state)
    done = state.where("final").select("user_id", F.col("ptr").alias("root_user_id"), "depth")
    todo = _cut(state.where(~F.col("final")).select("user_id", "ptr", "depth"))
    left = todo.count()
    while left:
        # Every unresolved user, pointer and span, as a lookup keyed by the user.
        jump = todo.select(
            F.col("user_id").alias("ptr"), F.col("ptr").alias("_ptr2"), F.col("depth").alias("_d2")
        ).unionByName(
            done.select(
                F.col("user_id").alias("ptr"), F.col("root_user_id").alias("_ptr2"), F.col("depth").alias("_d2")
            )
        )
        moved = todo.join(jump, "ptr").select(
            "user_id", F.col("_ptr2").alias("ptr"), (F.col("depth") + F.col("_d2")).alias("depth"), "_ptr2"
        )
        # The new pointer is final when it points at a user that has no referrer.
        flagged = moved.join(
            lookup.select(F.col("ptr").alias("_ptr2"), F.lit(True).alias("_has_next")), "_ptr2", "left"
        ).select("user_id", "ptr", "depth", F.col("_has_next").isNull().alias("final"))
        flagged = _cut(flagged)
        newly = flagged.where("final").select("user_id", F.col("ptr").alias("root_user_id"), "depth")
        done = _cut(done.unionByName(newly))
        todo = _cut(flagged.where(~F.col("final")).select("user_id", "ptr", "depth"))
        now = todo.count()
        if now == left:
            break
        left = now
    resolved = edges.join(done, "user_id", "left")
    return resolved.select("user_id", "referrer_id", "root_user_id", F.col("depth").cast("long"))


def group_buy_communities(participations: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Per user of the participations: the smallest user id of its connected community
    (users linked by a shared group) and the community's size."""
    members = _cut(participations.select("user_id", "group_id").distinct())
    first = members.groupBy("group_id").agg(F.min("user_id").alias("first_user"))
    # A row without a group is a community of its own.
    links = members.join(first, "group_id", "left").select("user_id", F.coalesce("first_user", "user_id").alias("first_user"))
    labels = connected_components(links, max_rounds).toDF("user_id", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("community_id"), "size")


def referral_links(edge_facts: DataFrame, leads: DataFrame) -> DataFrame:
    """(user_id, referrer_id, links): how many leads of a user came from a referrer other than itself."""
    referred = edge_facts.select("leads_id", F.col("leads_from_user_id").alias("referrer_id")).distinct()
    links = referred.join(leads.select("leads_id", "user_id").distinct(), "leads_id").where("user_id != referrer_id")
    return links.groupBy("user_id", "referrer_id").agg(F.count("*").alias("links"))


def referrer_influence(links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Per user of the ``links``: referred leads, and a score for how far its referrals reach.

    A user hands ``damping`` of its score on to its referrers, in proportion to the links; what
    users without a referrer would hand on is spread over all users.  That spreading changes every
    score by one factor, so it is left out of the rounds and made up for at the end, where scores
    are scaled to a sum of 1.

    Without it, scores only ever rise, and all later rounds together can add at most
    damping / (1 - damping) times what the last one added.  Rounds stop once that is below
    ``tolerance`` of the least score, so each score is that close to the solution, with cycles too.
    """
    links = store(links, "referral-links")
    out = links.groupBy("user_id").agg(F.sum("links").alias("out"))
    moves = links.join(out, "user_id").select("user_id", "referrer_id", (damping * F.col("links") / F.col("out")).alias("part"))
    moves = store(moves, "referral-moves")
    nodes = store(links.select(F.explode(F.array("user_id", "referrer_id")).alias("user_id")).distinct(), "referral-users")
    own = nodes.withColumn("score", F.lit(1.0))
    score, before, after = own, 0.0, float(nodes.count())
    while (after - before) * damping / (1 - damping) > tolerance:
        for _ in range(3):  # a few rounds for each stored table
            handed = moves.join(score, "user_id").select(F.col("referrer_id").alias("user_id"), (F.col("part") * F.col("score")).alias("score"))
            score = own.unionAll(handed).groupBy("user_id").agg(F.sum("score").alias("score"))
        score = store(score, "referral-scores")
        before, after = after, score.agg(F.sum("score")).first()[0]
    referred = links.groupBy(F.col("referrer_id").alias("user_id")).agg(F.sum("links").alias("referred_leads"))
    return score.join(referred, "user_id", "left").select(
        "user_id", F.coalesce("referred_leads", F.lit(0).cast("long")).alias("referred_leads"), (F.col("score") / after).alias("score")
    )
