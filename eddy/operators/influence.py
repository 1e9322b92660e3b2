"""Influence of accounts in a follower graph: an account counts for more when influential accounts follow it.

Each step passes influence along the edges with one join and one aggregate, and
writes the result, so a lost executor costs no earlier step. Only two
numbers per step reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import materialize

DAMPING = 0.85
# Largest relative change of an account's influence in the last step.
TOLERANCE = 1e-5


def influence(follows: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of every name in ``follows`` (user_name, follower_name): user_name, followers, influence.

    An account passes ``damping`` of its influence on in equal parts to those
    it follows, or to all accounts if it follows nobody; the rest is spread
    evenly. Influences add up to 1. Repeated rows, self-follows and rows with
    a null name pass nothing on.
    """
    known = follows.select("user_name", "follower_name").distinct()
    edges = known.where(F.col("user_name") != F.col("follower_name"))
    shares = edges.groupBy(F.col("follower_name").alias("giver")).agg((1 / F.count(F.lit(1))).alias("share"))
    edges = materialize(edges.join(shares, F.col("follower_name") == F.col("giver")).select("user_name", "giver", "share"), "influence-edges")
    followers = edges.groupBy("user_name").agg(F.count(F.lit(1)).alias("followers"))
    names = known.select(F.explode(F.array("user_name", "follower_name")).alias("account")).where("account is not null").distinct()
    accounts = materialize(names.join(followers, F.col("account") == F.col("user_name"), "left")
                           .join(edges.select("giver").distinct(), F.col("account") == F.col("giver"), "left")
                           .select("account", F.coalesce("followers", F.lit(0)).alias("followers"), F.col("giver").isNull().alias("idle")), "accounts")
    total, idle = accounts.agg(F.count(F.lit(1)), F.count_if("idle")).first()
    ranks = accounts.withColumn("influence", F.lit(1 / max(total, 1)))
    kept, change = idle / max(total, 1), 1.0
    while total and change > tolerance:
        passed = (edges.join(ranks.select("account", "influence"), F.col("giver") == F.col("account"))
                  .groupBy("user_name").agg(F.sum(F.col("influence") * F.col("share")).alias("passed")))
        now = F.lit((1 - damping + damping * kept) / total) + damping * F.coalesce("passed", F.lit(0.0))
        ranks = materialize(ranks.join(passed, F.col("account") == F.col("user_name"), "left")
                            .select("account", "followers", "idle", now.alias("influence"), F.abs(now / F.col("influence") - 1).alias("change")), "influence")
        change, kept = ranks.agg(F.max("change"), F.coalesce(F.sum(F.when(F.col("idle"), F.col("influence"))), F.lit(0.0))).first()
    return ranks.select(F.col("account").alias("user_name"), "followers", "influence")
