"""Choose accounts that together reach the most people.

A greedy choice: each pick is the account that adds the most followers not yet
reached. What an account adds can only shrink as others are picked, so its
last count is an upper bound, and only accounts whose bound is still among the
highest are counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import materialize

# Accounts counted again in one job, and accounts read ahead from the ranking of all.
COUNTED_TOGETHER = 50


def greedy_seeds(follows: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` accounts of ``follows`` (user_name, follower_name): rank, user_name, new_followers, reach.

    Ties go to the smaller name. Picking ends early when no account would add
    a follower. Only the picks and the accounts counted again come to the
    driver; followers stay in a table sorted by account.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    edges = follows.select("user_name", "follower_name").where("user_name is not null and follower_name is not null").distinct()
    edges = materialize(edges.repartitionByRange("user_name", "follower_name").sortWithinPartitions("user_name"), "follow-edges")
    ranking = materialize(edges.groupBy("user_name").agg(F.count(F.lit(1)).alias("gain")), "follower-counts")
    of = lambda users: edges.where(F.col("user_name").isin(users))
    best_first = lambda account: (-bounds[account], account)

    bounds: dict[str, int] = {}
    picks: list[tuple[int, str, int, int]] = []

    def read_ahead() -> tuple[int, str] | None:
        """Add the next accounts of the ranking; returns the last one's place, or None if all are known."""
        wanted = len(bounds) + COUNTED_TOGETHER
        rows = ranking.orderBy(F.desc("gain"), "user_name").limit(wanted).collect()
        for row in rows:
            bounds.setdefault(row["user_name"], row["gain"])
        return (-rows[-1]["gain"], rows[-1]["user_name"]) if len(rows) == wanted else None

    frontier = read_ahead()
    while len(picks) < k:
        picked = [name for _, name, _, _ in picks]
        exact = set(bounds) if not picks else set()
        while True:
            order = sorted(set(bounds) - set(picked), key=best_first)
            # Accounts not read yet add no more than the last one read did at first.
            if frontier and (not order or best_first(order[0]) > frontier):
                frontier = read_ahead()
                exact |= set(bounds) if not picks else set()
                continue
            if not order or order[0] in exact:
                break
            stale = [name for name in order[:COUNTED_TOGETHER] if name not in exact]
            reached = of(picked).select("follower_name").distinct()
            counted = of(stale).join(reached, "follower_name", "left_anti").groupBy("user_name").count().collect()
            bounds |= dict.fromkeys(stale, 0) | {row["user_name"]: row["count"] for row in counted}
            exact |= set(stale)
        if not order or not bounds[order[0]]:
            break
        gain = bounds[order[0]]
        picks.append((len(picks) + 1, order[0], gain, gain + (picks[-1][3] if picks else 0)))
    return follows.sparkSession.createDataFrame(picks, "rank int, user_name string, new_followers long, reach long")
