"""Home timelines: the newest statuses by the accounts each reader follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _newest(rows: DataFrame, per: str, k: int) -> DataFrame:
    order = Window.partitionBy(per).orderBy(F.desc("received_at"), F.desc("status_id"))
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def home_timelines(statuses: DataFrame, follows: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` rows per follower, newest first: follower_name, rank, status_id, screen_name, text, received_at.

    ``statuses`` has one row per status_id. Nobody sees more than the ``k``
    newest statuses of one account, so only those meet its followers, packed
    into one row per follower: one account's rows follow each other and shrink
    to little more than the followers' names when they are shuffled. Texts join
    the finished ranking alone.
    """
    posts = _newest(statuses.where("screen_name is not null").select("status_id", "screen_name", "received_at"), "screen_name", k)
    packed = posts.groupBy("screen_name").agg(F.collect_list(F.struct("status_id", "received_at")).alias("posts"))
    # Dealt by account before repeated follows are dropped, the follows need no second shuffle for the join.
    f = follows.select("user_name", "follower_name").repartition("user_name").distinct()
    met = packed.join(f, F.col("screen_name") == F.col("user_name")).sortWithinPartitions("screen_name").select("follower_name", "posts")
    # The number is given so that Spark does not merge tasks that read little but unpack much.
    met = met.repartition(int(met.sparkSession.conf.get("spark.sql.shuffle.partitions")), "follower_name")
    seen = _newest(met.select("follower_name", F.inline("posts")), "follower_name", k)
    return (seen.select("follower_name", "rank", "status_id").join(statuses, "status_id")
            .select("follower_name", "rank", "status_id", "screen_name", "text", "received_at"))
