"""How an item travelled through the follower graph: from whom each sharer got it, and where it began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import materialize


def sharing_sources(shares: DataFrame, follows: DataFrame) -> DataFrame:
    """url, user_name, shared_at (first share) and source_user of every url and sharer.

    The source is the followed account that shared the url last before the
    user did (the smaller name in a tie), or null if none did.
    """
    first = materialize(shares.groupBy("url", "user_name").agg(F.min("shared_at").alias("shared_at")), "first-shares")
    f = follows.select(F.col("follower_name").alias("reader"), F.col("user_name").alias("followed")).distinct()
    earlier = first.select(F.col("url").alias("seen_url"), F.col("user_name").alias("sharer"), F.col("shared_at").alias("seen_at"))
    seen = (first.join(f, F.col("user_name") == F.col("reader"))
            .join(earlier, (F.col("url") == F.col("seen_url")) & (F.col("followed") == F.col("sharer")) & (F.col("seen_at") < F.col("shared_at"))))
    latest = F.min(F.struct((-F.unix_micros("seen_at")).alias("age"), F.col("sharer")))
    sources = seen.groupBy(F.col("url").alias("got_url"), F.col("user_name").alias("got_by")).agg(latest["sharer"].alias("source_user"))
    return (first.join(sources, (F.col("url") == F.col("got_url")) & (F.col("user_name") == F.col("got_by")), "left")
            .select("url", "user_name", "shared_at", "source_user"))


def cascades(shares: DataFrame, follows: DataFrame) -> DataFrame:
    """``sharing_sources`` with origin_user, the start of the chain of sources, and depth, the steps to it.

    Every round doubles how far each row looks up its chain, so a chain of a
    million sharers takes 20 rounds. Rows that reached their origin are set
    aside and not joined again.
    """
    sources = materialize(sharing_sources(shares, follows), "share-sources")
    start = F.col("source_user").isNull()
    found = materialize(sources.select("url", "user_name", F.coalesce("source_user", "user_name").alias("up"),
                                       F.when(start, 0).otherwise(1).alias("steps"), start.alias("done")), "share-chains")
    finished = []
    while True:
        finished.append(found.where("done").select("url", "user_name", "up", "steps"))
        open_rows = found.where("not done")
        if open_rows.isEmpty():
            break
        # An open row's next stop may have finished in any earlier round; finished rows never change.
        stops = finished[0].withColumn("ended", F.lit(True))
        for rows in finished[1:]:
            stops = stops.unionByName(rows.withColumn("ended", F.lit(True)))
        stops = stops.unionByName(open_rows.select("url", "user_name", "up", "steps", F.lit(False).alias("ended")))
        stops = stops.select(F.col("url").alias("at_url"), F.col("user_name").alias("at"), F.col("up").alias("next"), F.col("steps").alias("more"), "ended")
        found = materialize(open_rows.join(stops, (F.col("url") == F.col("at_url")) & (F.col("up") == F.col("at")))
                            .select("url", "user_name", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ended").alias("done")),
                            "share-chains")
    ends = finished[0]
    for rows in finished[1:]:
        ends = ends.unionByName(rows)
    return (sources.join(ends, ["url", "user_name"])
            .select("url", "user_name", "shared_at", "source_user", F.col("up").alias("origin_user"), F.col("steps").cast("int").alias("depth")))
