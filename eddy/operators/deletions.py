"""Statuses without those whose deletion the feed has announced.

A notice is a message with an integer at ``delete.status.id``. It removes the
status for good, whether it comes before the status, after it or between its
copies. What is known of a status merges in any order, so the same three steps
serve a whole table and the batches of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.sources.status import parse_status


def arrivals_and_notices(feed: DataFrame) -> DataFrame:
    """What each message says of a status: ``status_id``, its ``first`` arrival (null in a notice) and ``deleted``."""
    s = parse_status(feed)
    arrival = F.struct("received_at", "partition", "offset", F.col("s.user.screen_name").alias("screen_name"), "text")
    said = F.array(F.when(F.col("is_status"), F.struct("status_id", arrival.alias("first"), F.lit(False).alias("deleted"))),
                   F.when(F.col("s.delete.status.id").isNotNull(),
                          F.struct(F.col("s.delete.status.id").alias("status_id"), F.lit(None).alias("first"), F.lit(True).alias("deleted"))))
    return s.select(F.inline(F.array_compact(said)))


def merge_notices(said: DataFrame) -> DataFrame:
    """One row per status; a deleted one keeps its id alone, as a mark that outlives it."""
    merged = said.groupBy("status_id").agg(F.min("first").alias("first"), F.max("deleted").alias("deleted"))
    return merged.select("status_id", F.when(~F.col("deleted"), F.col("first")).alias("first"), "deleted")


def remaining_statuses(merged: DataFrame) -> DataFrame:
    """The statuses that no notice names: status_id, screen_name, text, received_at."""
    return merged.where("first is not null").select("status_id", "first.screen_name", "first.text", "first.received_at")
