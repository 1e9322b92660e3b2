"""Words that take off: their use in an hour against that of the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.text import normalize, split_whitespace

HOURS_BEFORE = 24
HOUR_SECONDS = 3600


def hourly_word_statuses(statuses: DataFrame, stop: DataFrame, min_length: int = 3) -> DataFrame:
    """hour, word, statuses: how many statuses created in each hour hold each normalised word that is not in ``stop`` (word)."""
    words = F.array_distinct(F.transform(split_whitespace(F.col("text")), normalize))
    return (statuses.where("created_at is not null").select(F.date_trunc("hour", "created_at").alias("hour"), F.explode(words).alias("word"))
            .where(F.length("word") >= min_length).join(stop, "word", "left_anti")
            .groupBy("hour", "word").agg(F.count(F.lit(1)).alias("statuses")))


def rising_scores(counts: DataFrame) -> DataFrame:
    """Add statuses_before (the word's statuses of the day before the hour) and score, the count against one more than the usual one."""
    day = Window.partitionBy("word").orderBy(F.unix_seconds("hour")).rangeBetween(-HOURS_BEFORE * HOUR_SECONDS, -1)
    before = F.coalesce(F.sum("statuses").over(day), F.lit(0))
    return (counts.withColumn("statuses_before", before)
            .withColumn("score", HOURS_BEFORE * F.col("statuses") / (HOURS_BEFORE + F.col("statuses_before"))))
