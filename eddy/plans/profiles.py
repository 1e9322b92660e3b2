"""One-to-one joins of the two profile streams (``gender_events``, ``age_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import single_join, timeout_join
from eddy.sources.tables import read_table


def _sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "gender_events"), read_table(spark, base_dir, "age_events")


def single_join_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (gender, age) row per person present on both sides, earliest row per side."""
    g, a = _sides(spark, base_dir)
    return single_join([g, a], ["person_id", "gender", "age"], order_col="event_time")


def timeout_join_profiles(spark: SparkSession, base_dir: str, timeout_s: int = 30) -> DataFrame:
    """Pairs whose sides arrive within ``timeout_s`` of the entry's first row."""
    j = timeout_join(*_sides(spark, base_dir), timeout_s)
    return j.where(F.col("kind") == "pair").select("person_id", "gender", "age", "first_time", "matched_time")


def join_rejects(spark: SparkSession, base_dir: str, timeout_s: int = 30) -> DataFrame:
    """Rows the timeout join does not use: expired, duplicate side or null key."""
    j = timeout_join(*_sides(spark, base_dir), timeout_s)
    return j.where(F.col("kind") == "reject").select("side", "person_id", "event_time", "value", "reason")
