"""Entities of a status: mentions, retweet sources, replies, links, hashtags, client and place.

All entities of a status are built as one array column and exploded, so the
extraction is a projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one(kind: str, name: Column) -> Column:
    return F.array(F.struct(F.lit(kind).alias("type"), name.cast("string").alias("name")))


def _each(kind: str, arr: Column, name_of) -> Column:
    return F.transform(F.coalesce(arr, F.array()), lambda x: F.struct(
        F.lit(kind).alias("type"), name_of(x).cast("string").alias("name")))


def entity_array(statuses: DataFrame) -> Column:
    """Array of (type, name) structs for each status row of ``status_records``."""
    rt = F.col("retweeted_status")
    place = F.col("place")
    parts = [
        _each("account_mentioned", F.col("entities.user_mentions"), lambda x: x["id"]),
        F.when(rt.isNotNull(), _one("account_retweeted", rt["user"]["id"])),
        F.when(rt.isNotNull(), _one("status_retweeted", rt["id"])),
        F.when(F.col("reply_to_user_id") > 0, _one("reply_to_account", F.col("reply_to_user_id"))),
        F.when(F.col("reply_to_status_id") > 0, _one("reply_to_status", F.col("reply_to_status_id"))),
        _each("url", F.col("entities.urls"), lambda x: F.coalesce(x["expanded_url"], x["url"])),
        _each("hashtag", F.col("entities.hashtags"), lambda x: F.lower(x["text"])),
        _one("source", F.col("source")),
        F.when(place.isNotNull(), _one("place_country-code", place["country_code"])),
        F.when(place.isNotNull(), _one("place_fullname", place["full_name"])),
    ]
    empty = F.array().cast("array<struct<type:string,name:string>>")
    all_items = F.flatten(F.array(*[F.coalesce(p, empty) for p in parts]))
    return F.array_distinct(F.filter(all_items, lambda e: e["name"].isNotNull()))


def extract_entities(statuses: DataFrame) -> DataFrame:
    """One row per distinct (status_id, type, name) with author, time and MD5 of type + name."""
    rows = statuses.select("status_id", F.col("user_id").alias("author_id"), "created_at",
                           F.explode(entity_array(statuses)).alias("e"))
    return rows.select("status_id", "author_id", "created_at", F.col("e.type").alias("type"),
                       F.col("e.name").alias("name"),
                       F.md5(F.concat(F.col("e.type"), F.col("e.name"))).alias("content_hash"))
