"""Jobs over the status feed (``status_feed``): parsing, de-duplication, taps, entities and trends.

A status is a JSON object with an integer ``id`` and a string ``text``.
Most jobs use each status once, at its earliest arrival by (received_at,
partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import full_match, split_keep_empty, terms
from eddy.operators.components import connected_components
from eddy.operators.deletions import arrivals_and_notices, merge_notices, remaining_statuses
from eddy.operators.entities import extract_entities
from eddy.operators.graph import reach_counts
from eddy.operators.incremental import keyed_counts_with_prev
from eddy.operators.messages import assign_batches, distinct_messages
from eddy.operators.ranking import top_n_per_group
from eddy.operators.rising import hourly_word_statuses, rising_scores
from eddy.operators.tap import source_partitions, tap
from eddy.operators.timelines import home_timelines
from eddy.operators.windows import rolling_counts
from eddy.session import materialize
from eddy.sources.status import distinct_statuses, iso_timestamp, parse_status, status_records
from eddy.sources.stop_words import clean_stop_words
from eddy.sources.tables import read_table


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "status_feed")


def statuses(spark: SparkSession, base_dir: str, *fields: str | Column) -> DataFrame:
    """Each valid status once, at its earliest arrival; with ``fields``, only these besides its id and arrival."""
    return distinct_statuses(feed(spark, base_dir), *fields)


def status_json_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message parsed with the fixed schema; unparseable values land in ``corrupt``."""
    p = parse_status(distinct_messages(feed(spark, base_dir)))
    return p.select(
        "partition", "offset", "received_at", "status_id",
        F.col("s.user.id").alias("user_id"), F.col("s.user.screen_name").alias("screen_name"),
        "text", iso_timestamp(F.col("s.created_at")).alias("created_at"),
        F.col("s.retweeted_status.id").alias("retweeted_id"),
        F.col("s.in_reply_to_status_id").alias("reply_to_status_id"), "corrupt")


def write_parsed_statuses(spark: SparkSession, base_dir: str, parsed_path: str, quarantine_path: str) -> None:
    """Land parsed messages, and the corrupt ones in a quarantine table."""
    parsed = status_json_parse(spark, base_dir)
    parsed.where(F.col("corrupt").isNull()).write.mode("overwrite").parquet(parsed_path)
    parsed.where(F.col("corrupt").isNotNull()).select("partition", "offset", "received_at", "corrupt") \
        .write.mode("overwrite").parquet(quarantine_path)


def status_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct status flattened to id, text and author screen name."""
    return statuses(spark, base_dir).select("status_id", "text", "screen_name")


def status_first_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per status id: its first arrival, the number of distinct messages carrying it, and the value."""
    r = status_records(distinct_messages(feed(spark, base_dir)))
    first = F.min(F.struct("received_at", "partition", "offset", "value"))
    return (r.groupBy("status_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select("status_id", "f.partition", "f.offset", "f.received_at", "copies", "f.value"))


def statuses_after_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each status that no deletion notice of the feed names: status_id, screen_name, text, received_at.

    The streaming form, which also removes statuses already written, is
    ``eddy.streaming.jobs.keep_undeleted_statuses``.
    """
    return remaining_statuses(merge_notices(arrivals_and_notices(feed(spark, base_dir))))


def function_upper_case(spark: SparkSession, base_dir: str, pattern: str = "[a-z]+_[a-z]+") -> DataFrame:
    """Statuses whose author name matches ``pattern`` in full, with the name upper-cased."""
    s = statuses(spark, base_dir).where(F.col("screen_name").isNotNull())
    return (s.where(full_match(F.col("screen_name"), pattern))
            .select("status_id", "screen_name", F.upper("screen_name").alias("upper_name"), "text"))


def tapped_keyword_statuses(spark: SparkSession, base_dir: str,
                            keywords: tuple[str, ...] = ("quimi", "judroka")):
    """``keyword_status_tap`` with its tap: returns (statuses, observation).

    Once the statuses are computed, the observation holds ``rows`` (messages
    read), the partition range and ``rows_per_partition``.
    """
    raw = feed(spark, base_dir)
    observed, obs = tap(raw, "status_feed_tap", "partition", source_partitions(raw))
    s = distinct_statuses(observed)
    if keywords:
        wanted = F.array(*[F.lit(k.lower()) for k in keywords])
        s = s.where(F.arrays_overlap(terms(F.col("text")), wanted))
    return s.select("status_id", "screen_name", "text", "created_at"), obs


def keyword_status_tap(spark: SparkSession, base_dir: str,
                       keywords: tuple[str, ...] = ("quimi", "judroka")) -> DataFrame:
    """Statuses holding any tracked keyword as a whole token, ignoring case.

    The input is tapped: rows read per source partition are observed as
    metrics named ``status_feed_tap`` while rows pass through unchanged (see
    ``tapped_keyword_statuses`` for the observation).
    """
    return tapped_keyword_statuses(spark, base_dir, keywords)[0]


def status_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time count per space-separated token of the distinct statuses."""
    s = statuses(spark, base_dir)
    return (s.select(F.explode(split_keep_empty(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def batch_and_persistent_counts(spark: SparkSession, base_dir: str, per_partition: int = 10) -> DataFrame:
    """Per batch and author: messages in the batch and the author's running total."""
    batched = assign_batches(distinct_messages(feed(spark, base_dir)), per_partition)
    valid = parse_status(batched).where("is_status").select(
        "batch_id", F.col("s.user.screen_name").alias("screen_name"))
    c = keyed_counts_with_prev(valid, "screen_name")
    per_batch = F.col("count") - F.coalesce(F.col("prev_count"), F.lit(0))
    return c.select("batch_id", "screen_name", per_batch.alias("batch_count"), F.col("count").alias("total"))


def approx_hourly_authors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per hour of creation: exact statuses and an estimate of distinct authors."""
    s = statuses(spark, base_dir).where(F.col("created_at").isNotNull())
    return (s.groupBy(F.date_trunc("hour", "created_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("statuses"),
                 F.approx_count_distinct("user_id", rsd).alias("authors_estimate")))


def status_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct entity of each status."""
    return extract_entities(statuses(spark, base_dir))


def top_entities(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per entity type, the ``n`` names found in the most statuses."""
    e = status_entities(spark, base_dir)
    counts = e.groupBy("type", "name").agg(F.count(F.lit(1)).alias("statuses"))
    return top_n_per_group(counts, ["type"], "name", "statuses", n).select("type", "rank", "name", "statuses")


def trending_hashtags(spark: SparkSession, base_dir: str, length_s: int = 3600, slide_s: int = 600,
                      n: int = 10) -> DataFrame:
    """Top hashtags by number of statuses in each sliding window of creation time."""
    s = statuses(spark, base_dir).where(F.col("created_at").isNotNull())
    tags = s.select("status_id", "created_at", F.explode(F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("entities.hashtags"), F.array()), lambda h: F.lower(h["text"])),
        lambda t: t.isNotNull()))).alias("hashtag"))
    c = rolling_counts(tags, "created_at", ["hashtag"], length_s, slide_s).withColumnRenamed("count", "statuses")
    return top_n_per_group(c, ["window_end"], "hashtag", "statuses", n).select(
        "window_end", "rank", "hashtag", F.col("statuses").cast("long"))


def _reach_of(items: DataFrame, item: str, follows: DataFrame) -> DataFrame:
    """Per ``item`` posted by accounts (``user_name``, may be null): the accounts and their distinct followers."""
    # The items feed three parts of the job; writing them once parses the feed once.
    items = materialize(items.where(F.col(item).isNotNull()).withColumnRenamed(item, "url"), "posted-items")
    counts = reach_counts(items.where(F.col("user_name").isNotNull()), follows)
    return (items.select("url").distinct().join(counts, "url", "left")
            .select(F.col("url").alias(item), F.coalesce("sharers", F.lit(0)).cast("long").alias("sharers"),
                    F.coalesce("reach", F.lit(0)).cast("long").alias("reach")))


def url_reach_from_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach of every link posted in statuses: distinct followers of the accounts that posted it."""
    urls = F.transform(F.col("entities.urls"), lambda u: F.coalesce(u["expanded_url"], u["url"])).alias("urls")
    links = statuses(spark, base_dir, urls, "screen_name").select(F.explode("urls").alias("url"), F.col("screen_name").alias("user_name"))
    return _reach_of(links, "url", read_table(spark, base_dir, "follows"))


def hashtag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach of every hashtag, in lower case: distinct followers of the accounts that used it in a status."""
    names = F.transform(F.col("entities.hashtags"), lambda h: F.lower(h["text"])).alias("names")
    tags = statuses(spark, base_dir, names, "screen_name").select(F.explode("names").alias("hashtag"), F.col("screen_name").alias("user_name"))
    return _reach_of(tags, "hashtag", read_table(spark, base_dir, "follows")).withColumnRenamed("sharers", "accounts")


def thread_members(found: DataFrame) -> DataFrame:
    """``status_id, thread_id, user_id`` of distinct statuses, grouped by following replies.

    Replies to the same status belong together even if that status is not
    there. A thread is named by its smallest status.
    """
    answered = F.when(F.col("reply_to_status_id") > 0, F.col("reply_to_status_id"))
    found = materialize(found.select("status_id", F.coalesce(answered, "status_id").alias("answered"), "user_id"), "replies")
    groups = connected_components(found.select("status_id", "answered"))
    members = found.join(groups, F.col("status_id") == F.col("node")).select("status_id", "component", "user_id")
    names = members.groupBy("component").agg(F.min("status_id").alias("thread_id"))
    return members.join(names, "component").select("status_id", "thread_id", "user_id")


def reply_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and number of authors of every conversation: thread_id, statuses, authors."""
    members = thread_members(statuses(spark, base_dir))
    return members.groupBy("thread_id").agg(F.count(F.lit(1)).alias("statuses"), F.count_distinct("user_id").alias("authors"))


def write_status_threads(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write every status id with its thread."""
    thread_members(statuses(spark, base_dir)).select("status_id", "thread_id").write.mode("overwrite").parquet(path)


def reader_timelines(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` newest statuses by the accounts each reader follows, without deleted ones."""
    kept = materialize(statuses_after_deletions(spark, base_dir), "kept-statuses")
    return home_timelines(kept, read_table(spark, base_dir, "follows"), k)


def rising_words(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per hour, the ``n`` words used far more than in the day before.

    The streaming form, which corrects rankings that a late status changes,
    is ``eddy.streaming.jobs.rising_words``.
    """
    counts = hourly_word_statuses(statuses(spark, base_dir), clean_stop_words(read_table(spark, base_dir, "stop_words")))
    return top_n_per_group(rising_scores(counts), ["hour"], "word", "score", n).select("hour", "rank", "word", "statuses", "statuses_before", "score")
