"""Jobs over the word stream (``word_events``): trending words, rolling counts, rankings, taps.

Every job first removes replays: rows with the same (partition, offset) are
one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import append_suffix, normalize
from eddy.operators.messages import assign_batches, distinct_messages
from eddy.operators.ranking import merge_rankings, top_n, top_n_per_group
from eddy.operators.windows import (
    MICROS, rolling_counts, rolling_counts_with_expiry, slot_counts, slot_start, window_spans,
)
from eddy.sources.tables import read_table


def words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct word messages."""
    return distinct_messages(read_table(spark, base_dir, "word_events"))


def counted_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages with a non-null word, the input of every word count."""
    return words(spark, base_dir).where(F.col("word").isNotNull())


def rolling_top_words(spark: SparkSession, base_dir: str, length_s: int = 9, slide_s: int = 3,
                      n: int = 5) -> DataFrame:
    """Trending words: the top ``n`` words of every sliding event-time window."""
    counts = rolling_counts(counted_words(spark, base_dir), "event_time", ["word"], length_s, slide_s)
    ranked = top_n_per_group(counts, ["window_end"], "word", "count", n)
    return ranked.select("window_start", "window_end", "rank", "word", F.col("count").cast("long"))


def slot_count(spark: SparkSession, base_dir: str, slot_s: int = 60) -> DataFrame:
    """Count per word per tumbling event-time slot; absent pairs mean zero."""
    c = slot_counts(counted_words(spark, base_dir), "event_time", ["word"], slot_s)
    return c.select("slot_start", "word", F.col("count").cast("long"))


def rolling_count(spark: SparkSession, base_dir: str, length_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Count per word over a sliding event-time window; windows with rows only."""
    c = rolling_counts(counted_words(spark, base_dir), "event_time", ["word"], length_s, slide_s)
    return c.select("window_start", "window_end", "word", F.col("count").cast("long"))


def rolling_count_expiry(spark: SparkSession, base_dir: str, length_s: int = 300,
                         slide_s: int = 60) -> DataFrame:
    """Rolling counts that emit one zero row when a word leaves the window."""
    c = rolling_counts_with_expiry(counted_words(spark, base_dir), "event_time", ["word"], length_s, slide_s)
    return c.select("window_end", "word", "count")


def window_span(spark: SparkSession, base_dir: str, length_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Rolling counts with the real window length, shorter near the start of the stream."""
    w = counted_words(spark, base_dir)
    c = rolling_counts(w, "event_time", ["word"], length_s, slide_s)
    # The stream start is one scalar, planned as a scalar subquery.
    start = w.agg(F.min(slot_start(F.col("event_time"), slide_s))).scalar()
    spans = window_spans(c, start, length_s)
    return spans.select("window_end", "word", F.col("count").cast("long"), "actual_seconds", "partial")


def top_words(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words with the highest all-time counts."""
    counts = counted_words(spark, base_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_n(counts, "word", "count", n).select("rank", "word", "count")


def merged_word_rankings(spark: SparkSession, base_dir: str, n: int = 10, rankers: int = 4) -> DataFrame:
    """Two-level trending: partial rankings per word shard and day, merged into one.

    Each shard (a hash bucket of the word) ranks its words by their running
    count at the end of every day; the merge keeps each word's newest count,
    drops zeros and ranks the result.
    """
    w = counted_words(spark, base_dir)
    daily = (w.groupBy(F.date_trunc("day", "event_time").alias("day"), "word")
             .agg(F.count(F.lit(1)).alias("n")))
    running = daily.withColumn("count", F.sum("n").over(
        Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    shard = F.pmod(F.xxhash64("word"), F.lit(rankers))
    partial = top_n_per_group(running.withColumn("shard", shard), ["shard", "day"], "word", "count", n)
    merged = merge_rankings(partial.withColumn("seq", F.unix_micros("day")), "word", "count", "seq", n)
    return merged.select("rank", "word", "count")


def exclamation_chain(spark: SparkSession, base_dir: str, stages: int = 2, suffix: str = "!!!") -> DataFrame:
    """Every message's word passed through ``stages`` exclamation stages."""
    out = F.col("word")
    for _ in range(stages):
        out = append_suffix(out, suffix)
    return words(spark, base_dir).select("partition", "offset", out.alias("out_word"))


def normalize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's word reduced to lower-case ASCII letters and digits."""
    return words(spark, base_dir).select("partition", "offset", "word", normalize("word").alias("normalized"))


def word_batches(spark: SparkSession, base_dir: str, per_partition: int = 3) -> DataFrame:
    """Numbered batches of at most ``per_partition`` messages per source partition."""
    return assign_batches(words(spark, base_dir), per_partition).select("partition", "offset", "batch_id")


def partition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source partition: rows, distinct messages, offset range, null words, largest delay."""
    raw = read_table(spark, base_dir, "word_events")
    delay = F.floor((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(MICROS)).cast("long")
    per_message = (raw.groupBy("partition", "offset")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.max(F.col("word").isNull().cast("int")).alias("null_word"),
                        F.max(delay).alias("delay")))
    return (per_message.groupBy("partition")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.sum("null_word").cast("long").alias("null_words"),
                 F.max("delay").alias("max_delay_seconds")))


def observed_late_words(spark: SparkSession, base_dir: str, delay_s: int = 60) -> tuple[DataFrame, Observation]:
    """``late_word_events`` with its tap; once computed, the observation holds their number as ``late_rows``."""
    from eddy.operators.watermark import late_rows

    late, seen = late_rows(words(spark, base_dir), "event_time", "ingest_time", delay_s), Observation("late_word_events")
    observed = late.observe(seen, F.count(F.lit(1)).alias("late_rows"))
    return observed.select("partition", "offset", "event_time", "ingest_time", "word", "behind_seconds"), seen


def late_word_events(spark: SparkSession, base_dir: str, delay_s: int = 60) -> DataFrame:
    """Messages that arrive behind a ``delay_s`` watermark and windows would drop."""
    return observed_late_words(spark, base_dir, delay_s)[0]


def batched_words(spark: SparkSession, base_dir: str, per_partition: int = 3) -> DataFrame:
    """Distinct messages with their batch id."""
    return assign_batches(words(spark, base_dir), per_partition)


def transactional_global_count(spark: SparkSession, base_dir: str, per_partition: int = 3) -> DataFrame:
    """Messages per batch and the replay-safe running total after each batch."""
    from eddy.operators.incremental import batch_totals

    return batch_totals(batched_words(spark, base_dir, per_partition)).select("batch_id", "batch_count", "total")


def keyed_count_with_prev(spark: SparkSession, base_dir: str, per_partition: int = 3) -> DataFrame:
    """Per batch and touched word, its new cumulative count and the count before."""
    from eddy.operators.incremental import keyed_counts_with_prev

    b = batched_words(spark, base_dir, per_partition).where(F.col("word").isNotNull())
    return keyed_counts_with_prev(b, "word")


def word_bucket_deltas(spark: SparkSession, base_dir: str, per_partition: int = 3,
                       bucket_size: int = 10) -> DataFrame:
    """Per batch, the +1/-1 changes words make to the histogram of counts."""
    from eddy.operators.incremental import bucket_deltas

    return bucket_deltas(keyed_count_with_prev(spark, base_dir, per_partition), "word", bucket_size)


def transactional_word_histogram(spark: SparkSession, base_dir: str, per_partition: int = 3,
                                 bucket_size: int = 10) -> DataFrame:
    """Per batch and touched bucket, how many words it holds after the batch."""
    from eddy.operators.incremental import histogram_after_batches

    return histogram_after_batches(word_bucket_deltas(spark, base_dir, per_partition, bucket_size))


def word_count_histogram(spark: SparkSession, base_dir: str, bucket_size: int = 10) -> DataFrame:
    """How many distinct words have a total count in each bucket of ``bucket_size``."""
    from eddy.operators.incremental import count_histogram

    counts = counted_words(spark, base_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return count_histogram(counts, "count", bucket_size)


def union_text_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence and word streams fed into one text stream, every row kept."""
    cols = ["partition", "offset", "event_time"]
    s = read_table(spark, base_dir, "sentence_events").select(
        F.lit("sentence_events").alias("source"), *cols, F.col("sentence").alias("text"))
    w = read_table(spark, base_dir, "word_events").select(
        F.lit("word_events").alias("source"), *cols, F.col("word").alias("text"))
    return s.unionByName(w)


def word_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word message once, with the number of rows that delivered it.

    The streaming form, which lands the same rows batch by batch and resumes
    after a stop, is ``eddy.streaming.jobs.ingest_words``.
    """
    from eddy.operators.messages import message_deliveries

    msgs = message_deliveries(read_table(spark, base_dir, "word_events"))
    return msgs.select("partition", "offset", "event_time", "ingest_time", "word", "deliveries")


def replay_audit(landed: DataFrame, per_partition: int = 3) -> DataFrame:
    """Per batch, the deliveries, messages and replays of landed messages (one row each, with ``deliveries``).

    Works on ``word_stream_ingest`` and on the table that its stream keeps.
    """
    batched = assign_batches(landed.select("partition", "offset", "deliveries"), per_partition)
    return (batched.groupBy("batch_id").agg(F.sum("deliveries").alias("delivered"), F.count(F.lit(1)).alias("new_messages"))
            .withColumn("replays", F.col("delivered") - F.col("new_messages")))


def word_stream_replay_audit(spark: SparkSession, base_dir: str, per_partition: int = 3) -> DataFrame:
    """Messages delivered, new messages and replays per batch of the word stream."""
    return replay_audit(word_stream_ingest(spark, base_dir), per_partition)
