"""Replay-safe counters over numbered batches.

A batch is a set of messages with a ``batch_id``; replays are removed before
batching, so delivering a batch twice changes nothing. Per-key state after
each batch is a running sum over batch ids of the per-batch counts, which is
pre-aggregated before any ordering work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.sequence import ordered_running_sum

# Batch ids per ordering block. Counts are pre-aggregated to one row per
# (key, batch), so a block never holds more rows than this and its width
# needs no pass over the data to choose.
BATCH_BLOCK = 1 << 16


def batch_totals(batched: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows per batch and the running total after it: batch_id, batch_count, total."""
    return batch_totals_of(batched.groupBy(batch_col).agg(F.count(F.lit(1)).alias("batch_count")), batch_col)


def batch_totals_of(per_batch: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Add the running ``total`` to one row per batch with its ``batch_count``."""
    return ordered_running_sum(per_batch, [], batch_col, F.col("batch_count"), out="total", width=BATCH_BLOCK)


def keyed_counts_with_prev(batched: DataFrame, key: str, batch_col: str = "batch_id") -> DataFrame:
    """Per batch and touched key: the new cumulative ``count`` and ``prev_count`` (null if new)."""
    per_batch = batched.groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("_n"))
    running = ordered_running_sum(per_batch, [key], batch_col, F.col("_n"), out="count", width=BATCH_BLOCK)
    prev = F.col("count") - F.col("_n")
    return (running.withColumn("prev_count", F.when(prev > 0, prev).cast("long"))
            .select(batch_col, key, "count", "prev_count"))


def bucket_deltas(changes: DataFrame, key: str, bucket_size: int = 10,
                  batch_col: str = "batch_id") -> DataFrame:
    """+1/-1 histogram changes from (batch, key, count, prev_count) rows.

    A new key adds +1 to its bucket; a key whose bucket changed adds +1 to the
    new bucket and -1 to the old; otherwise nothing.
    """
    if bucket_size < 1:
        raise ValueError("bucket size must be at least 1")
    new_b = F.floor(F.col("count") / F.lit(bucket_size)).cast("long")
    old_b = F.floor(F.col("prev_count") / F.lit(bucket_size)).cast("long")
    delta = F.struct
    items = (F.when(F.col("prev_count").isNull(), F.array(delta(new_b.alias("bucket"), F.lit(1).alias("delta"))))
             .when(new_b != old_b, F.array(delta(new_b.alias("bucket"), F.lit(1).alias("delta")),
                                           delta(old_b.alias("bucket"), F.lit(-1).alias("delta"))))
             .otherwise(F.array().cast("array<struct<bucket:bigint,delta:int>>")))
    return changes.select(batch_col, key, F.inline(items))


def histogram_after_batches(deltas: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch and touched bucket, the number of keys in it after the batch (zeros kept)."""
    per = deltas.groupBy(batch_col, "bucket").agg(F.sum("delta").cast("long").alias("_d"))
    running = ordered_running_sum(per, ["bucket"], batch_col, F.col("_d"), out="words", width=BATCH_BLOCK)
    return running.select(batch_col, "bucket", "words")


def count_histogram(counts: DataFrame, count_col: str = "count", bucket_size: int = 10,
                    out: str = "words") -> DataFrame:
    """Number of keys per count bucket ``floor(count / size)``: bucket, bucket_low, out."""
    if bucket_size < 1:
        raise ValueError("bucket size must be at least 1")
    b = F.floor(F.col(count_col) / F.lit(bucket_size)).cast("long")
    return (counts.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias(out))
            .withColumn("bucket_low", F.col("bucket") * F.lit(bucket_size))
            .select("bucket", "bucket_low", out))
