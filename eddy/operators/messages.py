"""Partitioned message logs: replay removal and numbered batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.sequence import TARGET_BLOCK_ROWS, ordered_row_number

MESSAGE_KEY = ["partition", "offset"]


def distinct_messages(df: DataFrame, key: list[str] | None = None, exact_copies: bool = True) -> DataFrame:
    """One row per message; a replay repeats the key and is an exact copy.

    With exact copies, removing equal rows is the same as keeping one row per
    key, and it plans as a hash aggregate with partial aggregation; keeping
    the first row per key (``exact_copies=False``) sorts the whole input.
    """
    return df.distinct() if exact_copies else df.dropDuplicates(key or MESSAGE_KEY)


def assign_batches(messages: DataFrame, per_partition: int, partition_col: str = "partition",
                   offset_col: str = "offset", out: str = "batch_id") -> DataFrame:
    """Number batches so each takes at most ``per_partition`` messages of every partition.

    Within a partition the i-th message by offset (from 1) is in batch
    ``ceil(i / per_partition)``. Offsets need not start at 0 or be dense.
    """
    if per_partition < 1:
        raise ValueError("per_partition must be at least 1")
    # Offsets are unique within a partition, so blocks of this many offsets hold at most as many rows.
    numbered = ordered_row_number(messages, [partition_col], offset_col, out="_i", width=TARGET_BLOCK_ROWS)
    return (numbered.withColumn(out, F.ceil(F.col("_i") / F.lit(per_partition)).cast("long"))
            .drop("_i"))


def message_deliveries(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per message with its fields and ``deliveries``, the number of rows that carried it.

    Works on a table or on one micro-batch. Replays are exact copies, so
    grouping on every column gives one group per message, as a hash
    aggregate with partial aggregation.
    """
    key = key or MESSAGE_KEY
    values = [c for c in df.columns if c not in key]
    return df.groupBy(*key, *values).agg(F.count(F.lit(1)).alias("deliveries"))
