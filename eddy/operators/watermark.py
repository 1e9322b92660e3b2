"""Late-arrival detection against an event-time watermark.

A message's watermark is the largest event time among messages that arrived
strictly earlier, minus the allowed delay. That is a running maximum over the
whole stream in arrival order; it is computed in parallel per range of arrival
times, and the maxima of earlier ranges come from a small table. Ranges hold
about equally many rows, so one outlying time does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.sequence import RANGE_SHIFT, write_in_order

MICROS = 1_000_000


def with_watermark_position(df: DataFrame, event_col: str, arrival_col: str, delay_s: int) -> DataFrame:
    """Add ``watermark`` (null when nothing arrived earlier) to every row."""
    b = write_in_order(df.withColumn("_au", F.unix_micros(F.col(arrival_col))), ["_au"])
    b = b.withColumn("_blk", F.shiftright("_at", RANGE_SHIFT)).drop("_at")
    earlier_in_block = F.max(F.unix_micros(F.col(event_col))).over(
        Window.partitionBy("_blk").orderBy("_au").rangeBetween(Window.unboundedPreceding, -1))
    local = b.withColumn("_in", earlier_in_block)
    per_block = local.groupBy("_blk").agg(F.max(F.unix_micros(F.col(event_col))).alias("_m"))
    before = per_block.select(
        F.col("_blk").alias("_pblk"),
        F.max("_m").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    joined = local.join(before, local["_blk"] == before["_pblk"], "left")
    mark = F.greatest(F.col("_in"), F.col("_prev")) - F.lit(delay_s * MICROS)
    return (joined.withColumn("watermark", F.timestamp_micros(mark))
            .drop("_au", "_blk", "_pblk", "_in", "_prev"))


def late_rows(df: DataFrame, event_col: str, arrival_col: str, delay_s: int) -> DataFrame:
    """Rows whose event time is before their watermark, with ``behind_seconds``."""
    w = with_watermark_position(df, event_col, arrival_col, delay_s)
    behind = F.floor((F.unix_micros("watermark") - F.unix_micros(F.col(event_col))) / F.lit(MICROS)).cast("long")
    return (w.where(F.col(event_col) < F.col("watermark"))
            .withColumn("behind_seconds", behind))
