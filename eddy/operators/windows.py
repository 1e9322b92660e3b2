"""Event-time slots and sliding windows over keyed rows.

Windows are half-open, ``[end - length, end)``, with ends on multiples of the
slide since the Unix epoch. Batch forms count each slot once and then spread
the slot counts to the windows that cover it, so a row is shuffled once
whatever the length/slide ratio; streaming forms store the slot counts of each
batch (see ``eddy.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def check_window(length_s: int, slide_s: int) -> int:
    """Validate a sliding window; return the number of slots it spans."""
    if slide_s <= 0 or length_s <= 0:
        raise ValueError("window length and slide must be positive")
    if length_s % slide_s != 0:
        raise ValueError(f"window length {length_s}s is not a multiple of the slide {slide_s}s")
    slots = length_s // slide_s
    if slots < 2:
        raise ValueError("a sliding window needs at least two slots (length >= 2 * slide)")
    return slots


def slot_start(ts: Column, slot_s: int) -> Column:
    """Start of the epoch-aligned slot holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(slot_s * MICROS).cast("long")))


def slot_counts(df: DataFrame, time_col: str, keys: list[str], slot_s: int,
                weight: Column | None = None, out: str = "count") -> DataFrame:
    """Rows (or summed ``weight``) per key per tumbling slot: slot_start, keys, out."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (df.groupBy(slot_start(F.col(time_col), slot_s).alias("slot_start"), *keys)
            .agg(agg.alias(out)))


def _spread(slots: DataFrame, slide_s: int, n_windows: int) -> DataFrame:
    """Copy each slot row to the ``n_windows`` windows whose end follows it."""
    k = F.explode(F.sequence(F.lit(0), F.lit(n_windows - 1))).alias("_k")
    return (slots.select("*", k)
            .withColumn("window_end", F.timestamp_micros(
                F.unix_micros("slot_start") + (F.col("_k").cast("long") + 1) * F.lit(slide_s * MICROS).cast("long"))))


def rolling_counts(df: DataFrame, time_col: str, keys: list[str], length_s: int, slide_s: int,
                   weights: dict[str, Column] | None = None) -> DataFrame:
    """Per window and key: ``count`` of rows (and sums of ``weights``), windows with rows only."""
    n = check_window(length_s, slide_s)
    aggs = [F.count(F.lit(1)).alias("count")]
    for name, w in (weights or {}).items():
        aggs.append(F.sum(w).alias(name))
    slots = df.groupBy(slot_start(F.col(time_col), slide_s).alias("slot_start"), *keys).agg(*aggs)
    spread = _spread(slots, slide_s, n)
    sums = [F.sum("count").alias("count")] + [F.sum(name).alias(name) for name in (weights or {})]
    out = spread.groupBy("window_end", *keys).agg(*sums)
    return out.withColumn("window_start", F.timestamp_micros(
        F.unix_micros("window_end") - F.lit(length_s * MICROS)))


def rolling_counts_with_expiry(df: DataFrame, time_col: str, keys: list[str],
                               length_s: int, slide_s: int) -> DataFrame:
    """Rolling counts plus one zero row when a key leaves the window.

    Each window end E is widened to ``[E - length - slide, E)``: it holds
    rows exactly when the key counted in E or in the window before it, and
    the rows of its last ``length`` seconds are E's count.
    """
    n = check_window(length_s, slide_s)
    slots = slot_counts(df, time_col, keys, slide_s, out="_c")
    spread = _spread(slots, slide_s, n + 1)
    return (spread.groupBy("window_end", *keys)
            .agg(F.sum(F.when(F.col("_k") < n, F.col("_c")).otherwise(F.lit(0))).cast("long").alias("count")))


def window_spans(counts: DataFrame, stream_start: Column, length_s: int) -> DataFrame:
    """Add the real seconds a window covers, cut at the stream start, and a partial flag."""
    start_us = F.greatest(F.unix_micros("window_end") - F.lit(length_s * MICROS), F.unix_micros(stream_start))
    secs = F.floor((F.unix_micros("window_end") - start_us) / F.lit(MICROS)).cast("long")
    return (counts.withColumn("actual_seconds", secs)
            .withColumn("partial", F.col("actual_seconds") < F.lit(length_s)))
