"""Ordered numbering and running sums that stay parallel under hot keys.

A window partitioned by a key sends every row of that key to one task; a
key holding a third of the data would then run on one core. These helpers
cut each key's order into blocks, number or sum rows inside each (key, block)
in parallel, and add the totals of the earlier blocks, which come from a small
per-block table.

``write_in_order`` lets Spark's range partitioner choose the blocks from the
rows themselves, so they hold about equally many rows however unevenly times
or keys are spread. Running sums over dense ids (batch numbers, offsets) take
blocks of a fixed width instead, which needs no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import materialize

TARGET_BLOCK_ROWS = 1 << 20

# Written rows carry an id that holds their range above this many bits and their place in it below.
RANGE_SHIFT = 33


def write_in_order(df: DataFrame, order_cols: Sequence, name: str = "ordered") -> DataFrame:
    """``df`` written once, sorted into ranges by ``order_cols``, with ``_at``: ids that increase in that order.

    ``_at >> RANGE_SHIFT`` is a row's range. Rows equal in all ``order_cols``
    share one.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return materialize(ordered.withColumn("_at", F.monotonically_increasing_id()), name)


def number_in_order(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], out: str = "seq",
                    size: str = "size") -> DataFrame:
    """``df`` with the 1-based position ``out`` of each row within its key, and the key's number of rows ``size``.

    Null is a key of its own. Rows that tie in ``order_cols`` take different
    positions. The rows are written once; no window runs over them.
    """
    rows = write_in_order(df, [*keys, *order_cols]).withColumn("_range", F.shiftright("_at", RANGE_SHIFT))
    starts = rows.groupBy(*keys, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*[F.col(c).alias(f"_r_{c}") for c in [*keys, "_range"]],
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
                           F.sum("_n").over(whole).alias(size))
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(starts[f"_r_{c}"]) for c in [*keys, "_range"]])
    return rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out), size)


def running_in_blocks(df: DataFrame, keys: Sequence[str], order_cols: Sequence, block: Column, value: Column, out: str) -> DataFrame:
    """Sum of ``value`` over the rows of the key up to and including this one.

    ``block`` is a long that never decreases along ``order_cols``. Each
    (key, block) is summed by itself and the totals of earlier blocks are added.
    """
    keys = list(keys)
    blk = "_blk"
    b = df.withColumn(blk, block).withColumn("_v", value.cast("long"))
    local_w = (Window.partitionBy(*keys, blk).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_loc", F.sum("_v").over(local_w))
    sizes = local.groupBy(*keys, blk).agg(F.sum("_v").alias("_n"))
    prev_w = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select(*keys, blk, F.coalesce(F.sum("_n").over(prev_w), F.lit(0)).alias("_base"))
    base = base.select(*[F.col(c).alias(f"_r_{c}") for c in keys + [blk]], "_base")
    cond = F.lit(True)
    for c in keys + [blk]:
        cond = cond & local[c].eqNullSafe(base[f"_r_{c}"])
    joined = local.join(base, cond, "inner")
    return (joined.withColumn(out, (F.col("_base") + F.col("_loc")).cast("long"))
            .drop("_base", "_loc", "_v", blk, *[f"_r_{c}" for c in keys + [blk]]))


def ordered_row_number(df: DataFrame, keys: Sequence[str], order_col: str, out: str = "seq",
                       width: int = TARGET_BLOCK_ROWS) -> DataFrame:
    """1-based position of each row within its key, for a dense ``order_col`` without ties: a block spans ``width`` of its values."""
    return ordered_running_sum(df, keys, order_col, F.lit(1), out, width)


def ordered_running_sum(df: DataFrame, keys: Sequence[str], order_col: str, value: Column, out: str, width: int) -> DataFrame:
    """Sum of ``value`` over the rows of the key up to and including this one, for a dense ``order_col``."""
    return running_in_blocks(df, keys, [order_col], F.floor(F.col(order_col) / F.lit(width)).cast("long"), value, out)
