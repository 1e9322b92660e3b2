"""Top-N rankings: overall, per scope, and merged from partial rankings.

Order is count descending, then key ascending (binary order), so ties are
deterministic. A newer count for a key replaces the older one; counts are
never added across rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _check(n: int) -> None:
    if n < 1:
        raise ValueError("N must be at least 1")


def top_n(counts: DataFrame, key: str, count: str = "count", n: int = 10) -> DataFrame:
    """The N keys with the highest count: rank, key, count (and any other columns).

    ``orderBy(...).limit(n)`` plans as a distributed take-ordered: each task
    keeps its own N before one small merge.
    """
    _check(n)
    if counts.isStreaming:
        raise ValueError("rank a stream inside foreachBatch; see eddy.streaming")
    top = counts.orderBy(F.desc(count), F.asc(key)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(count), F.asc(key))).cast("int"))


def top_n_per_group(counts: DataFrame, group_cols: list[str], key: str, count: str = "count",
                    n: int = 10) -> DataFrame:
    """Ranks 1..N per group; the filter on ``row_number`` plans as a window group limit."""
    _check(n)
    w = Window.partitionBy(*group_cols).orderBy(F.desc(count), F.asc(key))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def validate_rankable(df: DataFrame, key: str, count: str) -> DataFrame:
    """Fail on null keys or negative counts, which a ranking cannot hold."""
    bad = F.col(key).isNull() | (F.col(count) < 0)
    return df.withColumn(count, F.when(bad, F.raise_error(F.lit("ranking rows need a key and a count >= 0")))
                         .otherwise(F.col(count)))


def merge_rankings(partials: DataFrame, key: str, count: str = "count", seq: str = "seq",
                   n: int = 10) -> DataFrame:
    """Merge partial rankings: newest count per key (by ``seq``) wins, zeros drop, top N."""
    _check(n)
    latest = (validate_rankable(partials, key, count)
              .groupBy(key).agg(F.max_by(F.col(count), F.col(seq)).alias(count)))
    return top_n(latest.where(F.col(count) > 0), key, count, n)
