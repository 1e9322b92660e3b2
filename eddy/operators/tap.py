"""Taps: pass rows through unchanged while reporting what they carried.

``observe`` attaches named metrics that Spark fills in when the result is
computed (batch or stream), without a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, partition_col: str | None = None,
        partitions: list[int] | None = None) -> tuple[DataFrame, Observation]:
    """Observe row counts of ``df``; with ``partition_col``, also the partition range.

    With ``partitions`` (the source's partition ids, a short list), the
    observation also holds ``rows_per_partition``, a map from each id to the
    exact number of rows it carried, counted in the same pass as the job.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if partition_col is not None:
        col = F.col(partition_col)
        metrics.append(F.min(col).alias("min_partition"))
        metrics.append(F.max(col).alias("max_partition"))
        if partitions:
            ids = sorted(set(partitions))
            counts = [F.count_if(col == F.lit(p)) for p in ids]
            metrics.append(F.map_from_arrays(F.array(*[F.lit(p) for p in ids]), F.array(*counts))
                           .alias("rows_per_partition"))
    return df.observe(obs, *metrics), obs


def source_partitions(df: DataFrame, partition_col: str = "partition") -> list[int]:
    """The distinct partition ids of a source (a short list: one per source partition)."""
    return [r[0] for r in df.select(partition_col).where(F.col(partition_col).isNotNull()).distinct().collect()]


def rows_per_partition(df: DataFrame, partition_col: str = "partition") -> DataFrame:
    """Rows each input partition carried: a partial/final aggregate, never a gather."""
    return df.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"))
