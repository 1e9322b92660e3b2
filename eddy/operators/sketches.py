"""Count-Min sketches kept as cell tables (Cormode and Muthukrishnan, 2005).

A sketch is a DataFrame ``(row, bucket, count)`` with ``depth x width`` rows,
zeros included, plus the ``CountMinSpec`` that built it. Row ``r`` sends an
item to bucket ``((h1 + r * h2) mod p) mod width``, where ``h1`` and ``h2`` are
two seeded 64-bit xxHash values reduced below the prime ``p = 2^31 - 1``.

Building pre-aggregates items before they fan out to ``depth`` cells, so a
hot item costs one row per task, and the final aggregate has at most
``depth x width`` groups. Estimating reads the cells once as a small array
(its size is fixed by the spec and checked) and looks buckets up inside a
projection; above the size limit it joins the cell table instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Modulus of the per-row hash family: the Mersenne prime 2^31 - 1.
HASH_PRIME = 2147483647
# Largest sketch whose cells are shipped to every task as one array (8 MB).
MAX_INLINE_CELLS = 1 << 20


@dataclass(frozen=True)
class CountMinSpec:
    """Shape and seed of a sketch; two sketches merge only when these are equal."""

    depth: int
    width: int
    seed: int

    def __post_init__(self) -> None:
        if self.depth < 1 or self.width < 1:
            raise ValueError("a Count-Min sketch needs depth >= 1 and width >= 1")

    @classmethod
    def for_error(cls, eps: float, confidence: float, seed: int) -> "CountMinSpec":
        """Size a sketch so estimates exceed true counts by at most eps * total with the given confidence."""
        if not 0 < eps < 1 or not 0 < confidence < 1:
            raise ValueError("eps and confidence must lie strictly between 0 and 1")
        return cls(depth=math.ceil(-math.log2(1 - confidence)), width=math.ceil(2 / eps), seed=seed)

    @property
    def eps(self) -> float:
        return 2.0 / self.width

    @property
    def confidence(self) -> float:
        return 1.0 - 2.0 ** (-self.depth)

    @property
    def cells(self) -> int:
        return self.depth * self.width


def _hashes(item: Column, spec: CountMinSpec) -> tuple[Column, Column]:
    h1 = F.pmod(F.xxhash64(F.lit(spec.seed), item), F.lit(HASH_PRIME))
    h2 = F.pmod(F.xxhash64(F.lit(spec.seed), F.lit(1), item), F.lit(HASH_PRIME - 1)) + F.lit(1)
    return h1, h2


def buckets(item: Column, spec: CountMinSpec) -> Column:
    """Array of ``depth`` bucket numbers of an item, element ``r`` for row ``r``."""
    h1, h2 = _hashes(item, spec)
    rows = F.sequence(F.lit(0), F.lit(spec.depth - 1))
    return F.transform(rows, lambda r: (F.pmod(h1 + r.cast("long") * h2, F.lit(HASH_PRIME))
                                        % F.lit(spec.width)).cast("int"))


def _grid(spark: SparkSession, spec: CountMinSpec) -> DataFrame:
    g = spark.range(0, spec.cells, 1, 1)
    return g.select((F.col("id") / spec.width).cast("int").alias("row"),
                    (F.col("id") % spec.width).cast("int").alias("bucket"))


def build(items: DataFrame, item_col: str, spec: CountMinSpec, weight_col: str | None = None) -> DataFrame:
    """Cell table of the items: one row per (row, bucket), zeros included.

    Each item adds its weight (1 when ``weight_col`` is None) to one cell in
    every row. A negative weight fails the job.
    """
    item = F.col(item_col)
    if weight_col is None:
        per_item = items.where(item.isNotNull()).groupBy(item.alias("_item")).agg(
            F.count(F.lit(1)).alias("_w"))
    else:
        w = F.col(weight_col).cast("long")
        checked = F.when(w < 0, F.raise_error(F.lit("Count-Min weights must not be negative"))).otherwise(w)
        per_item = items.where(item.isNotNull()).groupBy(item.alias("_item")).agg(
            F.sum(checked).alias("_w"))
    spread = per_item.select(F.posexplode(buckets(F.col("_item"), spec)).alias("row", "bucket"), "_w")
    cells = spread.groupBy(F.col("row").cast("int").alias("row"), "bucket").agg(F.sum("_w").alias("count"))
    return (_grid(items.sparkSession, spec).join(cells, ["row", "bucket"], "left")
            .select("row", "bucket", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def merge(sketches: list[tuple[DataFrame, CountMinSpec]]) -> tuple[DataFrame, CountMinSpec]:
    """Cell-wise sum of sketches that share depth, width and seed."""
    if not sketches:
        raise ValueError("nothing to merge")
    spec = sketches[0][1]
    for _, other in sketches[1:]:
        if other != spec:
            raise ValueError(f"cannot merge Count-Min sketches with different parameters: {spec} and {other}")
    union = sketches[0][0].select("row", "bucket", "count")
    for cells, _ in sketches[1:]:
        union = union.unionByName(cells.select("row", "bucket", "count"))
    merged = union.groupBy("row", "bucket").agg(F.sum("count").cast("long").alias("count"))
    return merged, spec


def total(cells: DataFrame) -> DataFrame:
    """One row: the total weight counted (the sum of any one row; row 0 is used)."""
    return cells.where(F.col("row") == 0).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"))


def _cell_array(cells: DataFrame) -> Column:
    """The counts as one array in (row, bucket) order, computed once as a scalar subquery."""
    ordered = F.sort_array(F.collect_list(F.struct("row", "bucket", "count")))
    return cells.agg(F.transform(ordered, lambda s: s["count"]).alias("_a")).scalar()


def estimate(df: DataFrame, item_col: str, cells: DataFrame, spec: CountMinSpec,
             out: str = "estimate") -> DataFrame:
    """Add the sketch estimate of each row's item: the smallest of its ``depth`` cells."""
    item = F.col(item_col)
    if spec.cells <= MAX_INLINE_CELLS:
        looked_up = F.transform(buckets(item, spec),
                                lambda b, r: F.element_at(F.col("_cms"), r * F.lit(spec.width) + b + F.lit(1)))
        return (df.withColumn("_cms", _cell_array(cells))
                .withColumn(out, F.when(item.isNotNull(), F.array_min(looked_up)))
                .drop("_cms"))
    # A sketch too large to ship whole: estimate each distinct item by a join on its cells.
    distinct_items = df.select(item.alias("_item")).where(F.col("_item").isNotNull()).distinct()
    probes = distinct_items.select("_item", F.posexplode(buckets(F.col("_item"), spec)).alias("row", "bucket"))
    est = (probes.join(cells, ["row", "bucket"], "left")
           .groupBy("_item").agg(F.min(F.coalesce("count", F.lit(0))).alias(out)))
    return df.join(est, item == F.col("_item"), "left").drop("_item")


def top_k(candidates: DataFrame, item_col: str, cells: DataFrame, spec: CountMinSpec, k: int = 10) -> DataFrame:
    """The ``k`` distinct candidate items with the highest estimates: rank, item, estimate.

    Ties are broken by the item ascending. Taking the top rows is a
    distributed take-ordered; only ``k`` rows per task meet at the end.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_items = candidates.select(item_col).where(F.col(item_col).isNotNull()).distinct()
    est = estimate(distinct_items, item_col, cells, spec)
    top = est.orderBy(F.desc("estimate"), F.asc(item_col)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("estimate"), F.asc(item_col))).cast("int"))
    return ranked.select("rank", item_col, F.col("estimate").cast("long"))


def error_bounds(cells: DataFrame, spec: CountMinSpec) -> DataFrame:
    """One row: width, depth, eps, confidence, total and the error bound eps * total."""
    t = total(cells)
    return t.select(F.lit(spec.width).cast("int").alias("width"), F.lit(spec.depth).cast("int").alias("depth"),
                    F.lit(spec.eps).cast("double").alias("eps"),
                    F.lit(spec.confidence).cast("double").alias("confidence"),
                    F.col("total"), (F.col("total") * F.lit(spec.eps)).cast("double").alias("error_bound"))


def save(cells: DataFrame, spec: CountMinSpec, path: str) -> None:
    """Write a sketch as a Parquet table; its parameters ride along as columns."""
    (cells.select("row", "bucket", "count", F.lit(spec.depth).alias("depth"), F.lit(spec.width).alias("width"),
                  F.lit(spec.seed).cast("long").alias("seed"))
     .write.mode("overwrite").parquet(path))


def load(spark: SparkSession, path: str) -> tuple[DataFrame, CountMinSpec]:
    """Read a sketch written by ``save``; its parameters must be the same on every row."""
    t = spark.read.parquet(path)
    p = t.agg(F.min("depth").alias("d0"), F.max("depth").alias("d1"), F.min("width").alias("w0"),
              F.max("width").alias("w1"), F.min("seed").alias("s0"), F.max("seed").alias("s1")).first()
    if p["d0"] != p["d1"] or p["w0"] != p["w1"] or p["s0"] != p["s1"]:
        raise ValueError(f"{path} mixes sketches with different parameters")
    return t.select("row", "bucket", "count"), CountMinSpec(int(p["d0"]), int(p["w0"]), int(p["s0"]))
