"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import materialize


def _hang_on_smallest(pairs: DataFrame, keep) -> DataFrame:
    """For every node ``u``: its ``v`` that satisfy ``keep``, each linked to the smallest of ``u`` and all its ``v``."""
    smallest = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).withColumnRenamed("u", "w")
    joined = pairs.join(smallest, F.col("u") == F.col("w"))
    return joined.where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns), named by its smallest node.

    Alternates two steps that hang neighbours on their smallest neighbour,
    first the larger ones and then the smaller ones, until only stars are
    left; the number of rounds grows with the logarithm of the longest path.
    No node's links are gathered in one place. Every round is written to the
    shared checkpoint folder. Rows with nulls are ignored; a link of a node to
    itself makes it a component.
    """
    a, b = links.columns[:2]
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = materialize(links.select(F.explode(F.array("u", "v")).alias("node")).distinct(), "graph-nodes")
    stars = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "graph-links")
    state = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
    before, now = None, state(stars)
    while now != before and now[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _hang_on_smallest(both, F.col("v") > F.col("u")).distinct()
        down = larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v")
        smaller = _hang_on_smallest(down, F.col("v") != F.col("m"))
        tops = down.groupBy("u").agg(F.min("v").alias("v"))
        stars = materialize(smaller.union(tops).distinct(), "graph-links")
        before, now = now, state(stars)
    roots = stars.select(F.col("u").alias("leaf"), F.col("v").alias("root"))
    return nodes.join(roots, F.col("node") == F.col("leaf"), "left").select("node", F.coalesce("root", "node").alias("component"))
