"""User-function adapters against the built-in operators they can stand in for."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eddy.functions import udfs
from eddy.functions.text import split_keep_empty


def test_flat_map_matches_builtin_split(spark):
    rows = [(1, "a b  c"), (2, ""), (3, None), (4, "x")]
    df = spark.createDataFrame(rows, "id long, s string")

    def split_rows(batch: pd.DataFrame) -> pd.DataFrame:
        out = [(i, p, w) for i, s in zip(batch["id"], batch["s"]) if s is not None
               for p, w in enumerate(s.split(" "))]
        return pd.DataFrame(out, columns=["id", "pos", "word"])

    got = udfs.flat_map(df, split_rows, "id long, pos int, word string")
    want = df.where(F.col("s").isNotNull()).select("id", F.posexplode(split_keep_empty(F.col("s"))).alias("pos", "word"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_keep_where_matches_filter(spark):
    df = spark.createDataFrame([(i, f"w{i % 7}") for i in range(200)] + [(999, None)], "n long, w string")
    got = udfs.keep_where(df, lambda f: (f["n"] % 3 == 0) & f["w"].notna(), ["n", "w"])
    want = df.where((F.col("n") % 3 == 0) & F.col("w").isNotNull())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_combine_per_key_matches_builtin_aggregates(spark):
    # One key holds most rows; a null key forms its own group.
    rows = [("hot", i) for i in range(3000)] + [("a", 5), ("a", -2), ("b", 7), (None, 4), (None, 1)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(6)
    summed = udfs.combine_per_key(df, ["k"], "v", init=lambda v: v, combine=lambda a, b: a + b, zero=0,
                                  value_type=T.LongType())
    want = df.groupBy("k").agg(F.sum("v").alias("value"))
    assert sorted(map(tuple, summed.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    # An order-dependent result as a combiner: the value with the smallest v per key, kept with its order.
    first = udfs.combine_per_key(df, ["k"], "v", init=lambda v: v, combine=lambda a, b: b if a is None else min(a, b),
                                 zero=None, value_type=T.LongType())
    want_min = df.groupBy("k").agg(F.min("v").alias("value"))
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, want_min.collect()), key=str)


def test_keyed_state_keeps_running_counts_across_batches(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    batches = [[("x",), ("y",), ("x",)], [("x",), ("z",)], [("y",), ("y",)]]
    for i, rows in enumerate(batches):
        pd.DataFrame(rows, columns=["k"]).to_parquet(feed / f"part-{i}.parquet")
    stream = spark.readStream.schema("k string").option("maxFilesPerTrigger", 1).parquet(str(feed))

    def count(key, frames, state):
        total = state.get[0] if state.exists else 0
        for f in frames:
            total += len(f)
        state.update((total,))
        yield pd.DataFrame({"k": [key[0]], "total": [total]})

    counted = udfs.keyed_state(stream, ["k"], count, "k string, total long", "total long",
                               timeout=GroupStateTimeout.NoTimeout)
    out = str(tmp_path / "out")
    # File sinks take append mode only, so each batch's updates are written through foreachBatch.
    q = (counted.writeStream.outputMode("update").option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True)
         .foreachBatch(lambda b, i: b.withColumn("batch", F.lit(i)).write.mode("append").parquet(out)).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    latest = {r.k: r.total for r in got.groupBy("k").agg(F.max_by("total", "batch").alias("total")).collect()}
    assert latest == {"x": 3, "y": 3, "z": 1}
