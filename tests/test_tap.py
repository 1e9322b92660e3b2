"""Taps pass rows through unchanged and report what each source partition carried."""

import os

from eddy.operators.tap import rows_per_partition, tap
from eddy.plans import statuses


def test_tap_reports_rows_per_partition(spark):
    rows = [(p, i) for p in (0, 1, 5) for i in range(p * 10 + 3)] + [(None, 1)]
    df = spark.createDataFrame(rows, "partition int, n long")
    tapped, obs = tap(df, "built_rows", "partition", [0, 1, 5, 7])
    assert sorted(map(tuple, tapped.collect()), key=str) == sorted(rows, key=str)
    m = obs.get
    assert m["rows"] == len(rows) and (m["min_partition"], m["max_partition"]) == (0, 5)
    got = m["rows_per_partition"]
    want = {r["partition"]: r["rows"] for r in rows_per_partition(df).collect() if r["partition"] is not None}
    want[7] = 0
    assert got == want


def test_keyword_tap_observes_the_whole_feed(spark, data_root):
    path = os.path.join(data_root, "odd")
    df, obs = statuses.tapped_keyword_statuses(spark, path)
    assert df.count() > 0
    feed = spark.read.parquet(os.path.join(path, "status_feed.parquet"))
    want = {r["partition"]: r["count"] for r in feed.groupBy("partition").count().collect()}
    m = obs.get
    assert m["rows"] == feed.count()
    assert m["rows_per_partition"] == want
