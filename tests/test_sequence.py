"""Numbering and late rows when times and keys are spread very unevenly."""

import random

from eddy.operators.sequence import RANGE_SHIFT, number_in_order, write_in_order
from eddy.operators.watermark import late_rows


def test_positions_follow_the_order_within_each_key(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "hot", "a", None]), rng.randrange(10 ** 6), i) for i in range(3000)] + [("hot", -10 ** 15, -1)]
    df = spark.createDataFrame(rows, "key string, t long, id long")
    got = {r["id"]: (r["seq"], r["size"]) for r in number_in_order(df, ["key"], ["t", "id"]).collect()}
    for key in ("hot", "a", None):
        ids = [i for _, i in sorted((t, i) for k, t, i in rows if k == key)]
        assert [got[i] for i in ids] == [(n + 1, len(ids)) for n in range(len(ids))]
    assert number_in_order(df.limit(0), ["key"], ["t"]).count() == 0


def test_one_outlying_time_leaves_the_ranges_even(spark):
    times = spark.range(200_000).selectExpr("if(id = 7, -9000000000000000, id) as t")
    sizes = [r["count"] for r in write_in_order(times, ["t"]).selectExpr(f"_at >> {RANGE_SHIFT} as r").groupBy("r").count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 2.5 * 200_000 / max(len(sizes), 1)


def test_late_rows_with_an_outlying_arrival_match_a_plain_scan(spark):
    rng = random.Random(4)
    rows = [(i, 1000 + i // 3 - rng.choice([0, 0, 0, 50, 400]), 1000 + i // 3) for i in range(900)] + [(-1, 5, 5)]
    df = spark.createDataFrame(rows, "id long, e long, a long").selectExpr("id", "timestamp_seconds(e) as event", "timestamp_seconds(a) as arrival")
    want = {i: max(x for _, x, b in rows if b < a) - 60 - e for i, e, a in rows if any(b < a for _, _, b in rows)}
    got = {r["id"]: r["behind_seconds"] for r in late_rows(df, "event", "arrival", 60).collect()}
    assert got == {i: behind for i, behind in want.items() if behind > 0}
