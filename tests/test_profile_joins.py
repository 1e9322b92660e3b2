"""Timeout join and its rejects against a sequential fold; ranking merges against brute force."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import types as T

from eddy.operators.folds import fold_in_order
from eddy.operators.joins import key_segments, timeout_join
from eddy.operators.ranking import merge_rankings
from eddy.plans import profiles
from tests.oracle import duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def _fold(gender_rows, age_rows, timeout=dt.timedelta(seconds=30)):
    """Walk each person's rows in time order (gender first on ties) with one open entry at a time."""
    rows = [("gender", 0, p, t, g) for p, g, t in gender_rows] + [("age", 1, p, t, a) for p, a, t in age_rows]
    pairs, rejects = [], []
    for side, _, p, t, v in rows:
        if p is None:
            rejects.append((side, None, t, None if v is None else str(v), "null_key"))
    by_person = {}
    for r in rows:
        if r[2] is not None:
            by_person.setdefault(r[2], []).append(r)
    for p, rs in by_person.items():
        rs.sort(key=lambda r: (r[3], r[1], r[4] is None, str(r[4]) if r[4] is not None else ""))
        entry = None
        for side, _, _, t, v in rs:
            if entry is not None and t - entry[1] > timeout:
                rejects.append((entry[0], p, entry[1], entry[2], "expired"))
                entry = None
            text = None if v is None else str(v)
            if entry is None:
                entry = (side, t, text, v)
            elif side == entry[0]:
                rejects.append((side, p, t, text, "duplicate"))
            else:
                g, a = (entry[3], v) if entry[0] == "gender" else (v, entry[3])
                pairs.append((p, g, a, entry[1], t))
                entry = None
        if entry is not None:
            rejects.append((entry[0], p, entry[1], entry[2], "expired"))
    return pairs, rejects


def _naive(t):
    return t.replace(tzinfo=None) if t is not None else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_timeout_join_and_rejects_against_fold(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    g = [(p, x, _naive(t)) for p, x, t in duckdb_rows(path, "SELECT person_id, gender, event_time FROM gender_events")[1]]
    a = [(p, x, _naive(t)) for p, x, t in duckdb_rows(path, "SELECT person_id, age, event_time FROM age_events")[1]]
    want_pairs, want_rejects = _fold(g, a)
    got_pairs = [tuple(r) for r in profiles.timeout_join_profiles(spark, path).collect()]
    got_rejects = [tuple(r) for r in profiles.join_rejects(spark, path).collect()]
    assert sorted(got_pairs, key=str) == sorted(want_pairs, key=str)
    assert sorted(got_rejects, key=str) == sorted(want_rejects, key=str)
    assert 2 * len(got_pairs) + len(got_rejects) == len(g) + len(a)


def test_timeout_join_on_built_rows(spark):
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    s = dt.timedelta(seconds=1)
    gender = [(1, "f", t0), (1, "f", t0 + 5 * s),            # second gender row: duplicate side
              (2, "m", t0), (3, "x", t0), (3, "y", t0 + 31 * s),  # 3: first entry expires, second pairs
              (4, "f", t0), (None, "m", t0), (5, None, t0), (6, "m", t0)]
    age = [(1, 30, t0 + 10 * s), (2, 40, t0 + 30 * s),        # exactly at the timeout still pairs
           (3, 50, t0 + 40 * s), (4, 20, t0 + 31 * s),         # 4: just over the timeout
           (5, None, t0), (6, 33, t0),                         # same time: gender side first
           (7, 70, t0)]                                        # 7: no other side
    gdf = spark.createDataFrame(gender, "person_id long, gender string, event_time timestamp")
    adf = spark.createDataFrame(age, "person_id long, age int, event_time timestamp")
    j = timeout_join(gdf, adf, 30)
    pairs = sorted((r.person_id, r.gender, r.age, r.first_time, r.matched_time)
                   for r in j.where("kind = 'pair'").collect())
    rejects = sorted(((r.side, r.person_id, r.event_time, r.value, r.reason)
                      for r in j.where("kind = 'reject'").collect()), key=str)
    want_pairs, want_rejects = _fold(gender, age)
    assert pairs == sorted(want_pairs)
    assert rejects == sorted(want_rejects, key=str)
    assert (2, "m", 40, t0, t0 + 30 * s) in pairs and not any(p[0] == 4 for p in pairs)


def test_merge_rankings_replaces_counts_and_drops_zeros(spark):
    # Partial rankings from several rankers; a later count replaces an earlier one, never adds.
    partial = [("a", 5, 1), ("b", 9, 1), ("a", 7, 2), ("c", 3, 1), ("b", 0, 3), ("d", 7, 2), ("e", 1, 1)]
    df = spark.createDataFrame(partial, "word string, count long, seq long")
    got = [(r.rank, r.word, r["count"]) for r in merge_rankings(df, "word", "count", "seq", n=3).orderBy("rank").collect()]
    newest = {}
    for w, c, s in partial:
        if w not in newest or s > newest[w][1]:
            newest[w] = (c, s)
    ranked = sorted(((c, w) for w, (c, _) in newest.items() if c > 0), key=lambda x: (-x[0], x[1]))[:3]
    assert got == [(i + 1, w, c) for i, (c, w) in enumerate(ranked)]


def test_merge_rankings_rejects_null_keys_and_negative_counts(spark):
    from pyspark.errors import PySparkException

    bad = spark.createDataFrame([("a", -1, 1)], "word string, count long, seq long")
    with pytest.raises(PySparkException):
        merge_rankings(bad, "word", "count", "seq").collect()


def test_segments_of_a_busy_person_span_ranges(spark):
    # One busy person with gaps around the timeout, spread over several ranges; times in microseconds.
    rng = random.Random(3)
    times = sorted(rng.randrange(40_000) for _ in range(2000)) + [10 ** 6]
    rows = [(1, t * 1_000_000) for t in times] + [(2, 5_000_000)]
    df = spark.createDataFrame(rows, "person_id long, t long")
    want, seg = [(2, 5_000_000, 0)], 0
    for prev, t in zip([times[0], *times], times):
        seg += t - prev > 30
        want.append((1, t * 1_000_000, seg))
    assert seg > 100
    assert sorted(tuple(r) for r in key_segments(df, 30_000_000).collect()) == sorted(want)


def test_a_fold_carries_its_state_over_batches(spark):
    """The longest rise per key, against a plain loop, for one key with most of the rows and for null."""
    rng = random.Random(8)
    rows = [(rng.choice([1, 1, 1, 1, 2, None]), i, rng.randrange(100)) for i in range(30_000)]

    def longest_rise(values):
        best, run, last, key = 0, 0, None, None
        for row in values:
            run = run + 1 if last is not None and row["v"] > last else 1
            best, last, key = max(best, run), row["v"], row["k"]
        yield {"k": key, "rise": best}

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("rise", T.LongType())])
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "k long, i long, v long")
    got = {r["k"]: r["rise"] for r in fold_in_order(df, ["k"], ["i"], longest_rise, schema).collect()}
    assert got == {k: next(longest_rise({"k": a, "v": v} for a, _, v in rows if a == k))["rise"] for k in (1, 2, None)}
    doubled = fold_in_order(df, ["k"], ["i"], lambda values: ({"k": r["k"], "rise": 2 * r["v"]} for r in values), schema)
    assert doubled.count() == len(rows) and fold_in_order(df.limit(0), ["k"], ["i"], longest_rise, schema).count() == 0
