"""Status-feed jobs against DuckDB statements of their results."""

import os
import re

import pytest
from pyspark.sql import functions as F

from eddy.operators.timelines import home_timelines
from eddy.plans import heavy_hitters_sql, statuses, statuses_sql
from tests.oracle import assert_same

CASES = [
    (statuses.status_json_parse, statuses_sql.STATUS_JSON_PARSE_SQL),
    (statuses.status_fields, statuses_sql.STATUS_FIELDS_SQL),
    (statuses.status_first_arrivals, statuses_sql.STATUS_DEDUP_STREAM_SQL),
    (statuses.statuses_after_deletions, statuses_sql.STATUSES_AFTER_DELETIONS_SQL),
    (statuses.function_upper_case, statuses_sql.FUNCTION_UPPER_CASE_SQL),
    (statuses.keyword_status_tap, statuses_sql.KEYWORD_STATUS_TAP_SQL),
    (statuses.status_word_count, statuses_sql.STATUS_WORD_COUNT_SQL),
    (statuses.batch_and_persistent_counts, statuses_sql.BATCH_AND_PERSISTENT_COUNTS_SQL),
    (statuses.status_entities, statuses_sql.EXTRACT_ENTITIES_SQL),
    (statuses.top_entities, statuses_sql.TOP_ENTITIES_SQL),
    (statuses.trending_hashtags, statuses_sql.TRENDING_HASHTAGS_SQL),
    (statuses.hashtag_reach, statuses_sql.HASHTAG_REACH_SQL),
    (statuses.reply_threads, statuses_sql.REPLY_THREADS_SQL),
    (statuses.reader_timelines, statuses_sql.HOME_TIMELINES_SQL),
    (statuses.rising_words, heavy_hitters_sql.RISING_WORDS_SQL),
    (statuses.url_reach_from_statuses, statuses_sql.URL_REACH_FROM_STATUSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("job", [statuses.url_reach_from_statuses, statuses.hashtag_reach])
def test_reach_does_not_shuffle_whole_messages(spark, data_root, monkeypatch, job):
    plans = []
    monkeypatch.setattr(statuses, "materialize", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    job(spark, os.path.join(data_root, "odd"))
    first_arrival = re.search(r"Aggregate \[status_id.*min\((.*)\)", plans[0])[1]
    assert "screen_name" in first_arrival and "value, " not in first_arrival and "text, " not in first_arrival


def test_timelines_shuffle_a_row_per_follow(spark):
    posted = [(i, name, None if i % 5 == 0 else f"text {i}", at) for i, (name, at) in enumerate(
        (name, at) for name in ("a", "b", "c", None) for at in (3, 1, 3, None, 2))]
    follows = [("a", "x"), ("a", "x"), ("b", "x"), ("c", "y"), ("a", None), (None, "z"), ("nobody", "z"), ("a", "a")]
    kept = spark.createDataFrame(posted, "status_id long, screen_name string, text string, at long").withColumn("received_at", F.timestamp_seconds("at")).drop("at")
    found = home_timelines(kept, spark.createDataFrame(follows, "user_name string, follower_name string"), 3)
    want = set()
    for reader in {r for _, r in follows}:
        seen = [p for p in posted if p[1] is not None and (p[1], reader) in follows]
        newest = sorted(seen, key=lambda p: (p[3] or 0, p[0]), reverse=True)[:3]
        want |= {(reader, rank, *p) for rank, p in enumerate(newest, 1)}
    rows = found.select("follower_name", "rank", "status_id", "screen_name", "text", F.unix_seconds("received_at")).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Statuses are unpacked above the shuffle to their readers, and follows are dealt once, by account.
    assert re.search(r"Generate inline\(posts.*RepartitionByExpression \[follower_name.*RepartitionByExpression \[user_name", plan, re.S)
