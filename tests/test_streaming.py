"""Streaming forms: stream equals batch, restarts resume, replays and retried batches count once."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddy.operators.joins import timeout_join
from eddy.plans import heavy_hitters as hh
from eddy.plans import statuses as st
from eddy.plans import trades as tr
from eddy.plans import words as wd
from eddy.sources.tables import read_table
from eddy.streaming import jobs
from eddy.streaming.timeout_join import join_profiles, joined_profiles


def _split(src_file: str, out_dir: str, order_col: str, parts: int) -> list:
    """Write a table as ``parts`` files in ``order_col`` order, as a feed would deliver them."""
    table = pq.read_table(src_file).sort_by(order_col)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))
    return table


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_word_ingest_lands_each_message_once(spark, odd, tmp_path):
    feed = str(tmp_path / "feed")
    table = _split(os.path.join(odd, "word_events.parquet"), feed, "ingest_time", 3)
    out, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    cols = ["partition", "offset", "event_time", "ingest_time", "word", "deliveries"]
    jobs.ingest_words(spark, feed, out, ckpt, max_files_per_trigger=1).awaitTermination()
    want = _rows(wd.word_stream_ingest(spark, odd), cols)
    assert _rows(jobs.landed_messages(spark, out), cols) == want
    # A restart with no new input resumes from the checkpoint and writes nothing.
    before = sorted(os.listdir(out))
    jobs.ingest_words(spark, feed, out, ckpt).awaitTermination()
    assert sorted(os.listdir(out)) == before
    # Messages replayed in a later file raise the deliveries of their rows.
    pq.write_table(table.slice(0, 25), os.path.join(feed, "part-replay.parquet"))
    jobs.ingest_words(spark, feed, out, ckpt).awaitTermination()
    pq.write_table(pa.concat_tables([table, table.slice(0, 25)]), str(tmp_path / "word_events.parquet"))
    assert _rows(jobs.landed_messages(spark, out), cols) == _rows(wd.word_stream_ingest(spark, str(tmp_path)), cols)
    audit = ["batch_id", "delivered", "new_messages", "replays"]
    assert _rows(wd.replay_audit(jobs.landed_messages(spark, out)), audit) == _rows(wd.word_stream_replay_audit(spark, str(tmp_path)), audit)


def test_status_sketch_stream_equals_batch(spark, odd, tmp_path):
    feed = str(tmp_path / "feed")
    _split(os.path.join(odd, "status_feed.parquet"), feed, "received_at", 3)
    out, ckpt = str(tmp_path / "cells"), str(tmp_path / "ckpt")
    stop = read_table(spark, odd, "stop_words")
    jobs.status_sketch(spark, feed, stop, out, ckpt, hh.STATUS_SKETCH, max_files_per_trigger=1).awaitTermination()
    got = jobs.read_sketch(spark, out, hh.STATUS_SKETCH)
    assert _rows(got, ["row", "bucket", "count"]) == _rows(hh.cms_build(spark, odd), ["row", "bucket", "count"])
    # Top words come from the sketch alone; none that is left out may be far commoner than one returned.
    top = {r["word"]: r["estimate"] for r in jobs.stored_top_words(spark, out, hh.STATUS_SKETCH).collect()}
    true = {r["word"]: r["true_count"] for r in hh.item_counts(spark, odd).collect()}
    allowed = 0.02 * sum(true.values())
    assert len(top) == 10 and all(true[w] <= e <= true[w] + allowed for w, e in top.items())
    assert max(n for w, n in true.items() if w not in top) <= min(true[w] for w in top) + allowed


def test_dedup_stream_corrects_first_arrivals_and_copies(spark, odd, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "first"), str(tmp_path / "ckpt")
    # The newest messages come first, so later batches bring earlier arrivals; some messages come twice.
    table = pq.read_table(os.path.join(odd, "status_feed.parquet")).sort_by([("received_at", "descending")])
    os.makedirs(feed)
    third = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(max(0, i * third - 60), third + 60), os.path.join(feed, f"part-{i}.parquet"))
    jobs.dedup_statuses(spark, feed, out, ckpt, max_files_per_trigger=1).awaitTermination()
    cols = ["status_id", "partition", "offset", "received_at", "copies", "value"]
    assert _rows(jobs.first_arrivals(spark, out), cols) == _rows(st.status_first_arrivals(spark, odd), cols)


def test_trending_hashtags_stream_equals_batch(spark, odd, tmp_path):
    feed = str(tmp_path / "feed")
    _split(os.path.join(odd, "status_feed.parquet"), feed, "received_at", 3)
    out, ckpt = str(tmp_path / "tags"), str(tmp_path / "ckpt")
    jobs.trending_hashtags(spark, feed, out, ckpt, max_files_per_trigger=1).awaitTermination()
    cols = ["window_end", "rank", "hashtag", "statuses"]
    assert _rows(jobs.current_ranks(spark, out), cols) == _rows(st.trending_hashtags(spark, odd), cols)


def _late_feed(odd, feed):
    """The status feed in files, its oldest statuses in the last one, with some messages sent again."""
    os.makedirs(feed)
    table = pq.read_table(os.path.join(odd, "status_feed.parquet")).sort_by("received_at")
    third = table.num_rows // 3
    # Made up for the test: the first message is no status.
    first = table.slice(0, 1).to_pylist()[0] | {"partition": 99, "value": "{}"}
    pq.write_table(pa.Table.from_pylist([first], table.schema), os.path.join(feed, "part-.parquet"))
    for i, part in enumerate([table.slice(third, third), table.slice(2 * third), pa.concat_tables([table.slice(0, third), table.slice(2 * third, 20)])]):
        pq.write_table(part, os.path.join(feed, f"part-{i}.parquet"))


def test_late_statuses_correct_the_rising_words(spark, odd, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "rising")
    _late_feed(odd, feed)
    jobs.rising_words(spark, feed, read_table(spark, odd, "stop_words"), out, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    cols = ["hour", "rank", "word", "statuses", "statuses_before", "score"]
    assert _rows(jobs.current_rising_words(spark, out), cols) == _rows(st.rising_words(spark, odd), cols)


def test_hourly_authors_are_kept_as_sketches(spark, odd, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "authors")
    _late_feed(odd, feed)
    jobs.count_hourly_authors(spark, feed, out, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    s = st.statuses(spark, odd).where("created_at is not null")
    exact = {r["hour"]: (r["n"], r["authors"]) for r in s.groupBy(F.date_trunc("hour", "created_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("authors")).collect()}
    found = {r["hour"]: r for r in jobs.hourly_authors(spark, out).collect()}
    assert found.keys() == exact.keys()
    for hour, (n, authors) in exact.items():
        assert found[hour]["statuses"] == n and abs(found[hour]["authors_estimate"] - authors) <= 0.05 * authors + 2


def test_rolling_top_words_stream_counts_late_and_resent_words(spark, odd, tmp_path):
    feed = str(tmp_path / "feed")
    table = _split(os.path.join(odd, "word_events.parquet"), feed, "ingest_time", 3)
    # The oldest events arrive last, long after their windows, together with messages sent before.
    late = table.sort_by("event_time").slice(0, 40)
    pq.write_table(late, os.path.join(feed, "part-900.parquet"))
    out, ckpt = str(tmp_path / "words"), str(tmp_path / "ckpt")
    jobs.rolling_top_words(spark, feed, out, ckpt, max_files_per_trigger=1).awaitTermination()
    cols = ["window_start", "window_end", "rank", "word", "count"]
    assert _rows(jobs.current_ranks(spark, out), cols) == _rows(wd.rolling_top_words(spark, odd), cols)


def test_a_late_word_is_ranked(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "words")
    # Made-up messages: the last file brings a word an hour after its window.
    for offset, (time, word) in enumerate([("10:00:01", "a"), ("11:00:01", "b"), ("10:00:02", "c"), ("10:00:02", "c")]):
        row = spark.sql(f"select 0 as partition, {offset}L as offset, timestamp'2026-03-02 {time}' as event_time, '{word}' as word")
        row.coalesce(1).write.mode("append").parquet(feed)
    jobs.rolling_top_words(spark, feed, out, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    ranks = jobs.current_ranks(spark, out).where("window_end = timestamp'2026-03-02 10:00:03'")
    assert _rows(ranks, ["rank", "word", "count"]) == [(1, "c", 2), (2, "a", 1)]


def test_stored_counts_equal_batch_after_a_restart(spark, odd, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    table = _split(os.path.join(odd, "word_events.parquet"), feed, "ingest_time", 2)
    jobs.count_words(spark, feed, out, ckpt, max_files_per_trigger=1).awaitTermination()
    pq.write_table(table.slice(0, 30), os.path.join(feed, "part-900.parquet"))
    jobs.count_words(spark, feed, out, ckpt).awaitTermination()
    words = wd.counted_words(spark, odd).groupBy("word").count()
    assert _rows(jobs.stored_word_counts(spark, out), ["word", "count"]) == _rows(words, ["word", "count"])
    cols = ["bucket", "bucket_low", "words"]
    assert _rows(jobs.stored_word_histogram(spark, out), cols) == _rows(wd.word_count_histogram(spark, odd), cols)
    assert jobs.stored_message_totals(spark, out).agg(F.max("total")).first()[0] == wd.words(spark, odd).count()


def test_stored_volumes_equal_batch(spark, odd, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "volumes")
    _split(os.path.join(odd, "trade_lines.parquet"), feed, "line_no", 3)
    jobs.sum_trade_volumes(spark, feed, out, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    want = tr.symbol_volumes(tr.trade_csv_ingest(spark, odd))
    assert _rows(jobs.stored_volumes(spark, out), ["symbol", "volume"]) == _rows(want, ["symbol", "volume"])


def test_timeout_join_stream_equals_batch_over_restarts(spark, odd, tmp_path):
    feeds = {name: str(tmp_path / name) for name in ("gender_events", "age_events")}
    tables = {name: pq.read_table(os.path.join(odd, f"{name}.parquet")).sort_by("event_time") for name in feeds}
    times = sorted(t for table in tables.values() for t in table["event_time"].to_pylist())
    ends = [times[len(times) // 3], times[2 * len(times) // 3], times[-1]]
    out, ckpt, start = str(tmp_path / "joined"), str(tmp_path / "ckpt"), None
    for i, end in enumerate(ends):
        for name, feed in feeds.items():
            os.makedirs(feed, exist_ok=True)
            seen = tables[name]["event_time"].to_pylist()
            mine = [k for k, t in enumerate(seen) if (start is None or t > start) and t <= end]
            # Rows of one delivery are in no order.
            pq.write_table(tables[name].take(mine[::-1]), os.path.join(feed, f"part-{i}.parquet"))
        start = end
        join_profiles(spark, feeds["gender_events"], feeds["age_events"], out, ckpt, late_s=60).awaitTermination()
    # A last row, made up for the test, a day later lets all others expire; it waits itself.
    last = tables["gender_events"].slice(0, 1).to_pylist()[0] | {"person_id": -1, "event_time": times[-1] + dt.timedelta(days=1)}
    pq.write_table(pa.Table.from_pylist([last], tables["gender_events"].schema), os.path.join(feeds["gender_events"], "part-9.parquet"))
    join_profiles(spark, feeds["gender_events"], feeds["age_events"], out, ckpt, late_s=60).awaitTermination()
    want = timeout_join(read_table(spark, odd, "gender_events"), read_table(spark, odd, "age_events"))
    rows = lambda df: sorted(map(str, df.select(*want.columns).collect()))
    assert rows(joined_profiles(spark, out)) == rows(want)


def test_deletion_notices_act_in_any_order(spark, tmp_path):
    # Made-up messages. Status 1 is deleted before it comes, 2 between its copies, 3 after; 4 stays, with its earliest text.
    status = lambda i, text: f'{{"id":{i},"text":"{text}","user":{{"screen_name":"u{i}"}}}}'
    notice = lambda i: f'{{"delete":{{"status":{{"id":{i}}}}}}}'
    batches = [[notice(1), status(2, "a"), status(3, "b"), status(4, "new")], [status(1, "c"), notice(2), notice(9), '{"delete":{"status":{"id":"4"}}}'],
               [notice(3), status(2, "a"), status(1, "c"), status(4, "old")]]
    feed, out, ckpt, offset = tmp_path / "feed", str(tmp_path / "kept"), str(tmp_path / "ckpt"), 0
    for i, values in enumerate(batches):
        rows = [(0, offset + k, dt.datetime(2026, 3, 2, 12 - i), v) for k, v in enumerate(values)]
        offset += len(values)
        spark.createDataFrame(rows, "partition int, offset long, received_at timestamp, value string").coalesce(1).write.mode("append").parquet(str(feed))
        jobs.keep_undeleted_statuses(spark, str(feed), out, ckpt).awaitTermination()
        os.makedirs(tmp_path / str(i))
        spark.read.parquet(str(feed)).write.parquet(str(tmp_path / str(i) / "status_feed.parquet"))
        assert _rows(jobs.undeleted_statuses(spark, out), ["*"]) == _rows(st.statuses_after_deletions(spark, str(tmp_path / str(i))), ["*"])
    assert _rows(jobs.undeleted_statuses(spark, out), ["status_id", "screen_name", "text"]) == [(4, "u4", "old")]
