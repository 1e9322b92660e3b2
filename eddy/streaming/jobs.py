"""Structured Streaming forms of the jobs that run continuously.

Each function starts a query over a folder of Parquet files (new files are
new input) and keeps its progress in ``checkpoint``, so a stop and restart
resumes after the last committed batch. Tables are written per batch
(``batch_table``) or hold one row per key at all times (``keyed_table``); in
both, a batch that is tried again counts once. The per-batch logic is the same
DataFrame code the batch jobs use.

* ``ingest_words``: every message of the word stream once, with deliveries.
* ``dedup_statuses``: first arrival and number of copies of each status id.
* ``keep_undeleted_statuses``: the statuses that no deletion notice names.
* ``count_sentence_words``: all-time word counts of the sentence stream.
* ``trending_hashtags``: top hashtags of each sliding window of creation time.
* ``rising_words``: words used far more in an hour than in the day before.
* ``count_hourly_authors``: statuses and distinct authors of each hour.
* ``rolling_top_words``: top words of each sliding window of event time.
* ``count_words``: all-time word counts, with the running total and histogram they give.
* ``sum_trade_volumes``: all-time shares traded per symbol.
* ``status_sketch``: Count-Min cells of status words, one delta per batch.

No row is dropped for being late, and none counts twice for being sent again:
each batch stores the keys it brought, and the next ones leave out those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import normalize, split_drop_trailing, split_whitespace
from eddy.operators import sketches
from eddy.operators.deletions import arrivals_and_notices, merge_notices, remaining_statuses
from eddy.operators.incremental import batch_totals_of, count_histogram
from eddy.operators.messages import MESSAGE_KEY, distinct_messages, message_deliveries
from eddy.operators.ranking import top_n_per_group
from eddy.operators.rising import HOUR_SECONDS, HOURS_BEFORE, hourly_word_statuses, rising_scores
from eddy.operators.windows import MICROS, check_window, rolling_counts, slot_counts
from eddy.sources.status import distinct_statuses, status_records
from eddy.sources.stop_words import clean_stop_words
from eddy.sources.trades import parse_trades
from eddy.streaming.batch_table import BATCH_COL, read_batches, sum_by_key, write_batch
from eddy.streaming.keyed_table import KeyedTable, key_parts, offset_parts


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``path``, with the schema of the files already there."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_query(df: DataFrame, checkpoint: str, each_batch,
           available_now: bool = True, every: str = "1 minute") -> StreamingQuery:
    writer = (df.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(each_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


LANDED_WORDS = "partition int, offset long, event_time timestamp, ingest_time timestamp, word string, deliveries long"


def word_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, table, offset_parts())


def ingest_words(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Land each word message in one row with the number of rows that carried it; a later replay raises that number."""
    landed = word_table(spark, table)

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*[c for c in rows.columns if c != "deliveries"]).agg(F.sum("deliveries").alias("deliveries"))

    def each(batch: DataFrame, batch_id: int) -> None:
        landed.update(message_deliveries(batch), batch_id, merge)

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each,
                  available_now=available_now)


def landed_messages(spark: SparkSession, table: str) -> DataFrame:
    """One row per landed message: key, event_time, ingest_time, word, deliveries."""
    return word_table(spark, table).read(LANDED_WORDS)


def new_messages(messages: DataFrame, batch_id: int, log: KeyedTable) -> DataFrame:
    """The distinct ``messages`` of a batch that no earlier batch brought; ``log`` remembers their places.

    A log is split by offset, so a batch reads and writes only the parts it adds to or repeats.
    """
    keys = messages.select(*MESSAGE_KEY)
    stored = log.near(keys, keys.schema, batch_id)
    log.update(keys, batch_id, lambda rows: rows.distinct())
    return messages.join(stored, MESSAGE_KEY, "left_anti")


def unseen(rows: DataFrame, key: list[str], batch_id: int, seen: str) -> DataFrame:
    """The ``rows`` of a batch (one per ``key``) whose key no earlier batch brought; ``seen`` is the table of keys.

    Only the keys are stored and compared, and a retried batch compares with
    the batches before it alone, so it finds the same rows again.
    """
    write_batch(rows.select(*key), batch_id, seen)
    # With its schema given, the table can be read before any batch brought a key.
    stored = rows.sparkSession.read.schema(rows.select(*key).schema.add(BATCH_COL, "long")).parquet(seen)
    return rows.join(stored.where(F.col(BATCH_COL) < batch_id).select(*key), key, "left_anti")


FIRST_ARRIVALS = "status_id long, received_at timestamp, partition int, offset long, value string, copies long"


def dedup_statuses(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the first arrival of every status id and the number of messages that carried it.

    A later message corrects the row it belongs to, however late it comes: it
    adds a copy and, if it was received earlier, becomes the first arrival.
    """
    log = KeyedTable(spark, f"{table}/messages", offset_parts())
    first = KeyedTable(spark, f"{table}/statuses", key_parts(["status_id"]))

    def merge(rows: DataFrame) -> DataFrame:
        arrival = F.struct("received_at", "partition", "offset", "value")
        return (rows.groupBy("status_id").agg(F.min(arrival).alias("first"), F.sum("copies").alias("copies"))
                .select("status_id", "first.*", "copies"))

    def each(batch: DataFrame, batch_id: int) -> None:
        carried = status_records(distinct_messages(batch)).select("status_id", "received_at", "partition", "offset", "value")
        fresh = new_messages(carried.persist(), batch_id, log)
        first.update(merge(fresh.withColumn("copies", F.lit(1).cast("long"))), batch_id, merge)
        carried.unpersist()

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def first_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """One row per status id: its earliest arrival in any batch and its copies."""
    return KeyedTable(spark, f"{table}/statuses", key_parts(["status_id"])).read(FIRST_ARRIVALS)


UNDELETED = ("status_id long, first struct<received_at:timestamp,partition:int,offset:long,screen_name:string,text:string>, "
             "deleted boolean")


def keep_undeleted_statuses(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the statuses that no deletion notice names.

    A notice removes a status already written, and its mark keeps out copies
    that come later, however late.
    """
    known = KeyedTable(spark, table, key_parts(["status_id"]))

    def each(batch: DataFrame, batch_id: int) -> None:
        known.update(merge_notices(arrivals_and_notices(batch)), batch_id, merge_notices)

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def undeleted_statuses(spark: SparkSession, table: str) -> DataFrame:
    """status_id, screen_name, text and received_at of the statuses kept as of the newest batch."""
    return remaining_statuses(KeyedTable(spark, table, key_parts(["status_id"])).read(UNDELETED))


SENTENCE_WORDS = "word string, count long, batch_id long"


def count_sentence_words(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep, per word of the sentence stream, its count so far and the last batch that changed it."""
    log = KeyedTable(spark, f"{table}/messages", offset_parts())
    counts = KeyedTable(spark, f"{table}/counts", key_parts(["word"]))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.sum("count").alias("count"), F.max("batch_id").alias("batch_id"))

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = new_messages(distinct_messages(batch), batch_id, log)
        words = fresh.select(F.explode(split_drop_trailing(F.col("sentence"))).alias("word"))
        counts.update(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, merge)

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def sentence_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """word, count and batch_id as of the newest batch."""
    return KeyedTable(spark, f"{table}/counts", key_parts(["word"])).read(SENTENCE_WORDS)


def _rank_touched_windows(spark: SparkSession, table: str, batch_id: int, key: str, count: str,
                          length_s: int, slide_s: int, n: int) -> None:
    """Rank every window that has a slot of this batch again, from the slot counts of all batches."""
    slots = read_batches(spark, f"{table}/slots", before=batch_id + 1)
    touched = slots.where(F.col(BATCH_COL) == batch_id).select("slot_start").distinct()
    windows = rolling_counts(touched, "slot_start", [], length_s, slide_s).select("window_end")
    others = check_window(length_s, slide_s) - 1
    near = touched.select(F.explode(F.transform(F.sequence(F.lit(-others), F.lit(others)), lambda i: F.timestamp_micros(
        F.unix_micros("slot_start") + i * F.lit(slide_s * MICROS).cast("long")))).alias("slot_start")).distinct()
    counts = (rolling_counts(slots.join(near, "slot_start", "left_semi"), "slot_start", [key], length_s, slide_s,
                             weights={"rows": F.col("count")})
              .join(windows, "window_end", "left_semi")
              .select("window_start", "window_end", key, F.col("rows").cast("long").alias(count)))
    write_batch(top_n_per_group(counts, ["window_end"], key, count, n), batch_id, f"{table}/ranks")


def current_ranks(spark: SparkSession, table: str) -> DataFrame:
    """The newest ranking of every window that ``trending_hashtags`` or ``rolling_top_words`` wrote."""
    ranks = read_batches(spark, f"{table}/ranks")
    newest = ranks.groupBy("window_end").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return ranks.join(newest, ["window_end", BATCH_COL], "left_semi").drop(BATCH_COL)


def trending_hashtags(spark: SparkSession, source: str, table: str, checkpoint: str, length_s: int = 3600,
                      slide_s: int = 600, n: int = 10, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Rank hashtags by statuses in each sliding window of creation time; a late status ranks its windows again."""
    def each(batch: DataFrame, batch_id: int) -> None:
        s = unseen(distinct_statuses(batch), ["status_id"], batch_id, f"{table}/seen").where("created_at is not null")
        tags = s.select("created_at", F.explode(F.array_distinct(F.filter(
            F.transform(F.coalesce(F.col("entities.hashtags"), F.array()), lambda h: F.lower(h["text"])),
            lambda t: t.isNotNull()))).alias("hashtag"))
        write_batch(slot_counts(tags, "created_at", ["hashtag"], slide_s), batch_id, f"{table}/slots")
        _rank_touched_windows(spark, table, batch_id, "hashtag", "statuses", length_s, slide_s, n)

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def hour_parts() -> Column:
    """The part of a row by its ``hour``, so that a batch rewrites only the hours it adds to."""
    return F.floor(F.unix_seconds("hour") / HOUR_SECONDS).cast("string")


HOURLY_WORDS = "hour timestamp, word string, statuses long"
RISING_WORDS = "hour timestamp, rank int, word string, statuses long, statuses_before long, score double, batch_id long"


def rising_words(spark: SparkSession, source: str, stop_words: DataFrame, table: str, checkpoint: str, n: int = 10,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep, per hour, the ``n`` words used far more than in the day before; a late status corrects its hour and the day after.

    ``stop_words`` is the raw stop-word lines table. A batch reads the counts
    of the hours around those it adds to, not the whole history.
    """
    stop = clean_stop_words(stop_words)
    counts = KeyedTable(spark, f"{table}/counts", hour_parts())
    ranks = KeyedTable(spark, f"{table}/ranks", hour_parts())

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour", "word").agg(F.sum("statuses").alias("statuses"))

    def newest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, ["hour", "batch_id"], "left_semi")

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(distinct_statuses(batch), ["status_id"], batch_id, f"{table}/seen")
        found = hourly_word_statuses(fresh, stop).persist()
        touched = {int(r[0]) for r in found.select(hour_parts()).distinct().collect()}
        counts.update(found, batch_id, add)
        found.unpersist()
        changed = {hour + i for hour in touched for i in range(HOURS_BEFORE + 1)}
        needed = {hour - i for hour in changed for i in range(HOURS_BEFORE + 1)}
        near = counts.read(HOURLY_WORDS, before=batch_id + 1, parts=[str(hour) for hour in needed])
        scored = rising_scores(near).where(hour_parts().isin([str(hour) for hour in changed]))
        top = top_n_per_group(scored, ["hour"], "word", "score", n).withColumn("batch_id", F.lit(batch_id).cast("long"))
        ranks.update(top.select("hour", "rank", "word", "statuses", "statuses_before", "score", "batch_id"), batch_id, newest)

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def current_rising_words(spark: SparkSession, table: str) -> DataFrame:
    """hour, rank, word, statuses, statuses_before and score as of the newest batch."""
    return KeyedTable(spark, f"{table}/ranks", hour_parts()).read(RISING_WORDS).drop("batch_id")


HOURLY_AUTHORS = "hour timestamp, statuses long, authors binary"
# 2^14 buckets a sketch: a relative standard error of about 0.8%.
AUTHOR_SKETCH_BITS = 14


def count_hourly_authors(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep, per hour of creation, the number of statuses and a distinct-count sketch of their authors.

    Sketches merge, so a batch updates its hours without reading a status again.
    """
    hours = KeyedTable(spark, f"{table}/hours", hour_parts())

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour").agg(F.sum("statuses").alias("statuses"), F.hll_union_agg("authors").alias("authors"))

    def each(batch: DataFrame, batch_id: int) -> None:
        s = unseen(distinct_statuses(batch), ["status_id"], batch_id, f"{table}/seen").where("created_at is not null")
        hours.update(s.groupBy(F.date_trunc("hour", "created_at").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("statuses"), F.hll_sketch_agg("user_id", AUTHOR_SKETCH_BITS).alias("authors")), batch_id, merge)

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def hourly_authors(spark: SparkSession, table: str) -> DataFrame:
    """hour, statuses and the estimated number of distinct authors as of the newest batch."""
    stored = KeyedTable(spark, f"{table}/hours", hour_parts()).read(HOURLY_AUTHORS)
    return stored.select("hour", "statuses", F.hll_sketch_estimate("authors").alias("authors_estimate"))


def rolling_top_words(spark: SparkSession, source: str, table: str, checkpoint: str, length_s: int = 9,
                      slide_s: int = 3, n: int = 5, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Rank words in each sliding window of event time; a late word ranks its windows again."""
    log = KeyedTable(spark, f"{table}/messages", offset_parts())

    def each(batch: DataFrame, batch_id: int) -> None:
        w = new_messages(distinct_messages(batch), batch_id, log).where("word is not null")
        write_batch(slot_counts(w, "event_time", ["word"], slide_s), batch_id, f"{table}/slots")
        _rank_touched_windows(spark, table, batch_id, "word", "count", length_s, slide_s, n)

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def count_words(spark: SparkSession, source: str, table: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Add the words of each batch of messages to all-time counts; messages without a word count under null."""
    log = KeyedTable(spark, f"{table}/messages", offset_parts())

    def each(batch: DataFrame, batch_id: int) -> None:
        w = new_messages(distinct_messages(batch), batch_id, log)
        write_batch(w.groupBy("word").agg(F.count(F.lit(1)).alias("count")), batch_id, f"{table}/counts")

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def stored_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """All-time count per word as of the last batch."""
    return sum_by_key(read_batches(spark, f"{table}/counts").where("word is not null"), ["word"], ["count"])


def stored_message_totals(spark: SparkSession, table: str) -> DataFrame:
    """Messages of every batch and the running total after it: batch_id, batch_count, total."""
    per_batch = read_batches(spark, f"{table}/counts").groupBy(BATCH_COL).agg(F.sum("count").alias("batch_count"))
    return batch_totals_of(per_batch)


def stored_word_histogram(spark: SparkSession, table: str, bucket_size: int = 10) -> DataFrame:
    """How many words have an all-time count in each bucket, as of the last batch."""
    return count_histogram(stored_word_counts(spark, table), "count", bucket_size)


def sum_trade_volumes(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Add the shares of each batch of trade lines to all-time volumes; a line sent again counts once."""
    def each(batch: DataFrame, batch_id: int) -> None:
        trades = unseen(parse_trades(batch), ["file_name", "line_no"], batch_id, f"{table}/seen")
        volumes = trades.groupBy(F.lower("symbol").alias("symbol")).agg(F.sum("shares").alias("volume"))
        write_batch(volumes, batch_id, f"{table}/volumes")

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def stored_volumes(spark: SparkSession, table: str) -> DataFrame:
    """All-time shares traded per lower-cased symbol as of the last batch."""
    return sum_by_key(read_batches(spark, f"{table}/volumes"), ["symbol"], ["volume"])


# Words each batch of the sketch stream remembers: fewer have over a hundredth of its occurrences.
CANDIDATES = 100


def status_sketch(spark: SparkSession, source: str, stop_words: DataFrame, table: str, checkpoint: str,
                  spec: sketches.CountMinSpec, min_length: int = 3, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Add each batch's status words to a Count-Min sketch kept as per-batch cell deltas, with its commonest words.

    ``stop_words`` is the raw stop-word lines table. A replayed batch
    rewrites its own delta, so the sketch (``read_sketch``) never counts it twice.
    """
    stop = clean_stop_words(stop_words)

    def each(batch: DataFrame, batch_id: int) -> None:
        s = unseen(distinct_statuses(batch), ["status_id"], batch_id, f"{table}/seen")
        items = (s.select(F.explode(split_whitespace(F.col("text"))).alias("token"))
                 .select(normalize("token").alias("word")).where(F.length("word") >= min_length)
                 .join(stop, "word", "left_anti"))
        counts = items.groupBy("word").agg(F.count(F.lit(1)).alias("n")).persist()
        write_batch(sketches.build(counts, "word", spec, weight_col="n").where(F.col("count") > 0), batch_id, f"{table}/cells")
        write_batch(counts.orderBy(F.desc("n"), "word").limit(CANDIDATES).select("word"), batch_id, f"{table}/candidates")
        counts.unpersist()

    return start_query(file_stream(spark, source, max_files_per_trigger), checkpoint, each, available_now=available_now)


def stored_top_words(spark: SparkSession, table: str, spec: sketches.CountMinSpec, k: int = 10) -> DataFrame:
    """The ``k`` words with the highest estimates as of the last batch, without reading a status: rank, word, estimate.

    A word with a hundredth of all occurrences has as large a share of some
    batch and is remembered there, so only rarer words can be missed.
    """
    words = read_batches(spark, f"{table}/candidates").select("word")
    return sketches.top_k(words, "word", read_sketch(spark, table, spec), spec, k)


def read_sketch(spark: SparkSession, table: str, spec: sketches.CountMinSpec) -> DataFrame:
    """The sketch as of the last committed batch: every cell, zeros included."""
    deltas = sum_by_key(read_batches(spark, f"{table}/cells"), ["row", "bucket"], ["count"])
    grid = spark.range(0, spec.cells, 1, 1).select((F.col("id") / spec.width).cast("int").alias("row"),
                                                   (F.col("id") % spec.width).cast("int").alias("bucket"))
    return (grid.join(deltas, ["row", "bucket"], "left")
            .select("row", "bucket", F.coalesce("count", F.lit(0)).cast("long").alias("count")))
