"""DuckDB statements of what the word-stream jobs return, used as test oracles.

Each constant reads the tables as views named after them. ``_M`` removes
replays (one row per partition and offset); ``_TS`` turns epoch microseconds
back into a UTC timestamp.
"""

_M = """m AS (SELECT * FROM word_events QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1)"""
_TS = "(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({}))"


def _ts(expr: str) -> str:
    return _TS.format(expr)


ROLLING_TOP_WORDS_SQL = f"""
WITH {_M},
e AS (SELECT word, epoch_us(event_time) AS us FROM m WHERE word IS NOT NULL),
x AS (SELECT word, us - (us % 3000000) + 3000000 * (k + 1) AS end_us FROM e, range(0, 3) t(k)),
c AS (SELECT end_us, word, count(*) AS cnt FROM x GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, word) AS rnk FROM c)
SELECT {_ts('end_us - 9000000')} AS window_start, {_ts('end_us')} AS window_end,
       rnk::INTEGER AS rank, word, cnt::BIGINT AS count
FROM r WHERE rnk <= 5
"""

SLOT_COUNT_SQL = f"""
WITH {_M}
SELECT {_ts('epoch_us(event_time) - epoch_us(event_time) % 60000000')} AS slot_start, word, count(*)::BIGINT AS count
FROM m WHERE word IS NOT NULL GROUP BY ALL
"""

_ROLLING = f"""
WITH {_M},
e AS (SELECT word, epoch_us(event_time) AS us FROM m WHERE word IS NOT NULL),
x AS (SELECT word, us - (us % 60000000) + 60000000 * (k + 1) AS end_us FROM e, range(0, 5) t(k)),
c AS (SELECT end_us, word, count(*)::BIGINT AS cnt FROM x GROUP BY ALL)
"""

ROLLING_COUNT_SQL = _ROLLING + f"""
SELECT {_ts('end_us - 300000000')} AS window_start, {_ts('end_us')} AS window_end, word, cnt AS count FROM c
"""

ROLLING_COUNT_EXPIRY_SQL = _ROLLING + f"""
SELECT {_ts('end_us')} AS window_end, word, cnt AS count FROM c
UNION ALL
SELECT {_ts('c.end_us + 60000000')}, c.word, 0::BIGINT FROM c
WHERE NOT EXISTS (SELECT 1 FROM c AS n WHERE n.word = c.word AND n.end_us = c.end_us + 60000000)
"""

WINDOW_SPAN_SQL = _ROLLING + f""",
s AS (SELECT min(us - us % 60000000) AS start_us FROM e)
SELECT {_ts('end_us')} AS window_end, word, cnt AS count,
       ((end_us - greatest(end_us - 300000000, start_us)) // 1000000)::BIGINT AS actual_seconds,
       (end_us - greatest(end_us - 300000000, start_us)) // 1000000 < 300 AS partial
FROM c, s
"""

TOP_N_SQL = f"""
WITH {_M},
c AS (SELECT word, count(*)::BIGINT AS count FROM m WHERE word IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 10
"""

EXCLAMATION_CHAIN_SQL = f"""
WITH {_M} SELECT "partition", "offset", word || '!!!' || '!!!' AS out_word FROM m
"""

NORMALIZE_TEXT_SQL = f"""
WITH {_M} SELECT "partition", "offset", word, lower(regexp_replace(word, '[^a-zA-Z0-9]', '', 'g')) AS normalized FROM m
"""

_BATCHES = f"""
WITH {_M},
b AS (SELECT *, ((row_number() OVER (PARTITION BY "partition" ORDER BY "offset") + 2) // 3)::BIGINT AS batch_id FROM m)
"""

ASSIGN_BATCHES_SQL = _BATCHES + """SELECT "partition", "offset", batch_id FROM b"""

TRANSACTIONAL_GLOBAL_COUNT_SQL = _BATCHES + """,
c AS (SELECT batch_id, count(*)::BIGINT AS batch_count FROM b GROUP BY ALL)
SELECT batch_id, batch_count, (sum(batch_count) OVER (ORDER BY batch_id))::BIGINT AS total FROM c
"""

_KEYED = _BATCHES + """,
c AS (SELECT batch_id, word, count(*) AS n FROM b WHERE word IS NOT NULL GROUP BY ALL),
k AS (SELECT batch_id, word, (sum(n) OVER (PARTITION BY word ORDER BY batch_id))::BIGINT AS count,
             ((sum(n) OVER (PARTITION BY word ORDER BY batch_id)) - n)::BIGINT AS prev FROM c)
"""

KEYED_COUNT_WITH_PREV_SQL = _KEYED + """
SELECT batch_id, word, count, CASE WHEN prev > 0 THEN prev END AS prev_count FROM k
"""

_DELTAS = _KEYED + """,
d AS (
  SELECT batch_id, word, count // 10 AS bucket, 1 AS delta FROM k WHERE prev = 0
  UNION ALL SELECT batch_id, word, count // 10, 1 FROM k WHERE prev > 0 AND count // 10 <> prev // 10
  UNION ALL SELECT batch_id, word, prev // 10, -1 FROM k WHERE prev > 0 AND count // 10 <> prev // 10)
"""

BUCKET_DELTAS_SQL = _DELTAS + """SELECT batch_id, word, bucket::BIGINT AS bucket, delta::INTEGER AS delta FROM d"""

TRANSACTIONAL_WORD_HISTOGRAM_SQL = _DELTAS + """,
p AS (SELECT batch_id, bucket, sum(delta) AS dd FROM d GROUP BY ALL)
SELECT batch_id, bucket::BIGINT AS bucket, (sum(dd) OVER (PARTITION BY bucket ORDER BY batch_id))::BIGINT AS words FROM p
"""

COUNT_HISTOGRAM_SQL = f"""
WITH {_M},
c AS (SELECT word, count(*) AS n FROM m WHERE word IS NOT NULL GROUP BY ALL)
SELECT (n // 10)::BIGINT AS bucket, (n // 10 * 10)::BIGINT AS bucket_low, count(*)::BIGINT AS words FROM c GROUP BY ALL
"""

STREAM_TAP_PARTITION_STATS_SQL = """
SELECT "partition", count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (count(DISTINCT "offset") FILTER (WHERE word IS NULL))::BIGINT AS null_words,
       max(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0))::BIGINT AS max_delay_seconds
FROM word_events GROUP BY ALL
"""

LATE_WORD_EVENTS_SQL = f"""
WITH {_M},
w AS (SELECT *, max(epoch_us(event_time)) OVER (ORDER BY epoch_us(ingest_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS wm FROM m)
SELECT "partition", "offset", event_time, ingest_time, word,
       floor((wm - epoch_us(event_time)) / 1000000.0)::BIGINT AS behind_seconds
FROM w WHERE epoch_us(event_time) < wm
"""

UNION_STREAMS_SQL = """
SELECT 'sentence_events' AS source, "partition", "offset", event_time, sentence AS text FROM sentence_events
UNION ALL
SELECT 'word_events', "partition", "offset", event_time, word FROM word_events
"""

WORD_STREAM_INGEST_SQL = """
SELECT "partition", "offset", any_value(event_time) AS event_time, any_value(ingest_time) AS ingest_time,
       any_value(word) AS word, count(*)::BIGINT AS deliveries
FROM word_events GROUP BY "partition", "offset"
"""

WORD_STREAM_REPLAY_AUDIT_SQL = _BATCHES + """,
n AS (SELECT "partition", "offset", count(*) AS deliveries FROM word_events GROUP BY ALL)
SELECT batch_id, sum(deliveries)::BIGINT AS delivered, count(*)::BIGINT AS new_messages,
       (sum(deliveries) - count(*))::BIGINT AS replays
FROM b JOIN n USING ("partition", "offset") GROUP BY ALL
"""
