"""DuckDB statements of what the sentence-stream jobs return, used as test oracles."""

_S = """s AS (SELECT * FROM sentence_events QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1)"""
# Split on single spaces, dropping trailing empty pieces; '' gives one empty token.
_DROP_TRAILING = """CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim({c}, ' '), ' ') END"""

TOKENIZE_SQL = f"""
WITH {_S}, l AS (SELECT "partition", "offset", string_split(sentence, ' ') AS toks FROM s WHERE sentence IS NOT NULL)
SELECT "partition", "offset", unnest(range(len(toks)))::INTEGER AS position, unnest(toks) AS token FROM l
"""

WORD_COUNT_RUNNING_SQL = f"""
WITH {_S},
l AS (SELECT "partition", "offset", event_time, string_split(sentence, ' ') AS toks FROM s WHERE sentence IS NOT NULL),
t AS (SELECT "partition", "offset", event_time, unnest(range(len(toks))) AS position, unnest(toks) AS word FROM l)
SELECT "partition", "offset", position::INTEGER AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY event_time, "partition", "offset", position)::BIGINT AS count
FROM t
"""

WORD_COUNT_TOTALS_SQL = f"""
WITH {_S}, t AS (SELECT unnest({_DROP_TRAILING.format(c='sentence')}) AS word FROM s WHERE sentence IS NOT NULL)
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY ALL
"""

BATCHED_WORD_COUNT_STATE_SQL = f"""
WITH {_S},
b AS (SELECT *, ((row_number() OVER (PARTITION BY "partition" ORDER BY "offset") + 2) // 3)::BIGINT AS batch_id FROM s),
t AS (SELECT batch_id, unnest({_DROP_TRAILING.format(c='sentence')}) AS word FROM b WHERE sentence IS NOT NULL)
SELECT word, count(*)::BIGINT AS count, max(batch_id) AS batch_id FROM t GROUP BY ALL
"""

WORDS_REQUEST_LOOKUP_SQL = f"""
WITH {_S},
c AS (SELECT word, count(*) AS n FROM (SELECT unnest({_DROP_TRAILING.format(c='sentence')}) AS word FROM s
      WHERE sentence IS NOT NULL) GROUP BY ALL),
r AS (SELECT request_id, any_value(args) AS args FROM rpc_requests WHERE function = 'words' GROUP BY ALL),
p AS (SELECT request_id, unnest({_DROP_TRAILING.format(c='args')}) AS word FROM r WHERE args IS NOT NULL)
SELECT r.request_id, coalesce(sum(c.n), 0)::BIGINT AS total
FROM r LEFT JOIN p ON p.request_id = r.request_id LEFT JOIN c ON c.word = p.word GROUP BY ALL
"""

ROLLING_TOP_SENTENCE_WORDS_SQL = f"""
WITH {_S},
e AS (SELECT unnest(regexp_extract_all(sentence, '\\S+')) AS word, epoch_us(event_time) AS us
      FROM s WHERE sentence IS NOT NULL),
x AS (SELECT word, us - (us % 3000000) + 3000000 * (k + 1) AS end_us FROM e, range(0, 3) t(k)),
c AS (SELECT end_us, word, count(*) AS cnt FROM x GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, word) AS rnk FROM c)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(end_us - 9000000)) AS window_start,
       (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(end_us)) AS window_end,
       rnk::INTEGER AS rank, word, cnt::BIGINT AS count
FROM r WHERE rnk <= 5
"""
