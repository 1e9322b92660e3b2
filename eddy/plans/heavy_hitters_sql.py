"""DuckDB statements of the exact stop-word jobs, used as test oracles.

The sketch and Bloom filter jobs are approximate; their tests check the
guarantees (estimates never low, error within the bound, no false negatives)
against exact counts instead.
"""

from eddy.plans.statuses_sql import _STATUS

_STOP = """
sw AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(regexp_replace(line, '^' || chr(65279), ''),
                                                          '[\\r\\n]+$', ''), '[^a-zA-Z0-9]', '', 'g')) AS word
       FROM stop_words),
swl AS (SELECT word FROM sw WHERE word <> '')
"""

STOP_WORD_LIST_LOAD_SQL = f"WITH {_STOP} SELECT word FROM swl"

_TOKENS = f"""{_STATUS}, {_STOP},
tk AS (SELECT status_id, regexp_extract_all(text, '\\S+') AS toks FROM d),
t AS (SELECT status_id, unnest(range(len(toks)))::INTEGER AS position, unnest(toks) AS token FROM tk),
n AS (SELECT status_id, position, lower(regexp_replace(token, '[^a-zA-Z0-9]', '', 'g')) AS word FROM t)
"""

STOP_WORD_FILTER_SQL = f"""
WITH {_TOKENS}
SELECT status_id, position, word FROM n WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM swl)
"""

# Exact counts of the sketch items, the ground truth of the sketch tests.
SKETCH_ITEM_COUNTS_SQL = f"""
WITH {_TOKENS}
SELECT word, count(*)::BIGINT AS true_count FROM n
WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM swl) GROUP BY ALL
"""

# Distinct normalised status words, the input of the Bloom filter test.
STATUS_WORDS_SQL = f"WITH {_TOKENS} SELECT DISTINCT word FROM n WHERE word <> ''"

RISING_WORDS_SQL = f"""
WITH {_TOKENS},
u AS (SELECT DISTINCT status_id, date_trunc('hour', created_at) AS hour, word FROM n JOIN d USING (status_id)
      WHERE created_at IS NOT NULL AND length(word) >= 3 AND word NOT IN (SELECT word FROM swl)),
c AS (SELECT hour, word, count(*)::BIGINT AS statuses FROM u GROUP BY ALL),
b AS (SELECT c.hour, c.word, c.statuses, coalesce(sum(p.statuses), 0)::BIGINT AS statuses_before FROM c
      LEFT JOIN c p ON p.word = c.word AND p.hour < c.hour AND p.hour >= c.hour - INTERVAL 24 HOURS GROUP BY ALL),
s AS (SELECT *, (24 * statuses) / (24 + statuses_before) AS score FROM b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY score DESC, word)::INTEGER AS rank FROM s)
SELECT hour, rank, word, statuses, statuses_before, score FROM ranked WHERE rank <= 10
"""
