"""DuckDB statements of the status search jobs, used as test oracles.

They state the default queries of ``eddy.plans.status_search`` directly:
documents are distinct status texts keyed by SHA-256, terms are runs of
Unicode letters or digits, lower-cased.
"""

from eddy.plans.statuses_sql import _STATUS

_TERMS = "list_transform(regexp_extract_all({x}, '[\\p{{L}}\\p{{N}}]+'), lambda t: lower(t))"

_INDEX = f"""{_STATUS},
docs AS (SELECT sha256(text) AS doc_id, 'statuses' AS "index", 'status' AS "type", any_value(text) AS text,
                count(*)::BIGINT AS count FROM d GROUP BY sha256(text)),
tt AS (SELECT doc_id, {_TERMS.format(x='text')} AS ts FROM docs),
pos AS (SELECT doc_id, unnest(range(len(ts))) AS position, unnest(ts) AS term FROM tt),
dfs AS (SELECT term, count(DISTINCT doc_id) AS df FROM pos GROUP BY term),
lens AS (SELECT doc_id, len(ts) AS dl FROM tt),
tfs AS (SELECT doc_id, term, count(*) AS tf FROM pos GROUP BY ALL),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM lens)
"""

_BM25 = "ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))"

STATUS_SEARCH_INDEX_SQL = f'WITH {_INDEX} SELECT doc_id, "index", "type", text, count FROM docs'

SEARCH_MATCH_SQL = f"""
WITH {_INDEX},
q AS (SELECT unnest({_TERMS.format(x="'shagan lo'")}) AS term)
SELECT doc_id, sum({_BM25})::DOUBLE AS score
FROM q JOIN tfs USING (term) JOIN dfs USING (term) JOIN lens USING (doc_id), stats GROUP BY doc_id
"""

SEARCH_COMMON_TERMS_SQL = f"""
WITH {_INDEX},
qt AS (SELECT DISTINCT unnest({_TERMS.format(x="'lo shagan'")}) AS term),
qs AS (SELECT term, coalesce(df, 0) / (SELECT n FROM stats) <= 0.001 AS rare FROM qt LEFT JOIN dfs USING (term)),
hr AS (SELECT bool_or(rare) AS has_rare, count(*) AS n_terms FROM qs),
h AS (SELECT doc_id, count(*) FILTER (WHERE rare) AS rare_hits, count(*) AS hits
      FROM qs JOIN tfs USING (term) GROUP BY doc_id)
SELECT doc_id FROM h, hr WHERE (has_rare AND rare_hits >= 1) OR (NOT has_rare AND hits = n_terms)
"""

SEARCH_PHRASE_PREFIX_SQL = f"""
WITH {_INDEX}
SELECT a.doc_id, min(a.position)::INTEGER AS first_position
FROM pos a JOIN pos b ON a.doc_id = b.doc_id AND b.position = a.position + 1
WHERE a.term = 'nixbel' AND starts_with(b.term, 'ol') GROUP BY a.doc_id
"""

SEARCH_BOOLEAN_SQL = f"""
WITH {_INDEX}
SELECT doc_id, count(DISTINCT term) FILTER (WHERE term IN ('shagan', 'zel'))::BIGINT AS should_hits
FROM pos GROUP BY doc_id HAVING bool_or(term = 'lo') AND NOT bool_or(term = 'quimi')
"""

_REQUESTS = """
rq AS (SELECT request_id, args FROM rpc_requests WHERE function = 'search_event'
       QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
rp AS (SELECT request_id, string_split(args, ' ') AS p FROM rq WHERE args IS NOT NULL),
sr AS (SELECT request_id AS qid, split_part(p[1], ':', 1) AS kind, p[1][strpos(p[1], ':') + 1:] AS query FROM rp
       WHERE len(p) = 3 AND strpos(p[1], ':') > 0 AND p[2] = 'statuses' AND p[3] = 'status')
"""

SEARCH_TOP_HITS_SQL = f"""
WITH {_INDEX}, {_REQUESTS},
q AS (SELECT qid, unnest({_TERMS.format(x='query')}) AS term FROM sr WHERE kind = 'match'),
sc AS (SELECT qid, doc_id, sum({_BM25})::DOUBLE AS score
       FROM q JOIN tfs USING (term) JOIN dfs USING (term) JOIN lens USING (doc_id), stats GROUP BY qid, doc_id),
rk AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY score DESC, doc_id) AS rank FROM sc)
SELECT qid AS request_id, rank::INTEGER AS rank, doc_id, score FROM rk WHERE rank <= 10
"""
