"""DuckDB statements of what the status-feed jobs return, used as test oracles.

``_STATUS`` parses every distinct message; ``d`` keeps each valid status
(integer id, string text) once at its earliest arrival.
"""

_SHAPE = ('{"id":"BIGINT","created_at":"VARCHAR","source":"VARCHAR",'
          '"user":{"id":"BIGINT","screen_name":"VARCHAR"},'
          '"in_reply_to_status_id":"BIGINT","in_reply_to_user_id":"BIGINT",'
          '"retweeted_status":{"id":"BIGINT","user":{"id":"BIGINT"}},'
          '"place":{"country_code":"VARCHAR","full_name":"VARCHAR"},'
          '"entities":{"hashtags":[{"text":"VARCHAR"}],"urls":[{"url":"VARCHAR","expanded_url":"VARCHAR"}],'
          '"user_mentions":[{"id":"BIGINT"}]}}')

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})"

_STATUS = f"""
m AS (SELECT * FROM status_feed QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
o AS (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj FROM m),
j AS (SELECT "partition", "offset", received_at, value, is_obj,
             CASE WHEN is_obj THEN json_transform(value, '{_SHAPE}') END AS s,
             CASE WHEN is_obj THEN json_type(value, '$.text') = 'VARCHAR' END AS text_ok,
             CASE WHEN is_obj THEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') END AS id_ok
      FROM o WHERE is_obj),
r AS (SELECT *, CASE WHEN id_ok THEN s.id END AS status_id,
             CASE WHEN is_obj AND text_ok THEN json_extract_string(value, '$.text') END AS text,
             CASE WHEN regexp_full_match(s.created_at, '{_ISO}') THEN try_cast(s.created_at AS TIMESTAMPTZ) END AS created_at
      FROM j),
st AS (SELECT * FROM r WHERE status_id IS NOT NULL AND text IS NOT NULL),
d AS (SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, "partition", "offset") = 1)
"""

STATUS_JSON_PARSE_SQL = f"""
WITH {_STATUS}
SELECT o."partition", o."offset", o.received_at, r.status_id, r.s.user.id AS user_id,
       r.s.user.screen_name AS screen_name, r.text, r.created_at, r.s.retweeted_status.id AS retweeted_id,
       r.s.in_reply_to_status_id AS reply_to_status_id,
       CASE WHEN NOT o.is_obj THEN o.value END AS corrupt
FROM o LEFT JOIN r ON r."partition" = o."partition" AND r."offset" = o."offset"
"""

STATUS_FIELDS_SQL = f"WITH {_STATUS} SELECT status_id, text, s.user.screen_name AS screen_name FROM d"

STATUS_DEDUP_STREAM_SQL = f"""
WITH {_STATUS},
c AS (SELECT status_id, count(*)::BIGINT AS copies FROM st GROUP BY ALL)
SELECT d.status_id, d."partition", d."offset", d.received_at, c.copies, d.value FROM d JOIN c USING (status_id)
"""

STATUSES_AFTER_DELETIONS_SQL = f"""
WITH {_STATUS},
gone AS (SELECT json_extract(value, '$.delete.status.id')::BIGINT AS status_id FROM o
         WHERE is_obj AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT status_id, s.user.screen_name AS screen_name, text, received_at FROM d ANTI JOIN gone USING (status_id)
"""

FUNCTION_UPPER_CASE_SQL = f"""
WITH {_STATUS}
SELECT status_id, s.user.screen_name AS screen_name, upper(s.user.screen_name) AS upper_name, text
FROM d WHERE regexp_full_match(s.user.screen_name, '[a-z]+_[a-z]+')
"""

KEYWORD_STATUS_TAP_SQL = f"""
WITH {_STATUS}
SELECT status_id, s.user.screen_name AS screen_name, text, created_at FROM d
WHERE len(list_intersect(list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x)),
                         ['quimi', 'judroka'])) > 0
"""

STATUS_WORD_COUNT_SQL = f"""
WITH {_STATUS}
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM d) GROUP BY ALL
"""

BATCH_AND_PERSISTENT_COUNTS_SQL = f"""
WITH {_STATUS},
b AS (SELECT "partition", "offset",
             ((row_number() OVER (PARTITION BY "partition" ORDER BY "offset") + 9) // 10)::BIGINT AS batch_id FROM m),
x AS (SELECT b.batch_id, st.s.user.screen_name AS screen_name FROM st JOIN b USING ("partition", "offset")),
c AS (SELECT batch_id, screen_name, count(*)::BIGINT AS batch_count FROM x GROUP BY ALL)
SELECT batch_id, screen_name, batch_count,
       (sum(batch_count) OVER (PARTITION BY screen_name ORDER BY batch_id))::BIGINT AS total FROM c
"""

_ENTITIES = f"""{_STATUS},
e AS (
  SELECT status_id, 'account_mentioned' AS type, unnest(list_transform(s.entities.user_mentions, lambda x: x.id))::VARCHAR AS name FROM d
  UNION ALL SELECT status_id, 'account_retweeted', s.retweeted_status.user.id::VARCHAR FROM d WHERE s.retweeted_status IS NOT NULL
  UNION ALL SELECT status_id, 'status_retweeted', s.retweeted_status.id::VARCHAR FROM d WHERE s.retweeted_status IS NOT NULL
  UNION ALL SELECT status_id, 'reply_to_account', s.in_reply_to_user_id::VARCHAR FROM d WHERE s.in_reply_to_user_id > 0
  UNION ALL SELECT status_id, 'reply_to_status', s.in_reply_to_status_id::VARCHAR FROM d WHERE s.in_reply_to_status_id > 0
  UNION ALL SELECT status_id, 'url', unnest(list_transform(s.entities.urls, lambda x: coalesce(x.expanded_url, x.url))) FROM d
  UNION ALL SELECT status_id, 'hashtag', unnest(list_transform(s.entities.hashtags, lambda x: lower(x.text))) FROM d
  UNION ALL SELECT status_id, 'source', s.source FROM d
  UNION ALL SELECT status_id, 'place_country-code', s.place.country_code FROM d WHERE s.place IS NOT NULL
  UNION ALL SELECT status_id, 'place_fullname', s.place.full_name FROM d WHERE s.place IS NOT NULL),
ed AS (SELECT DISTINCT status_id, type, name FROM e WHERE name IS NOT NULL)
"""

EXTRACT_ENTITIES_SQL = f"""
WITH {_ENTITIES}
SELECT ed.status_id, d.s.user.id AS author_id, d.created_at, ed.type, ed.name, md5(ed.type || ed.name) AS content_hash
FROM ed JOIN d USING (status_id)
"""

TOP_ENTITIES_SQL = f"""
WITH {_ENTITIES},
c AS (SELECT type, name, count(*)::BIGINT AS statuses FROM ed GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY type ORDER BY statuses DESC, name) AS rank FROM c)
SELECT type, rank::INTEGER AS rank, name, statuses FROM rk WHERE rank <= 10
"""

TRENDING_HASHTAGS_SQL = f"""
WITH {_STATUS},
h AS (SELECT DISTINCT status_id, epoch_us(created_at) AS us, lower(unnest(list_transform(s.entities.hashtags, lambda x: x.text))) AS hashtag
      FROM d WHERE created_at IS NOT NULL),
x AS (SELECT hashtag, us - (us % 600000000) + 600000000 * (k + 1) AS end_us FROM h, range(0, 6) t(k) WHERE hashtag IS NOT NULL),
c AS (SELECT end_us, hashtag, count(*)::BIGINT AS statuses FROM x GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY statuses DESC, hashtag) AS rank FROM c)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(end_us)) AS window_end, rank::INTEGER AS rank, hashtag, statuses
FROM rk WHERE rank <= 10
"""

URL_REACH_FROM_STATUSES_SQL = f"""
WITH {_STATUS},
l AS (SELECT unnest(list_transform(s.entities.urls, lambda x: coalesce(x.expanded_url, x.url))) AS url,
             s.user.screen_name AS sharer FROM d),
lu AS (SELECT DISTINCT url FROM l WHERE url IS NOT NULL),
sh AS (SELECT DISTINCT url, sharer FROM l WHERE url IS NOT NULL AND sharer IS NOT NULL),
f AS (SELECT DISTINCT user_name AS sharer, follower_name FROM follows),
rc AS (SELECT url, count(DISTINCT follower_name)::BIGINT AS reach FROM sh JOIN f USING (sharer) GROUP BY ALL),
sc AS (SELECT url, count(*)::BIGINT AS sharers FROM sh GROUP BY ALL)
SELECT lu.url, coalesce(sc.sharers, 0)::BIGINT AS sharers, coalesce(rc.reach, 0)::BIGINT AS reach
FROM lu LEFT JOIN sc USING (url) LEFT JOIN rc USING (url)
"""

HASHTAG_REACH_SQL = f"""
WITH {_STATUS},
t AS (SELECT lower(unnest(s.entities.hashtags).text) AS hashtag, s.user.screen_name AS user_name FROM d),
f AS (SELECT DISTINCT user_name, follower_name FROM follows)
SELECT hashtag, count(DISTINCT t.user_name)::BIGINT AS accounts, count(DISTINCT follower_name)::BIGINT AS reach
FROM t LEFT JOIN f USING (user_name) WHERE hashtag IS NOT NULL GROUP BY ALL
"""

REPLY_THREADS_SQL = f"""
WITH RECURSIVE {_STATUS},
e AS MATERIALIZED (
    SELECT status_id AS id, CASE WHEN s.in_reply_to_status_id > 0 THEN s.in_reply_to_status_id ELSE status_id END AS answered,
           s.user.id AS author FROM d),
links AS MATERIALIZED (SELECT id AS a, answered AS b FROM e UNION SELECT answered, id FROM e),
walk AS (SELECT id AS origin, id AS place FROM e UNION SELECT origin, b FROM walk JOIN links ON place = a),
t AS (SELECT e.id, e.author, min(w.origin) AS thread_id FROM e JOIN walk w ON w.place = e.id GROUP BY ALL)
SELECT thread_id, count(*)::BIGINT AS statuses, count(DISTINCT author)::BIGINT AS authors FROM t GROUP BY ALL
"""

HOME_TIMELINES_SQL = f"""
WITH {_STATUS},
gone AS (SELECT json_extract(value, '$.delete.status.id')::BIGINT AS status_id FROM o
         WHERE is_obj AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
k AS (SELECT status_id, s.user.screen_name AS screen_name, text, received_at FROM d ANTI JOIN gone USING (status_id)),
f AS (SELECT DISTINCT user_name, follower_name FROM follows),
seen AS (SELECT follower_name, row_number() OVER (PARTITION BY follower_name ORDER BY received_at DESC, status_id DESC)::INTEGER AS rank,
             status_id, screen_name, text, received_at
      FROM k JOIN f ON f.user_name = k.screen_name)
SELECT * FROM seen WHERE rank <= 20
"""
