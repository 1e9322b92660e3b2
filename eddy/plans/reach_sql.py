"""DuckDB statements of what the reach jobs return, used as test oracles."""

_EDGES = """
s AS (SELECT DISTINCT url, user_name AS sharer FROM shares),
f AS (SELECT DISTINCT user_name AS sharer, follower_name FROM follows),
e AS (SELECT url, follower_name, count(*)::BIGINT AS via_sharers FROM s JOIN f USING (sharer) GROUP BY ALL),
c AS (SELECT s.url, count(DISTINCT s.sharer)::BIGINT AS sharers,
             (SELECT count(*) FROM e WHERE e.url = s.url)::BIGINT AS reach FROM s GROUP BY s.url)
"""

REACH_ALL_URLS_SQL = f"WITH {_EDGES} SELECT url, sharers, reach FROM c"

REACH_EDGES_SQL = f"WITH {_EDGES} SELECT url, follower_name, via_sharers FROM e"

REACH_TOP_URLS_SQL = f"""
WITH {_EDGES}
SELECT row_number() OVER (ORDER BY reach DESC, url)::INTEGER AS rank, url, sharers, reach
FROM c ORDER BY reach DESC, url LIMIT 10
"""

REACH_REQUESTS_SQL = f"""
WITH {_EDGES},
r AS (SELECT request_id, any_value(args) AS url FROM rpc_requests WHERE function = 'reach' GROUP BY ALL)
SELECT r.request_id, r.url, coalesce(c.reach, 0)::BIGINT AS reach FROM r LEFT JOIN c ON c.url = r.url
"""

REACH_GROWTH_SQL = """
WITH f AS (SELECT DISTINCT user_name, follower_name FROM follows),
r AS (SELECT url, follower_name, min(shared_at) AS reached_at FROM shares JOIN f USING (user_name) GROUP BY ALL),
h AS (SELECT url, date_trunc('hour', reached_at) AS hour, count(*) AS new_followers FROM r GROUP BY ALL)
SELECT url, hour, new_followers, (sum(new_followers) OVER (PARTITION BY url ORDER BY hour))::BIGINT AS reach FROM h
"""

LINK_CASCADES_SQL = """
WITH RECURSIVE s AS (SELECT url, user_name, min(shared_at) AS shared_at FROM shares GROUP BY ALL),
f AS (SELECT DISTINCT user_name, follower_name FROM follows),
g AS (SELECT a.url, a.user_name, b.user_name AS source_user FROM s a JOIN f ON f.follower_name = a.user_name
      JOIN s b ON b.url = a.url AND b.user_name = f.user_name AND b.shared_at < a.shared_at
      QUALIFY row_number() OVER (PARTITION BY a.url, a.user_name ORDER BY b.shared_at DESC, b.user_name) = 1),
e AS (SELECT s.*, g.source_user FROM s LEFT JOIN g USING (url, user_name)),
c AS (SELECT *, user_name AS origin_user, 0 AS depth FROM e WHERE source_user IS NULL
      UNION ALL SELECT e.*, c.origin_user, c.depth + 1 FROM e JOIN c ON c.url = e.url AND c.user_name = e.source_user)
SELECT * FROM c
"""
