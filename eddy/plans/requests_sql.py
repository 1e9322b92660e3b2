"""DuckDB statements of what the simple request jobs return, used as test oracles."""

REQUEST_EXCLAMATION_SQL = """
SELECT request_id, any_value(args) || '!' AS result FROM rpc_requests WHERE function = 'exclaim' GROUP BY ALL
"""

REQUEST_PING_FILTER_SQL = """
WITH r AS (SELECT request_id, any_value(args) AS args FROM rpc_requests WHERE function = 'ping' GROUP BY ALL),
p AS (SELECT request_id, string_split(args, ' ') AS l FROM r WHERE args IS NOT NULL),
x AS (SELECT request_id, unnest(range(len(l))) AS position, lower(unnest(l)) AS piece FROM p)
SELECT request_id, position::INTEGER AS position, piece AS reply FROM x WHERE piece = 'ping'
"""
