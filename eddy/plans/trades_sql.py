"""DuckDB statements of what the trade jobs return, used as test oracles."""

_PARSED = r"""
d AS (SELECT * FROM trade_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1),
f AS (SELECT *, string_split(line, ',') AS f FROM d),
p AS (SELECT file_name, line_no, line, f,
        starts_with(line, '#') OR length(line) < 2 AS skipped,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN timezone('UTC', try_strptime(f[1], '%Y-%m-%d %H:%M:%S')) END AS trade_time,
        f[2] AS symbol,
        CASE WHEN regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(f[3] AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN try_cast(f[4] AS BIGINT) END AS shares
      FROM f),
c AS (SELECT *, CASE WHEN skipped THEN NULL
                     WHEN len(f) < 4 THEN 'short_row'
                     WHEN trade_time IS NULL THEN 'bad_date'
                     WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price'
                     WHEN shares IS NULL THEN 'bad_shares' END AS reason FROM p),
t AS (SELECT file_name, line_no, trade_time, symbol, price, shares FROM c WHERE NOT skipped AND reason IS NULL)
"""

TRADE_CSV_INGEST_SQL = f"WITH {_PARSED} SELECT * FROM t"

TRADE_REJECTS_SQL = f"WITH {_PARSED} SELECT file_name, line_no, line, reason FROM c WHERE NOT skipped AND reason IS NOT NULL"

CHAINED_REGEX_FILTER_TRADES_SQL = f"""
WITH {_PARSED} SELECT file_name, line_no, price, shares FROM t WHERE regexp_full_match(symbol, 'QZRV')
"""

SYMBOL_ROLLING_VOLUME_SQL = f"""
WITH {_PARSED},
e AS (SELECT upper(symbol) AS symbol, epoch_us(trade_time) AS us, price, shares FROM t),
x AS (SELECT symbol, us - (us % 60000000) + 60000000 * (k + 1) AS end_us, price, shares FROM e, range(0, 5) r(k))
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(end_us)) AS window_end, symbol,
       count(*)::BIGINT AS trades, sum(shares)::BIGINT AS volume,
       CASE WHEN sum(shares) <> 0 THEN sum(price * shares) / sum(shares) END AS vwap
FROM x GROUP BY end_us, symbol
"""

STOCK_VOLUME_QUERY_SQL = f"""
WITH {_PARSED},
v AS (SELECT lower(symbol) AS symbol, sum(shares)::BIGINT AS volume FROM t GROUP BY ALL),
r AS (SELECT request_id, any_value(args) AS args FROM rpc_requests WHERE function = 'stock' GROUP BY ALL),
q AS (SELECT request_id, string_split(args, ' ') AS l FROM r WHERE args IS NOT NULL),
x AS (SELECT request_id, unnest(range(len(l))) AS position, lower(unnest(l)) AS piece FROM q)
SELECT request_id, position::INTEGER AS position, v.symbol, v.volume FROM x JOIN v ON v.symbol = x.piece
WHERE x.piece <> ''
"""

TOP_TRADED_SYMBOLS_SQL = f"""
WITH {_PARSED},
e AS (SELECT upper(symbol) AS symbol, epoch_us(trade_time) AS us, shares FROM t),
x AS (SELECT symbol, us - (us % 60000000) + 60000000 * (k + 1) AS end_us, shares FROM e, range(0, 5) r(k)),
v AS (SELECT end_us, symbol, sum(shares)::BIGINT AS volume, count(*)::BIGINT AS trades FROM x GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY volume DESC, symbol) AS rnk FROM v)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(end_us)) AS window_end, rnk::INTEGER AS rank,
       symbol, volume, trades
FROM r WHERE rnk <= 5
"""

TRADE_BARS_SQL = f"""
WITH {_PARSED}
SELECT upper(symbol) AS symbol, date_trunc('hour', trade_time) AS bar_start,
       first(price ORDER BY trade_time, file_name, line_no) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_time, file_name, line_no) AS close, sum(shares)::BIGINT AS volume, count(*)::BIGINT AS trades
FROM t WHERE price > 0 GROUP BY 1, 2
"""
