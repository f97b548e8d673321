"""Cross-check SQL (DuckDB dialect) for the table-level analyses of fills, tape, pages and stored results."""

_UNIQUE_FILLS = """
WITH uf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_uid, tx_hash ORDER BY fetched_at DESC) AS rn_key FROM fills
  ) WHERE rn_key = 1
)
"""

_UNIQUE_TRADES = "WITH ut AS (SELECT DISTINCT ON (symbol, id) * FROM tape)\n"

TAPE_VWAP_TICKS_SQL = _UNIQUE_TRADES + """
SELECT symbol, time, sum(quoteQty)::DOUBLE / nullif(sum(qty)::DOUBLE, 0) AS vwap, sum(qty) AS qty,
       sum(quoteQty) AS quote_qty, count(*) AS trades
FROM ut GROUP BY symbol, time
"""

TICK_VALIDITY_INTERVALS_SQL = _UNIQUE_TRADES + """
, ticks AS (SELECT symbol, time, sum(quoteQty)::DOUBLE / nullif(sum(qty)::DOUBLE, 0) AS vwap FROM ut GROUP BY symbol, time)
SELECT symbol, CAST(make_timestamp(time * 1000) AS DATE) AS day, time, vwap,
       lead(time) OVER (PARTITION BY symbol, time // 86400000 ORDER BY time) AS next_time
FROM ticks
"""

TAPE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT symbol, time FROM tape),
n AS (SELECT symbol, time AS gap_start, lead(time) OVER (PARTITION BY symbol ORDER BY time) AS gap_end FROM d)
SELECT symbol, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM n WHERE gap_end - gap_start > 60000
"""

TAPE_DAILY_COVERAGE_SQL = _UNIQUE_TRADES + """
, dt AS (SELECT DISTINCT symbol, time, time // 86400000 AS dn FROM ut),
g AS (SELECT symbol, dn, max(nxt - time) AS max_gap_ms FROM (
        SELECT *, lead(time) OVER (PARTITION BY symbol, dn ORDER BY time) AS nxt FROM dt) GROUP BY ALL)
SELECT u.symbol, CAST(make_timestamp(u.dn * 86400000000) AS DATE) AS day, count(*) AS trades, count(DISTINCT time) AS ticks,
       min(time) AS first_time, max(time) AS last_time, any_value(g.max_gap_ms) AS max_gap_ms,
       count(CASE WHEN qty = 0 THEN 1 END) AS zero_qty_trades
FROM (SELECT *, time // 86400000 AS dn FROM ut) u JOIN g USING (symbol, dn)
GROUP BY u.symbol, u.dn
"""

TAPE_VWAP_BARS_SQL = _UNIQUE_TRADES + """
SELECT symbol, (time // 60000) * 60000 AS minute,
       arg_min(price, (time, id)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (time, id)) AS close,
       sum(quoteQty)::DOUBLE / nullif(sum(qty)::DOUBLE, 0) AS vwap, sum(qty) AS qty, count(*) AS trades
FROM ut GROUP BY ALL
"""

TAPE_KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, id)) AS trades,
       count(*) - count(DISTINCT (symbol, id)) AS copies
FROM tape GROUP BY id HAVING count(*) > 1
"""

TAPE_VALIDATION_SQL = _UNIQUE_TRADES + """
SELECT symbol, id, time, list_sort(list_filter([
  CASE WHEN qty = 0 THEN 'zero_qty' END,
  CASE WHEN price <= 0 THEN 'nonpositive_price' END,
  CASE WHEN abs(quoteQty::DECIMAL(38,8) - price::DECIMAL(38,8) * qty::DECIMAL(38,8)) > 0.00000001 THEN 'quote_mismatch' END], lambda x: x IS NOT NULL)) AS reasons
FROM ut WHERE qty = 0 OR price <= 0 OR abs(quoteQty::DECIMAL(38,8) - price::DECIMAL(38,8) * qty::DECIMAL(38,8)) > 0.00000001
"""

FILL_KEY_VIOLATIONS_SQL = """
SELECT order_uid, count(*) AS rows, count(DISTINCT tx_hash) AS transactions, count(DISTINCT fetched_at) AS deliveries,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fills g WHERE g.order_uid = f.order_uid)) AS distinct_rows
FROM fills f WHERE order_uid IS NOT NULL GROUP BY order_uid HAVING count(*) > 1
"""

LATE_FILL_DAYS_SQL = """
WITH k AS (
  SELECT order_uid, tx_hash, CAST(min(block_time) AS DATE) AS day, min(fetched_at) AS first_f, max(fetched_at) AS last_f
  FROM fills GROUP BY order_uid, tx_hash
)
SELECT day, count(*) AS fills,
       count(CASE WHEN epoch_us(first_f) > (epoch_us(CAST(day AS TIMESTAMP)) + 34::BIGINT * 3600 * 1000000) THEN 1 END) AS late_fills,
       max(last_f) AS last_fetched_at
FROM k GROUP BY day HAVING late_fills > 0
"""

DAILY_PAIR_VOLUME_SQL = _UNIQUE_FILLS + """
SELECT CAST(block_time AS DATE) AS day, least(sell_token_address, buy_token_address) AS token_a,
       greatest(sell_token_address, buy_token_address) AS token_b, count(*) AS fills,
       count(DISTINCT trader) AS traders, count(usd_value) AS priced_fills, sum(usd_value) AS usd_volume
FROM uf GROUP BY ALL
"""

ORDER_FILL_ROLLUP_SQL = _UNIQUE_FILLS + """
SELECT order_uid, min(trader) AS trader, count(*) AS fills, min(block_time) AS first_block_time,
       max(block_time) AS last_block_time, sum(units_sold) AS units_sold, sum(units_bought) AS units_bought,
       coalesce(bool_or(partial_fill), false) AS partial
FROM uf GROUP BY order_uid
"""

SETTLEMENT_BATCH_SUMMARY_SQL = _UNIQUE_FILLS + """
SELECT tx_hash, min(block_number) AS block_number, min(block_time) AS block_time, count(*) AS fills,
       count(DISTINCT trader) AS traders,
       length(list_distinct(list_concat(list(sell_token_address), list(buy_token_address)))) AS tokens,
       sum(usd_value) AS usd_value
FROM uf GROUP BY tx_hash
"""

TRADER_DAILY_ACTIVITY_SQL = _UNIQUE_FILLS + """
SELECT trader, CAST(block_time AS DATE) AS day, count(*) AS fills, count(DISTINCT order_uid) AS orders,
       count(DISTINCT (least(sell_token_address, buy_token_address), greatest(sell_token_address, buy_token_address))) AS pairs,
       sum(usd_value) AS usd_volume
FROM uf GROUP BY ALL
"""

WEIGHTED_PRICE_IMPROVEMENT_SQL = """
SELECT sum(price_improvement * units_bought::DOUBLE) / nullif(sum(units_bought)::DOUBLE, 0) AS weighted_price_improvement
FROM price_improvements
"""

DAILY_WEIGHTED_IMPROVEMENT_HISTORY_SQL = """
SELECT day, count(*) AS rows, count(price_improvement) AS matched,
       sum(price_improvement * units_bought::DOUBLE) / nullif(sum(units_bought)::DOUBLE, 0) AS weighted_all,
       sum(price_improvement * units_bought::DOUBLE) / nullif(sum(CASE WHEN price_improvement IS NOT NULL THEN units_bought END)::DOUBLE, 0) AS weighted_matched,
       avg(diff_ms) AS mean_diff_ms
FROM price_improvements GROUP BY day
"""

HISTORY_DUPLICATE_ROWS_SQL = """
SELECT cow_ts, buy_token, sell_token, cow_price, binance_weighted_price, diff_ms, price_improvement,
       units_bought, units_sold, binance_ts, day, count(*) AS copies
FROM price_improvements GROUP BY ALL HAVING count(*) > 1
"""

_OK_PAGES = """
WITH ok AS (
  SELECT *, CAST(body AS JSON) AS j FROM tape_pages
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
),
tr AS (
  SELECT page_id, symbol, (g.i - 1)::INTEGER AS pos,
         (j -> (g.i - 1)::INTEGER) AS e
  FROM ok, LATERAL (SELECT unnest(range(1, json_array_length(j)::BIGINT + 1)) AS i) g
),
flat AS (
  SELECT page_id, symbol, pos,
         CAST(e ->> 'id' AS BIGINT) AS id,
         CAST(e ->> 'price' AS DECIMAL(18, 8)) AS price,
         CAST(e ->> 'qty' AS DECIMAL(18, 8)) AS qty,
         CAST(e ->> 'quoteQty' AS DECIMAL(18, 8)) AS quoteQty,
         CAST(e ->> 'time' AS BIGINT) AS time,
         CAST(e ->> 'isBuyerMaker' AS BOOLEAN) AS isBuyerMaker,
         CAST(e ->> 'isBestMatch' AS BOOLEAN) AS isBestMatch
  FROM tr
)
"""

TAPE_JSON_FLATTEN_SQL = _OK_PAGES + "SELECT * FROM flat\n"

TAPE_PAGE_WINDOW_COVERAGE_SQL = _OK_PAGES + """
, e AS (
  SELECT page_id, symbol, min_by(id, pos) AS first_id, max_by(id, pos) AS last_id,
         min_by(time, pos) AS first_time, max_by(time, pos) AS last_time, count(*)::INTEGER AS trades
  FROM flat GROUP BY page_id, symbol
),
d AS (SELECT *, unnest(range(least(first_time, last_time) // 86400000, greatest(first_time, last_time) // 86400000 + 1)) AS dn FROM e)
SELECT page_id, symbol, CAST(make_timestamp(dn * 86400000000) AS DATE) AS day, first_id, last_id, first_time, last_time, trades
FROM d WHERE last_time >= dn * 86400000 AND first_time < (dn + 1) * 86400000
"""

PAGE_FETCH_SUMMARY_SQL = _OK_PAGES + """
, p AS (
  SELECT symbol, count(*) AS requests,
         count(CASE WHEN ok THEN 1 END) AS ok, count(CASE WHEN NOT ok THEN 1 END) AS failed,
         count(CASE WHEN ok AND n = 0 THEN 1 END) AS empty,
         count(CASE WHEN ok THEN 1 END) - count(DISTINCT CASE WHEN ok THEN (coalesce(from_id, -1), from_id IS NULL, body) END) AS repeated,
         coalesce(sum(CASE WHEN ok THEN n END), 0) AS trades
  FROM (
    SELECT *, coalesce(status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY', false) AS ok,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY' THEN json_array_length(CAST(body AS JSON)) END AS n
    FROM tape_pages
  ) GROUP BY symbol
),
t AS (
  SELECT symbol, count(DISTINCT id) AS distinct_trades, min(id) AS min_id, max(id) AS max_id,
         min(time) AS min_time, max(time) AS max_time
  FROM flat GROUP BY symbol
)
SELECT p.symbol, requests, ok, failed, empty, repeated, trades, coalesce(distinct_trades, 0) AS distinct_trades,
       min_id, max_id, min_time, max_time
FROM p LEFT JOIN t USING (symbol)
"""

MULTI_MARKET_NEAREST_SQL = _UNIQUE_FILLS + """
, mf AS (
  SELECT uf.order_uid, uf.tx_hash, m.symbol, epoch_ms(uf.block_time) AS cow_ts,
         CASE WHEN uf.buy_token_address = m.base_token_address THEN 'buy' ELSE 'sell' END AS side,
         CASE WHEN uf.buy_token_address = m.base_token_address THEN units_bought ELSE units_sold END AS base_amount,
         (CASE WHEN uf.buy_token_address = m.base_token_address THEN units_sold ELSE units_bought END)::DOUBLE
           / nullif((CASE WHEN uf.buy_token_address = m.base_token_address THEN units_bought ELSE units_sold END)::DOUBLE, 0) AS exec_price
  FROM uf JOIN markets m
    ON least(uf.sell_token_address, uf.buy_token_address) = least(m.base_token_address, m.quote_token_address)
   AND greatest(uf.sell_token_address, uf.buy_token_address) = greatest(m.base_token_address, m.quote_token_address)
),
ut AS (SELECT DISTINCT ON (symbol, id) * FROM tape),
ticks AS (SELECT symbol, time, sum(quoteQty)::DOUBLE / nullif(sum(qty)::DOUBLE, 0) AS price FROM ut GROUP BY symbol, time),
mm AS (
  SELECT mf.order_uid, mf.tx_hash,
         arg_min(ticks.time, (abs(ticks.time - mf.cow_ts), ticks.time)) AS t,
         arg_min(ticks.price, (abs(ticks.time - mf.cow_ts), ticks.time)) AS ref_price
  FROM mf JOIN ticks ON ticks.symbol = mf.symbol AND ticks.time BETWEEN mf.cow_ts - 10000 AND mf.cow_ts + 10000
  GROUP BY ALL
)
SELECT mf.*, mm.ref_price, abs(mf.cow_ts - mm.t)::DOUBLE AS diff_ms,
       CASE WHEN side = 'buy' THEN ref_price - exec_price ELSE exec_price - ref_price END AS price_improvement
FROM mf LEFT JOIN mm USING (order_uid, tx_hash)
"""
