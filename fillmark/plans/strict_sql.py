"""Cross-check SQL (DuckDB dialect) for the strict-mode analyses.

Written the direct way: a plain theta join of fills and
validity intervals, ranked per fill timestamp. Used by the tests to check
the as-of formulation in :mod:`fillmark.plans.strict` on real tables.
"""

# Pair fills once per key (latest delivery) and per-day ETHUSDC ticks with their same-day successor.
STRICT_INPUTS_CTE = """
WITH pf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_uid, tx_hash ORDER BY fetched_at DESC) AS rn_key
    FROM fills WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
  ) WHERE rn_key = 1
),
f AS (
  SELECT order_uid, tx_hash, epoch_ms(block_time) AS cow_ts, epoch_ms(block_time) // 86400000 AS dn,
         buy_token, sell_token, units_bought, units_sold
  FROM pf
),
t AS (SELECT DISTINCT ON (id) id, time, qty, quoteQty FROM tape WHERE symbol = 'ETHUSDC'),
ticks AS (
  SELECT time AS binance_ts, time // 86400000 AS dn,
         sum(quoteQty)::DOUBLE / nullif(sum(qty)::DOUBLE, 0) AS price
  FROM t GROUP BY time
),
iv AS (SELECT *, lead(binance_ts) OVER (PARTITION BY dn ORDER BY binance_ts) AS nxt FROM ticks),
j AS (
  SELECT f.*, iv.binance_ts, iv.nxt AS next_binance_ts, iv.price AS binance_weighted_price,
         abs(f.cow_ts - iv.binance_ts)::DOUBLE AS diff_ms
  FROM f LEFT JOIN iv ON iv.dn = f.dn AND f.cow_ts > iv.binance_ts - 10000 AND f.cow_ts < iv.nxt + 10000
)
"""

PADDED_INTERVAL_JOIN_SQL = STRICT_INPUTS_CTE + """
SELECT order_uid, tx_hash, cow_ts, binance_ts, next_binance_ts, binance_weighted_price, diff_ms FROM j
"""

FARTHEST_TICK_PER_FILL_SQL = STRICT_INPUTS_CTE + """
SELECT order_uid, tx_hash, cow_ts, buy_token, binance_ts, binance_weighted_price, diff_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY order_uid, tx_hash ORDER BY diff_ms DESC NULLS LAST, binance_ts) AS rn
  FROM j
) WHERE rn = 1
"""

PRICE_IMPROVEMENTS_STRICT_SQL = STRICT_INPUTS_CTE + """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY cow_ts ORDER BY diff_ms DESC NULLS LAST, binance_ts, order_uid, tx_hash) AS rn
  FROM j
)
SELECT cow_ts, buy_token, sell_token,
       CASE WHEN buy_token = 'USDC' THEN units_bought::DOUBLE / nullif(units_sold::DOUBLE, 0)
            WHEN buy_token = 'WETH' AND sell_token = 'USDC' THEN units_sold::DOUBLE / nullif(units_bought::DOUBLE, 0) END AS cow_price,
       binance_weighted_price, diff_ms,
       binance_weighted_price - CASE WHEN buy_token = 'WETH' AND sell_token = 'USDC'
            THEN units_sold::DOUBLE / nullif(units_bought::DOUBLE, 0) END AS price_improvement,
       units_bought, units_sold, binance_ts
FROM r WHERE rn = 1 AND buy_token = 'WETH'
"""

STRICT_DROPPED_FILLS_SQL = STRICT_INPUTS_CTE + """
, w AS (
  SELECT cow_ts, order_uid AS w_uid, tx_hash AS w_tx, coalesce(buy_token = 'WETH', false) AS w_buys FROM (
    SELECT *, row_number() OVER (PARTITION BY cow_ts ORDER BY order_uid, tx_hash) AS rn FROM f
  ) WHERE rn = 1
)
SELECT order_uid, tx_hash, f.cow_ts, buy_token,
       CASE WHEN order_uid = w_uid AND tx_hash = w_tx THEN 'winning_sale'
            WHEN NOT w_buys THEN 'winner_is_sale' ELSE 'lost_tie' END AS reason,
       w_uid AS winner_order_uid
FROM f JOIN w ON f.cow_ts = w.cow_ts
WHERE NOT (order_uid = w_uid AND tx_hash = w_tx AND w_buys)
"""
