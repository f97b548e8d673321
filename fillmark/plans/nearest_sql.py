"""Cross-check SQL (DuckDB dialect) for the nearest-mode analyses.

Each fill is joined to every tick within the tolerance and the nearest one
is kept with ``arg_min``; a plain range join, independent of the bucketed
as-of plan in :mod:`fillmark.plans.nearest`.
"""

NEAREST_FILLS_CTE = """
WITH pf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_uid, tx_hash ORDER BY fetched_at DESC) AS rn_key
    FROM fills WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
  ) WHERE rn_key = 1
),
t AS (SELECT DISTINCT ON (id) id, time, qty, quoteQty FROM tape WHERE symbol = 'ETHUSDC'),
ticks AS (SELECT time, sum(quoteQty)::DOUBLE / nullif(sum(qty)::DOUBLE, 0) AS price FROM t GROUP BY time),
f AS (
  SELECT *, epoch_ms(block_time) AS cow_ts, CAST(block_time AS DATE) AS day,
         CASE WHEN buy_token = 'WETH' AND sell_token = 'USDC' THEN 'buy'
              WHEN buy_token = 'USDC' AND sell_token = 'WETH' THEN 'sell' END AS side
  FROM pf
),
m AS (
  SELECT f.order_uid, f.tx_hash,
         arg_min(ticks.time, (abs(ticks.time - f.cow_ts), ticks.time)) AS binance_ts,
         arg_min(ticks.price, (abs(ticks.time - f.cow_ts), ticks.time)) AS binance_weighted_price
  FROM f JOIN ticks ON ticks.time BETWEEN f.cow_ts - 10000 AND f.cow_ts + 10000
  GROUP BY f.order_uid, f.tx_hash
),
nf AS (
  SELECT f.*, m.binance_ts, m.binance_weighted_price,
         abs(f.cow_ts - m.binance_ts)::DOUBLE AS diff_ms,
         CASE WHEN side = 'buy' THEN units_sold::DOUBLE / nullif(units_bought::DOUBLE, 0)
              WHEN side = 'sell' THEN units_bought::DOUBLE / nullif(units_sold::DOUBLE, 0) END AS cow_price,
         CASE WHEN side = 'buy' THEN units_bought WHEN side = 'sell' THEN units_sold END AS base_amount
  FROM f LEFT JOIN m USING (order_uid, tx_hash)
),
n AS (
  SELECT *, CASE WHEN side = 'buy' THEN binance_weighted_price - cow_price
                 WHEN side = 'sell' THEN cow_price - binance_weighted_price END AS price_improvement
  FROM nf
)
"""

PRICE_IMPROVEMENTS_NEAREST_SQL = NEAREST_FILLS_CTE + """
SELECT order_uid, tx_hash, cow_ts, day, buy_token, sell_token, cow_price, binance_weighted_price, binance_ts,
       diff_ms, price_improvement, units_bought, units_sold FROM n
"""

DAILY_IMPROVEMENT_SQL = NEAREST_FILLS_CTE + """
SELECT day, count(*) AS fills, count(price_improvement) AS matched, avg(price_improvement) AS mean_improvement,
       sum(price_improvement * base_amount::DOUBLE) / nullif(sum(CASE WHEN price_improvement IS NOT NULL THEN base_amount::DOUBLE END), 0)
         AS weighted_improvement
FROM n GROUP BY day
"""

IMPROVEMENT_BY_SIDE_DAILY_SQL = NEAREST_FILLS_CTE + """
SELECT day, side, count(*) AS fills, count(price_improvement) AS matched, sum(base_amount) AS base_volume,
       sum(price_improvement * base_amount::DOUBLE) / nullif(sum(CASE WHEN price_improvement IS NOT NULL THEN base_amount::DOUBLE END), 0)
         AS weighted_improvement
FROM n WHERE side IS NOT NULL GROUP BY day, side
"""

HOURLY_IMPROVEMENT_PROFILE_SQL = NEAREST_FILLS_CTE + """
SELECT hour(block_time) AS hour, count(*) AS fills, count(price_improvement) AS matched,
       avg(price_improvement) AS mean_improvement,
       sum(price_improvement * base_amount::DOUBLE) / nullif(sum(CASE WHEN price_improvement IS NOT NULL THEN base_amount::DOUBLE END), 0)
         AS weighted_improvement
FROM n GROUP BY 1
"""

IMPROVEMENT_BY_ORDER_TYPE_SQL = NEAREST_FILLS_CTE + """
SELECT day, order_type, partial_fill, count(*) AS fills, count(price_improvement) AS matched,
       sum(price_improvement * base_amount::DOUBLE) / nullif(sum(CASE WHEN price_improvement IS NOT NULL THEN base_amount::DOUBLE END), 0)
         AS weighted_improvement
FROM n GROUP BY ALL
"""

SURPLUS_VS_IMPROVEMENT_DAILY_SQL = NEAREST_FILLS_CTE + """
SELECT day, count(*) AS fills, sum(surplus_usd) AS reported_surplus_usd, count(price_improvement) AS matched,
       sum(CASE WHEN price_improvement IS NOT NULL THEN price_improvement * base_amount::DOUBLE END) AS improvement_value
FROM n GROUP BY day
"""

BASELINE_EXECUTION_SQL = NEAREST_FILLS_CTE + """
SELECT order_uid, tx_hash, side, binance_weighted_price AS ref_price,
       CASE WHEN side = 'buy' THEN units_sold::DOUBLE / nullif(binance_weighted_price, 0)
            WHEN side = 'sell' THEN units_sold::DOUBLE * binance_weighted_price END AS baseline_amount,
       units_bought::DOUBLE - CASE WHEN side = 'buy' THEN units_sold::DOUBLE / nullif(binance_weighted_price, 0)
            WHEN side = 'sell' THEN units_sold::DOUBLE * binance_weighted_price END AS excess_amount
FROM n
"""

FILL_PRICE_OUTLIERS_SQL = NEAREST_FILLS_CTE + """
SELECT order_uid, tx_hash, cow_ts, trader, cow_price, binance_weighted_price AS ref_price,
       cow_price / binance_weighted_price - 1 AS deviation
FROM n WHERE binance_ts IS NOT NULL AND cow_price IS NOT NULL AND abs(cow_price / binance_weighted_price - 1) > 0.05
"""

TRADER_IMPROVEMENT_RANKING_SQL = NEAREST_FILLS_CTE + """
, per AS (
  SELECT trader, count(*) AS fills, count(price_improvement) AS matched,
         sum(CASE WHEN price_improvement IS NOT NULL THEN base_amount::DOUBLE END) AS base_volume,
         sum(CASE WHEN price_improvement IS NOT NULL THEN price_improvement * base_amount::DOUBLE END) AS improvement_value
  FROM n GROUP BY trader HAVING count(price_improvement) > 0
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY improvement_value DESC NULLS LAST, trader) AS rank, * FROM per
) WHERE rank <= 100
"""

NEAREST_TOLERANCE_SWEEP_SQL = """
WITH pf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_uid, tx_hash ORDER BY fetched_at DESC) AS rn_key
    FROM fills WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
  ) WHERE rn_key = 1
),
f AS (SELECT order_uid, tx_hash, epoch_ms(block_time) AS cow_ts, CAST(block_time AS DATE) AS day FROM pf),
tt AS (SELECT DISTINCT time FROM tape WHERE symbol = 'ETHUSDC'),
d AS (
  SELECT f.order_uid, f.tx_hash, f.day, min(abs(tt.time - f.cow_ts)) AS dist
  FROM f LEFT JOIN tt ON tt.time BETWEEN f.cow_ts - 60000 AND f.cow_ts + 60000
  GROUP BY ALL
),
tol AS (SELECT unnest([1000, 5000, 10000, 30000, 60000])::BIGINT AS tolerance_ms)
SELECT day, tolerance_ms, count(*) AS fills, count(CASE WHEN dist <= tolerance_ms THEN 1 END) AS matched,
       count(CASE WHEN dist <= tolerance_ms THEN 1 END) / count(*) AS share
FROM d, tol GROUP BY day, tolerance_ms
"""

ASOF_BACKWARD_JOIN_SQL = """
WITH pf AS (
  SELECT DISTINCT order_uid, tx_hash, epoch_ms(block_time) AS cow_ts
  FROM fills WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
),
t AS (SELECT DISTINCT ON (id) id, time, qty, quoteQty FROM tape WHERE symbol = 'ETHUSDC'),
ticks AS (SELECT time, sum(quoteQty)::DOUBLE / nullif(sum(qty)::DOUBLE, 0) AS price FROM t GROUP BY time)
SELECT order_uid, tx_hash, cow_ts, ticks.time AS binance_ts, ticks.price AS binance_weighted_price,
       cow_ts - ticks.time AS lag_ms
FROM pf ASOF LEFT JOIN ticks ON pf.cow_ts >= ticks.time
"""

ASOF_FORWARD_JOIN_SQL = """
WITH pf AS (
  SELECT DISTINCT order_uid, tx_hash, epoch_ms(block_time) AS cow_ts
  FROM fills WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
),
t AS (SELECT DISTINCT ON (id) id, time, qty, quoteQty FROM tape WHERE symbol = 'ETHUSDC'),
ticks AS (SELECT time, sum(quoteQty)::DOUBLE / nullif(sum(qty)::DOUBLE, 0) AS price FROM t GROUP BY time)
SELECT order_uid, tx_hash, cow_ts, ticks.time AS binance_ts, ticks.price AS binance_weighted_price,
       ticks.time - cow_ts AS lead_ms
FROM pf ASOF LEFT JOIN ticks ON pf.cow_ts <= ticks.time
"""

