"""Expected-result SQL (DuckDB dialect) for the sale-export, producer and event jobs.

Views are named after the tables.  Draws use the same MD5 uniform as
:mod:`tillflow.functions.draws` (seed 42), so drawn values are comparable
row by row.
"""


def _bucket(expr: str, step_us: int) -> str:
    us = f"epoch_us({expr})"
    return f"to_timestamp((({us}) - ((({us}) % {step_us}) + {step_us}) % {step_us}) // 1000000)"


RECORD_MINUTE_REVENUE_SQL = f"""
SELECT {_bucket('transactionTimestamp', 60_000_000)} AS window_start,
       {_bucket('transactionTimestamp', 60_000_000)} + INTERVAL 1 MINUTE AS window_end,
       shopId, sum(totalCost) AS total_cost, count(*) AS txn_count
FROM sale_records WHERE transactionTimestamp IS NOT NULL GROUP BY ALL
"""

PRICED_SALE_RECORDS_SQL = """
SELECT r.*, p.unitPrice, p.unitPrice * r.amount AS lineTotal
FROM sale_records r LEFT JOIN product_prices p ON r.productId = p.productId
"""

UNPRICED_PRODUCTS_SQL = """
SELECT productId, count(*) AS sale_rows, count(DISTINCT shopId) AS shops,
       min(transactionTimestamp) AS first_time, max(transactionTimestamp) AS last_time
FROM sale_records r
WHERE productId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_prices p WHERE p.productId = r.productId)
GROUP BY productId
"""

DISTINCT_SALE_RECORDS_SQL = """
SELECT transactionTimestamp, shopId, productId, amount, totalCost, count(*) AS copies
FROM sale_records GROUP BY ALL
"""

RECORD_PROBLEM_COUNTS_SQL = """
WITH f AS (
  SELECT r.*,
    r.shopId IS NOT NULL AND s.shopId IS NULL AS unknown_shop,
    r.productId IS NOT NULL AND p.productId IS NULL AS unknown_product,
    coalesce(r.amount <= 0, false) AS bad_amount,
    coalesce(p.productId IS NOT NULL AND r.amount IS NOT NULL AND r.totalCost IS NOT NULL
             AND abs(r.totalCost - p.unitPrice * r.amount) > 0.005, false) AS cost_mismatch
  FROM sale_records r
  LEFT JOIN shop_weights s ON r.shopId = s.shopId
  LEFT JOIN product_prices p ON r.productId = p.productId
),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE transactionTimestamp IS NULL) AS null_time,
    count(*) FILTER (WHERE shopId IS NULL) AS null_shop,
    count(*) FILTER (WHERE productId IS NULL) AS null_product,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE totalCost IS NULL) AS null_cost,
    count(*) FILTER (WHERE unknown_shop) AS unknown_shop,
    count(*) FILTER (WHERE unknown_product) AS unknown_product,
    count(*) FILTER (WHERE bad_amount) AS bad_amount,
    count(*) FILTER (WHERE cost_mismatch) AS cost_mismatch,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_records)) AS repeated_row,
    count(*) FILTER (WHERE NOT (transactionTimestamp IS NULL OR shopId IS NULL OR productId IS NULL OR amount IS NULL
                     OR totalCost IS NULL OR unknown_shop OR unknown_product OR bad_amount OR cost_mismatch)) AS clean
  FROM f
)
SELECT problem, rows::BIGINT AS rows, rows / n AS share
FROM c UNPIVOT (rows FOR problem IN (null_time, null_shop, null_product, null_amount, null_cost, unknown_shop,
                                     unknown_product, bad_amount, cost_mismatch, repeated_row, clean))
"""

OBSERVED_VS_DECLARED_SQL = """
WITH
shop_obs AS (SELECT shopId::BIGINT AS value, count(*) AS observed FROM sale_records WHERE shopId IS NOT NULL GROUP BY 1),
shop_n AS (SELECT sum(observed) AS n FROM shop_obs),
shop_tot AS (SELECT sum(weight) AS total FROM shop_weights),
shop AS (
  SELECT 'shop' AS dist, NULL::BIGINT AS given, coalesce(o.value, w.shopId) AS value, coalesce(o.observed, 0) AS observed,
         CASE WHEN w.shopId IS NULL THEN 0.0 ELSE coalesce((SELECT n FROM shop_n), 0) * w.weight / (SELECT total FROM shop_tot) END AS expected
  FROM shop_obs o FULL JOIN shop_weights w ON o.value = w.shopId
),
amt_obs AS (SELECT amount::BIGINT AS value, count(*) AS observed FROM sale_records WHERE amount IS NOT NULL GROUP BY 1),
amt_n AS (SELECT sum(observed) AS n FROM amt_obs),
amt_tot AS (SELECT sum(weight) AS total FROM amount_weights),
amt AS (
  SELECT 'amount' AS dist, NULL::BIGINT AS given, coalesce(o.value, w.amount) AS value, coalesce(o.observed, 0) AS observed,
         CASE WHEN w.amount IS NULL THEN 0.0 ELSE coalesce((SELECT n FROM amt_n), 0) * w.weight / (SELECT total FROM amt_tot) END AS expected
  FROM amt_obs o FULL JOIN amount_weights w ON o.value = w.amount
),
prod_obs AS (SELECT shopId::BIGINT AS given, productId::BIGINT AS value, count(*) AS observed
             FROM sale_records WHERE shopId IS NOT NULL AND productId IS NOT NULL GROUP BY 1, 2),
prod_n AS (SELECT given, sum(observed) AS n FROM prod_obs GROUP BY 1),
prod_tot AS (SELECT shopId AS given, sum(weight) AS total FROM product_weights GROUP BY 1),
prod AS (
  SELECT 'product' AS dist, coalesce(o.given, w.shopId) AS given, coalesce(o.value, w.productId) AS value,
         coalesce(o.observed, 0) AS observed,
         CASE WHEN t.total IS NULL THEN NULL WHEN w.productId IS NULL THEN 0.0
              ELSE coalesce(n.n, 0) * w.weight / t.total END AS expected
  FROM prod_obs o FULL JOIN product_weights w ON o.given = w.shopId AND o.value = w.productId
  LEFT JOIN prod_n n ON n.given = coalesce(o.given, w.shopId)
  LEFT JOIN prod_tot t ON t.given = coalesce(o.given, w.shopId)
)
SELECT * FROM shop UNION ALL SELECT * FROM amt UNION ALL SELECT * FROM prod
"""

BACKDATED_TICKS_SQL = """
SELECT tickId, tickTime, late, CASE WHEN late THEN tickTime - INTERVAL 5 MINUTE ELSE tickTime END AS eventTime
FROM sale_ticks
"""

TICK_SLOTS_SQL = """
SELECT tickId, i::INTEGER AS recordIndex, CASE WHEN late THEN tickTime - INTERVAL 5 MINUTE ELSE tickTime END AS eventTime
FROM sale_ticks, unnest(range(1, numberRecords + 1)) t(i)
"""

_INTERVALS_CTE = """
w AS (
  SELECT 'shop' AS dist, NULL::BIGINT AS given, shopId AS value, seq, weight FROM shop_weights
  UNION ALL SELECT 'product', shopId, productId, seq, weight FROM product_weights
  UNION ALL SELECT 'amount', NULL, amount, seq, weight FROM amount_weights
),
c AS (
  SELECT *, sum(weight::DECIMAL(38,18)) OVER (PARTITION BY dist, given ORDER BY seq, value
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through,
         sum(weight::DECIMAL(38,18)) OVER (PARTITION BY dist, given) AS total,
         row_number() OVER (PARTITION BY dist, given ORDER BY seq DESC, value DESC) AS from_end
  FROM w
),
iv AS (
  SELECT dist, given, value, seq, weight AS raw_weight, weight / total::DOUBLE AS weight,
         (through - weight::DECIMAL(38,18))::DOUBLE / total::DOUBLE AS lo,
         CASE WHEN from_end = 1 THEN 1.0 ELSE through::DOUBLE / total::DOUBLE END AS hi
  FROM c
)
"""

WEIGHT_INTERVALS_SQL = f"""
WITH {_INTERVALS_CTE}
SELECT dist, given, value, seq, weight, lo, hi FROM iv
"""


def _uniform(name: str, key: str) -> str:
    return f"('0x' || substr(md5('42:{name}:' || {key}), 1, 8))::BIGINT / 4294967296.0"


_MATCH = "(u > lo OR (u = 0 AND lo = 0)) AND u <= hi AND raw_weight > 0"

WEIGHTED_SHOP_ASSIGNMENT_SQL = f"""
WITH {_INTERVALS_CTE},
t AS (SELECT tickId, {_uniform('shop', 'tickId')} AS u FROM sale_ticks)
SELECT t.tickId, iv.value::INTEGER AS shopId
FROM t LEFT JOIN iv ON iv.dist = 'shop' AND {_MATCH}
"""

SYNTHETIC_SALES_SQL = f"""
WITH {_INTERVALS_CTE},
slots AS (
  SELECT tickId, i::INTEGER AS recordIndex,
         CASE WHEN late THEN tickTime - INTERVAL 5 MINUTE ELSE tickTime END AS transactionTimestamp,
         {_uniform('shop', "tickId || ':' || i")} AS u_shop,
         {_uniform('product', "tickId || ':' || i")} AS u_product,
         {_uniform('amount', "tickId || ':' || i")} AS u_amount
  FROM sale_ticks, unnest(range(1, numberRecords + 1)) r(i)
),
s1 AS (SELECT s.*, iv.value AS shopId FROM slots s LEFT JOIN iv ON iv.dist = 'shop'
       AND (s.u_shop > iv.lo OR (s.u_shop = 0 AND iv.lo = 0)) AND s.u_shop <= iv.hi AND iv.raw_weight > 0),
s2 AS (SELECT s.*, iv.value AS productId FROM s1 s LEFT JOIN iv ON iv.dist = 'product' AND iv.given = s.shopId
       AND (s.u_product > iv.lo OR (s.u_product = 0 AND iv.lo = 0)) AND s.u_product <= iv.hi AND iv.raw_weight > 0),
s3 AS (SELECT s.*, iv.value AS amount FROM s2 s LEFT JOIN iv ON iv.dist = 'amount'
       AND (s.u_amount > iv.lo OR (s.u_amount = 0 AND iv.lo = 0)) AND s.u_amount <= iv.hi AND iv.raw_weight > 0)
SELECT tickId, recordIndex, transactionTimestamp, shopId::INTEGER AS shopId, productId::INTEGER AS productId,
       amount::INTEGER AS amount, p.unitPrice * amount AS totalCost
FROM s3 LEFT JOIN product_prices p USING (productId)
"""

DISTRIBUTION_CHECKS_SQL = """
WITH
shops AS (SELECT DISTINCT shopId::BIGINT AS given FROM shop_weights),
givens AS (SELECT given FROM shops UNION SELECT DISTINCT shopId FROM product_weights),
prod AS (
  SELECT 'product' AS dist, g.given, count(p.weight) AS entries, coalesce(sum(p.weight), 0.0) AS total_weight,
         count(*) FILTER (WHERE p.weight = 0) AS zero_weights, count(*) FILTER (WHERE p.weight < 0) AS negative_weights,
         count(*) FILTER (WHERE p.productId IS NOT NULL AND pr.productId IS NULL) AS unpriced,
         g.given NOT IN (SELECT given FROM shops) AS unknown_shop
  FROM givens g LEFT JOIN product_weights p ON p.shopId = g.given
  LEFT JOIN product_prices pr ON pr.productId = p.productId
  GROUP BY g.given
),
single AS (
  SELECT 'shop' AS dist, NULL::BIGINT AS given, count(*) AS entries, sum(weight) AS total_weight,
         count(*) FILTER (WHERE weight = 0) AS zero_weights, count(*) FILTER (WHERE weight < 0) AS negative_weights,
         0 AS unpriced, false AS unknown_shop FROM shop_weights
  UNION ALL
  SELECT 'amount', NULL, count(*), sum(weight), count(*) FILTER (WHERE weight = 0), count(*) FILTER (WHERE weight < 0),
         0, false FROM amount_weights
),
a AS (SELECT * FROM single UNION ALL SELECT * FROM prod)
SELECT *, entries > 0 AND total_weight > 0 AND negative_weights = 0 AND unpriced = 0 AND NOT unknown_shop AS ok FROM a
"""


def ntz_bucket_sql(expr: str, step_us: int) -> str:
    us = f"epoch_us({expr})"
    return f"make_timestamp(({us}) - ((({us}) % {step_us}) + {step_us}) % {step_us})"


EVENT_SALES_CTE = """
sales AS (
  SELECT event_id, date_trunc('milliseconds', ts) AS transactionTimestamp, CAST(user_id % 2 + 1 AS INT) AS shopId,
         CAST(event_id % 4 + 1 AS INT) AS productId, CAST(event_id % 3 + 1 AS INT) AS amount, value AS totalCost
  FROM events
)
"""

EVENTS_MINUTE_REVENUE_SQL = f"""
WITH {EVENT_SALES_CTE}
SELECT {ntz_bucket_sql('transactionTimestamp', 60_000_000)} AS window_start,
       {ntz_bucket_sql('transactionTimestamp', 60_000_000)} + INTERVAL 1 MINUTE AS window_end, shopId,
       CAST(sum(CAST(totalCost AS DECIMAL(18,2))) AS DOUBLE) AS total_cost, count(*) AS txn_count
FROM sales WHERE transactionTimestamp IS NOT NULL GROUP BY ALL
"""

EVENTS_HOUR_REVENUE_SQL = f"""
WITH {EVENT_SALES_CTE}
SELECT {ntz_bucket_sql('transactionTimestamp', 3_600_000_000)} AS window_start,
       {ntz_bucket_sql('transactionTimestamp', 3_600_000_000)} + INTERVAL 1 HOUR AS window_end, shopId,
       CAST(sum(CAST(totalCost AS DECIMAL(18,2))) AS DOUBLE) AS total_cost, count(*) AS txn_count
FROM sales WHERE transactionTimestamp IS NOT NULL GROUP BY ALL
"""

EVENT_SALES_AS_INSTANTS_SQL = f"""
WITH {EVENT_SALES_CTE}
SELECT event_id, timezone('UTC', transactionTimestamp) AS transactionTimestamp,
       shopId, productId, amount, totalCost
FROM sales
"""

PRICED_LINEITEMS_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, p_retailprice AS unit_price,
       p_retailprice * l_quantity AS line_total
FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
"""
