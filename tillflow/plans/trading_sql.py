"""Expected-result SQL (DuckDB dialect) for the jobs in :mod:`tillflow.plans.trading`."""

from __future__ import annotations

from tillflow.plans.message_log_sql import DECODED_SALE_MESSAGES_CTE

TRADING_SESSIONS_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
steps AS (
  SELECT shopId, transactionTimestamp AS sold, totalCost,
         coalesce(transactionTimestamp - lag(transactionTimestamp) OVER shop > INTERVAL 30 MINUTE, true) AS opens
  FROM sales WINDOW shop AS (PARTITION BY shopId ORDER BY transactionTimestamp)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY shopId ORDER BY sold) AS n FROM steps),
sessions AS (
  SELECT shopId, min(sold) AS session_start, max(sold) AS session_end, sum(totalCost) AS total_cost,
         count(*) AS txn_count
  FROM numbered GROUP BY shopId, n
)
SELECT *, lead(session_start) OVER (PARTITION BY shopId ORDER BY session_start) AS next_start FROM sessions
"""

SHOP_HOUR_AGAINST_USUAL_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
span AS (SELECT date_trunc('hour', min(timestamp)) AS first, date_trunc('hour', max(timestamp)) AS last
         FROM sale_messages WHERE topic = 'shops_records'),
sold AS (SELECT shopId, date_trunc('hour', transactionTimestamp) AS hour,
                coalesce(sum(totalCost), 0) AS revenue, count(*) AS n FROM sales GROUP BY ALL),
calendar AS (SELECT shopId, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour
             FROM span, (SELECT DISTINCT shopId FROM sold)),
history AS (
  SELECT c.shopId, c.hour, count(*) AS weeks, sum(coalesce(s.revenue, 0)) / count(*) AS usual, count(s.n) AS active
  FROM calendar c, span, (SELECT unnest([7, 14, 21]) AS back) LEFT JOIN sold s
    ON s.shopId IS NOT DISTINCT FROM c.shopId AND s.hour = c.hour - to_days(back)
  WHERE c.hour - to_days(back) >= first GROUP BY ALL
)
SELECT c.shopId, c.hour, coalesce(s.revenue, 0) AS revenue, coalesce(s.n, 0) AS txn_count,
       coalesce(h.weeks, 0) AS weeks, h.usual AS usual_revenue
FROM calendar c
LEFT JOIN sold s ON s.shopId IS NOT DISTINCT FROM c.shopId AND s.hour = c.hour
LEFT JOIN history h ON h.shopId IS NOT DISTINCT FROM c.shopId AND h.hour = c.hour
WHERE s.n IS NOT NULL OR h.active > 0
"""

OBSERVED_DISTRIBUTIONS_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
whole AS (SELECT shopId, productId, amount,
                 round(CAST(CAST(totalCost AS VARCHAR) AS DECIMAL(38,18)) / amount, 2) AS price
          FROM dec WHERE amount >= 1 AND shopId + productId + totalCost IS NOT NULL),
prices AS (SELECT productId, price, count(*) AS n FROM whole GROUP BY ALL)
SELECT 'shop' AS dist, NULL::BIGINT AS given, shopId::BIGINT AS value, count(*) / sum(count(*)) OVER () AS number
FROM whole GROUP BY shopId
UNION ALL
SELECT 'amount', NULL, amount, count(*) / sum(count(*)) OVER () FROM whole GROUP BY amount
UNION ALL
SELECT 'product', shopId, productId, count(*) / sum(count(*)) OVER (PARTITION BY shopId)
FROM whole GROUP BY shopId, productId
UNION ALL
SELECT 'price', NULL, productId, CAST(price AS DOUBLE) FROM prices
QUALIFY row_number() OVER (PARTITION BY productId ORDER BY n DESC, price) = 1
"""
