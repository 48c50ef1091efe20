"""Expected-result SQL (DuckDB dialect) for the message-log jobs.

Each constant states what one job returns, over views named after the tables
(``sale_messages``, ``product_prices``).  The tests run them in DuckDB and
compare with the Spark jobs.  The decode rules are restated with DuckDB's own
JSON functions, so the comparison checks the codec as well as the rollups.
"""

# Accepted event-time text (anchored by regexp_full_match).
_TIME_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _int_field(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string(j, '$.{name}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(json_extract_string(j, '$.{name}') AS INTEGER) END AS {name}")


def _bucket(expr: str, step_us: int) -> str:
    us = f"epoch_us({expr})"
    return f"to_timestamp((({us}) - ((({us}) % {step_us}) + {step_us}) % {step_us}) // 1000000)"


# Every sale message once, decoded; columns partition, offset, timestamp, value, t (text),
# is_obj, and the five sale fields.
DECODED_SALE_MESSAGES_CTE = f"""
msg AS (
  SELECT "partition", "offset", min(timestamp) AS timestamp, min(value) AS value
  FROM sale_messages WHERE topic = 'shops_records'
  GROUP BY "partition", "offset"
),
txt AS (SELECT *, decode(value) AS t FROM msg),
valid AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM txt),
obj AS (SELECT *, coalesce(json_type(vt) = 'OBJECT', false) AS is_obj,
               CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS j FROM valid),
dec AS (
  SELECT "partition", "offset", timestamp, value, t, is_obj, j,
    CASE
      WHEN json_type(j, '$.transactionTimestamp') = 'VARCHAR'
       AND regexp_full_match(json_extract_string(j, '$.transactionTimestamp'), '{_TIME_TEXT}')
        THEN TRY_CAST(json_extract_string(j, '$.transactionTimestamp') || '+00' AS TIMESTAMPTZ)
      WHEN json_type(j, '$.transactionTimestamp') IN ('BIGINT', 'UBIGINT')
        THEN to_timestamp(TRY_CAST(json_extract_string(j, '$.transactionTimestamp') AS BIGINT))
    END AS transactionTimestamp,
    {_int_field('shopId')},
    {_int_field('productId')},
    {_int_field('amount')},
    CASE WHEN json_type(j, '$.totalCost') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
      THEN CAST(json_extract_string(j, '$.totalCost') AS DOUBLE) END AS totalCost
  FROM obj
),
sales AS (SELECT * FROM dec WHERE transactionTimestamp IS NOT NULL)
"""

DECODED_SALE_MESSAGES_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT "partition", "offset", transactionTimestamp, shopId, productId, amount, totalCost FROM dec
"""

SALE_TOPIC_SQL = """
SELECT min(key) AS key, min(value) AS value, 'shops_records' AS topic, "partition", "offset",
       min(timestamp) AS timestamp, min(timestampType) AS timestampType
FROM sale_messages WHERE topic = 'shops_records' GROUP BY "partition", "offset"
"""

MESSAGE_PAYLOAD_TEXT_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT "partition", "offset", t AS value FROM dec
"""

QUARANTINED_MESSAGES_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT "partition", "offset", timestamp,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_obj THEN 'not_object' ELSE 'bad_timestamp' END AS reason,
       t AS raw
FROM dec WHERE transactionTimestamp IS NULL
"""

DECODE_QUALITY_BY_PARTITION_HOUR_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
copies AS (
  SELECT "partition", "offset", count(*) AS n FROM sale_messages WHERE topic = 'shops_records'
  GROUP BY ALL
)
SELECT d."partition", {_bucket('d.timestamp', 3_600_000_000)} AS hour,
       sum(c.n)::BIGINT AS rows, count(*) AS messages, (sum(c.n) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE d.value IS NULL) AS null_value,
       count(*) FILTER (WHERE d.value IS NOT NULL AND NOT d.is_obj) AS not_object,
       count(*) FILTER (WHERE d.is_obj AND d.transactionTimestamp IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE d.transactionTimestamp IS NOT NULL AND d.shopId IS NULL) AS null_shop,
       count(*) FILTER (WHERE d.transactionTimestamp IS NOT NULL AND d.totalCost IS NULL) AS null_cost,
       count(*) FILTER (WHERE d.transactionTimestamp IS NOT NULL AND d.shopId IS NOT NULL
                        AND d.productId IS NOT NULL AND d.amount IS NOT NULL AND d.totalCost IS NOT NULL) AS valid
FROM dec d JOIN copies c USING ("partition", "offset")
GROUP BY ALL
"""

PAYLOAD_FIELD_COUNTS_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
fields AS (SELECT DISTINCT "partition", "offset", unnest(json_keys(j)) AS field FROM dec WHERE is_obj)
SELECT field, count(*) AS messages,
       field IN ('transactionTimestamp', 'shopId', 'productId', 'amount', 'totalCost') AS in_schema
FROM fields GROUP BY field
"""

UNIQUE_LOG_MESSAGES_SQL = """
SELECT min(key) AS key, min(value) AS value, topic, "partition", "offset",
       min(timestamp) AS timestamp, min(timestampType) AS timestampType
FROM sale_messages GROUP BY topic, "partition", "offset"
"""

REPEATED_PAYLOADS_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT decode(value) AS payload, count(*) AS copies, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(DISTINCT "partition") AS partitions
FROM sales GROUP BY value HAVING count(*) >= 2
"""

OFFSET_COVERAGE_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS messages, count(*) AS rows,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM sale_messages GROUP BY ALL
"""

CLEAN_SALE_MESSAGES_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT "partition" AS source_partition, "offset" AS source_offset, 'shops_records_clean' AS topic,
       json_object('transactionTimestamp', strftime(transactionTimestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g'),
                   'shopId', shopId, 'productId', productId, 'amount', amount, 'totalCost', totalCost)::VARCHAR AS value
FROM sales
"""


def _totals(step_us: int, keys: str, measures: str, time_col: str = "transactionTimestamp",
            source: str = "sales") -> str:
    key_sel = f"{keys}, " if keys else ""
    return f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT {_bucket(time_col, step_us)} AS window_start,
       {_bucket(time_col, step_us)} + INTERVAL ({step_us} // 1000000) SECOND AS window_end,
       {key_sel}{measures}
FROM {source} GROUP BY ALL
"""


_REVENUE = "sum(totalCost) AS total_cost, count(*) AS txn_count"

SHOP_MINUTE_REVENUE_SQL = _totals(60_000_000, "shopId", _REVENUE)
SHOP_HOUR_REVENUE_SQL = _totals(3_600_000_000, "shopId", _REVENUE)
SHOP_DAY_REVENUE_SQL = _totals(86_400_000_000, "shopId", _REVENUE)
PRODUCT_MINUTE_REVENUE_SQL = _totals(60_000_000, "productId", _REVENUE)
ALL_SHOPS_MINUTE_REVENUE_SQL = _totals(60_000_000, "", _REVENUE)
SHOP_MINUTE_UNITS_SQL = _totals(60_000_000, "shopId", "sum(amount)::BIGINT AS units, count(*) AS txn_count")
SHOP_MINUTE_REVENUE_CENTS_SQL = _totals(
    60_000_000, "shopId", "sum(CAST(totalCost AS DECIMAL(18,2)))::DECIMAL(18,2) AS total_cost, count(*) AS txn_count")
BROKER_MINUTE_REVENUE_SQL = _totals(60_000_000, "shopId", "sum(totalCost) AS total_cost, count(*) AS messages",
                                    time_col="timestamp", source="dec")

WINDOW_REVISIONS_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
w AS (SELECT *, {_bucket('transactionTimestamp', 60_000_000)} AS window_start FROM sales)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, shopId, count(*) AS txn_count,
       count(*) FILTER (WHERE timestamp >= window_start + INTERVAL 1 MINUTE) AS revisions,
       sum(totalCost) FILTER (WHERE timestamp >= window_start + INTERVAL 1 MINUTE) AS revision_cost,
       max(timestamp) AS last_arrival
FROM w GROUP BY ALL
"""

SLIDING_TEN_MINUTE_REVENUE_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
starts AS (SELECT s.*, {_bucket('transactionTimestamp', 60_000_000)} - k * INTERVAL 1 MINUTE AS window_start
           FROM sales s, range(10) r(k))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, shopId,
       sum(totalCost) AS total_cost, count(*) AS txn_count
FROM starts GROUP BY ALL
"""

MINUTE_WINDOW_OF_SALE_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT "partition", "offset", transactionTimestamp, {_bucket('transactionTimestamp', 60_000_000)} AS window_start,
       {_bucket('transactionTimestamp', 60_000_000)} + INTERVAL 1 MINUTE AS window_end
FROM sales
"""

PRICED_SALE_MESSAGES_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT s."partition", s."offset", s.shopId, s.productId, s.amount, s.totalCost, p.unitPrice,
       p.unitPrice * s.amount AS expectedCost
FROM sales s LEFT JOIN product_prices p ON s.productId = p.productId
"""

COST_MISMATCHES_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
priced AS (
  SELECT s.*, p.unitPrice * s.amount AS expectedCost
  FROM sales s JOIN product_prices p ON s.productId = p.productId
)
SELECT "partition", "offset", shopId, productId, amount, totalCost, expectedCost,
       totalCost - expectedCost AS difference
FROM priced WHERE totalCost IS NOT NULL AND expectedCost IS NOT NULL AND abs(totalCost - expectedCost) > 0.005
"""

_WATERMARKS_CTE = f"""
{DECODED_SALE_MESSAGES_CTE},
per_arrival AS (SELECT timestamp, max(transactionTimestamp) AS latest FROM sales GROUP BY timestamp),
seen AS (SELECT timestamp, max(latest) OVER (ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS seen_before FROM per_arrival),
audit AS (
  SELECT s.*, {_bucket('s.transactionTimestamp', 60_000_000)} + INTERVAL 1 MINUTE AS window_end,
         w.seen_before - INTERVAL 5 MINUTE AS watermark,
         coalesce({_bucket('s.transactionTimestamp', 60_000_000)} + INTERVAL 1 MINUTE
                  <= w.seen_before - INTERVAL 5 MINUTE, false) AS late,
         w.seen_before
  FROM sales s JOIN seen w USING (timestamp)
)
"""

LATE_ROW_AUDIT_SQL = f"""
WITH {_WATERMARKS_CTE}
SELECT "partition", "offset", timestamp, transactionTimestamp, window_end, watermark, late FROM audit
"""

LATE_ROWS_BY_SHOP_HOUR_SQL = f"""
WITH {_WATERMARKS_CTE}
SELECT shopId, {_bucket('transactionTimestamp', 3_600_000_000)} AS hour, count(*) AS messages,
       count(*) FILTER (WHERE late) AS late_messages, sum(totalCost) FILTER (WHERE late) AS late_cost,
       max((epoch_us(watermark) - epoch_us(transactionTimestamp)) / 1e6) FILTER (WHERE late) AS max_behind_s
FROM audit GROUP BY ALL
"""

WATERMARK_BY_BROKER_MINUTE_SQL = f"""
WITH {_WATERMARKS_CTE},
m AS (SELECT {_bucket('timestamp', 60_000_000)} AS minute, count(*) AS arrivals,
             count(*) FILTER (WHERE late) AS late_arrivals, max(transactionTimestamp) AS latest
      FROM audit GROUP BY 1),
r AS (SELECT minute, arrivals, late_arrivals,
             max(latest) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_event_time
      FROM m)
SELECT minute, arrivals, max_event_time, max_event_time - INTERVAL 5 MINUTE AS watermark, late_arrivals FROM r
"""

LATE_SHARE_BY_DELAY_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
per_arrival AS (SELECT timestamp, max(transactionTimestamp) AS latest FROM sales GROUP BY timestamp),
seen AS (SELECT timestamp, max(latest) OVER (ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS seen_before FROM per_arrival),
delays(delay_minutes) AS (VALUES (1), (2), (5), (10), (30), (60), (240))
SELECT d.delay_minutes::INTEGER AS delay_minutes, count(*) AS messages,
       count(*) FILTER (WHERE {_bucket('s.transactionTimestamp', 60_000_000)} + INTERVAL 1 MINUTE
                        <= w.seen_before - d.delay_minutes * INTERVAL 1 MINUTE) AS late_messages,
       late_messages / count(*) AS late_share
FROM sales s JOIN seen w USING (timestamp), delays d GROUP BY d.delay_minutes
"""

CLOCK_SKEW_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT "partition", "offset", shopId, transactionTimestamp, timestamp,
       (epoch_us(transactionTimestamp) - epoch_us(timestamp)) / 1e6 AS ahead_s
FROM sales WHERE epoch_us(transactionTimestamp) - epoch_us(timestamp) > 60000000
"""

DATABLE_SALES_WITH_ARRIVAL_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE}
SELECT "partition", "offset", timestamp, transactionTimestamp, shopId, productId, amount, totalCost FROM sales
"""

LOG_AND_EXPORT_MINUTE_REVENUE_SQL = f"""
WITH {DECODED_SALE_MESSAGES_CTE},
both_sources AS (
  SELECT transactionTimestamp, shopId, totalCost FROM sales
  UNION ALL
  SELECT transactionTimestamp, shopId, totalCost FROM sale_records WHERE transactionTimestamp IS NOT NULL
)
SELECT {_bucket('transactionTimestamp', 60_000_000)} AS window_start,
       {_bucket('transactionTimestamp', 60_000_000)} + INTERVAL 1 MINUTE AS window_end,
       shopId, sum(totalCost) AS total_cost, count(*) AS txn_count
FROM both_sources GROUP BY ALL
"""

AUDIT_EVENTS_BY_MINUTE_SQL = f"""
WITH msg AS (
  SELECT decode(min(value)) AS t FROM sale_messages WHERE topic = 'shop_audit' GROUP BY "partition", "offset"
),
obj AS (SELECT CASE WHEN json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT' THEN t END AS j FROM msg),
events AS (
  SELECT CASE WHEN json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
    CASE
      WHEN json_type(j, '$.at') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.at'), '{_TIME_TEXT}')
        THEN TRY_CAST(json_extract_string(j, '$.at') || '+00' AS TIMESTAMPTZ)
      WHEN json_type(j, '$.at') IN ('BIGINT', 'UBIGINT')
        THEN to_timestamp(TRY_CAST(json_extract_string(j, '$.at') AS BIGINT))
    END AS event_time
  FROM obj
)
SELECT {_bucket('event_time', 60_000_000)} AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, event,
       count(*) AS event_count
FROM events WHERE event_time IS NOT NULL GROUP BY ALL
"""
