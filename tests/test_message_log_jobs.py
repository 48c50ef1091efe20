"""Message-log jobs against their expected-result SQL in DuckDB, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for
from tillflow.plans import message_log as ml
from tillflow.plans import message_log_sql as sql

CASES = [
    # job, expected-result SQL, columns, key columns
    (ml.read_sale_topic, sql.SALE_TOPIC_SQL,
     ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"], ["partition", "offset"]),
    (ml.message_payload_text, sql.MESSAGE_PAYLOAD_TEXT_SQL, ["partition", "offset", "value"], ["partition", "offset"]),
    (ml.decode_sale_messages, sql.DECODED_SALE_MESSAGES_SQL,
     ["partition", "offset", "transactionTimestamp", "shopId", "productId", "amount", "totalCost"],
     ["partition", "offset"]),
    (ml.quarantine_bad_messages, sql.QUARANTINED_MESSAGES_SQL,
     ["partition", "offset", "timestamp", "reason", "raw"], ["partition", "offset"]),
    (ml.decode_quality_summary, sql.DECODE_QUALITY_BY_PARTITION_HOUR_SQL,
     ["partition", "hour", "rows", "messages", "repeated_rows", "null_value", "not_object", "bad_timestamp",
      "null_shop", "null_cost", "valid"], ["partition", "hour"]),
    (ml.payload_field_audit, sql.PAYLOAD_FIELD_COUNTS_SQL, ["field", "messages", "in_schema"], ["field"]),
    (ml.dedup_replayed_messages, sql.UNIQUE_LOG_MESSAGES_SQL,
     ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"], ["topic", "partition", "offset"]),
    (ml.duplicate_payload_report, sql.REPEATED_PAYLOADS_SQL,
     ["payload", "copies", "first_seen", "last_seen", "partitions"], ["payload"]),
    (ml.offset_coverage_report, sql.OFFSET_COVERAGE_SQL,
     ["topic", "partition", "min_offset", "max_offset", "messages", "rows", "missing", "first_time", "last_time"],
     ["topic", "partition"]),
    (ml.shop_minute_revenue_backfill, sql.SHOP_MINUTE_REVENUE_SQL,
     ["window_start", "window_end", "shopId", "total_cost", "txn_count"], ["window_start", "shopId"]),
    (ml.shop_hour_totals, sql.SHOP_HOUR_REVENUE_SQL,
     ["window_start", "window_end", "shopId", "total_cost", "txn_count"], ["window_start", "shopId"]),
    (ml.shop_day_totals, sql.SHOP_DAY_REVENUE_SQL,
     ["window_start", "window_end", "shopId", "total_cost", "txn_count"], ["window_start", "shopId"]),
    (ml.product_minute_totals, sql.PRODUCT_MINUTE_REVENUE_SQL,
     ["window_start", "window_end", "productId", "total_cost", "txn_count"], ["window_start", "productId"]),
    (ml.all_shops_minute_totals, sql.ALL_SHOPS_MINUTE_REVENUE_SQL,
     ["window_start", "window_end", "total_cost", "txn_count"], ["window_start"]),
    (ml.shop_minute_units, sql.SHOP_MINUTE_UNITS_SQL,
     ["window_start", "window_end", "shopId", "units", "txn_count"], ["window_start", "shopId"]),
    (ml.sliding_window_totals, sql.SLIDING_TEN_MINUTE_REVENUE_SQL,
     ["window_start", "window_end", "shopId", "total_cost", "txn_count"], ["window_start", "shopId"]),
    (ml.shop_minute_revenue_cents, sql.SHOP_MINUTE_REVENUE_CENTS_SQL,
     ["window_start", "window_end", "shopId", "total_cost", "txn_count"], ["window_start", "shopId"]),
    (ml.ingest_minute_totals, sql.BROKER_MINUTE_REVENUE_SQL,
     ["window_start", "window_end", "shopId", "total_cost", "messages"], ["window_start", "shopId"]),
    (ml.window_revision_counts, sql.WINDOW_REVISIONS_SQL,
     ["window_start", "window_end", "shopId", "txn_count", "revisions", "revision_cost", "last_arrival"],
     ["window_start", "shopId"]),
    (ml.assign_minute_window, sql.MINUTE_WINDOW_OF_SALE_SQL,
     ["partition", "offset", "transactionTimestamp", "window_start", "window_end"], ["partition", "offset"]),
    (ml.price_decoded_sales, sql.PRICED_SALE_MESSAGES_SQL,
     ["partition", "offset", "shopId", "productId", "amount", "totalCost", "unitPrice", "expectedCost"],
     ["partition", "offset"]),
    (ml.cost_mismatch_report, sql.COST_MISMATCHES_SQL,
     ["partition", "offset", "shopId", "productId", "amount", "totalCost", "expectedCost", "difference"],
     ["partition", "offset"]),
    (ml.late_row_audit, sql.LATE_ROW_AUDIT_SQL,
     ["partition", "offset", "timestamp", "transactionTimestamp", "window_end", "watermark", "late"],
     ["partition", "offset"]),
    (ml.late_row_summary, sql.LATE_ROWS_BY_SHOP_HOUR_SQL,
     ["shopId", "hour", "messages", "late_messages", "late_cost", "max_behind_s"], ["shopId", "hour"]),
    (ml.watermark_timeline, sql.WATERMARK_BY_BROKER_MINUTE_SQL,
     ["minute", "arrivals", "max_event_time", "watermark", "late_arrivals"], ["minute"]),
    (ml.watermark_delay_coverage, sql.LATE_SHARE_BY_DELAY_SQL,
     ["delay_minutes", "messages", "late_messages", "late_share"], ["delay_minutes"]),
    (ml.clock_skew_report, sql.CLOCK_SKEW_SQL,
     ["partition", "offset", "shopId", "transactionTimestamp", "timestamp", "ahead_s"], ["partition", "offset"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,expected,columns,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder_name, job, expected, columns, keys):
    import os
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    con = duck_for(folder)
    got = spark_rows(job(spark, folder), columns)
    want = duck_rows(con, expected, columns)
    assert_same_rows(got, want, [columns.index(k) for k in keys], label=job.__name__)
