"""Every named job by name, for the command line and for callers that pick jobs at run time."""

from __future__ import annotations

from tillflow.plans import events, message_log, producer, records, streams

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (message_log, ["shop_minute_revenue_backfill", "shop_minute_revenue", "shop_hour_totals", "shop_day_totals",
                       "product_minute_totals", "shop_minute_units", "all_shops_minute_totals",
                       "sliding_window_totals", "shop_minute_revenue_cents", "ingest_minute_totals",
                       "window_revision_counts", "assign_minute_window", "read_sale_topic", "message_payload_text",
                       "decode_sale_messages", "quarantine_bad_messages", "decode_quality_summary",
                       "payload_field_audit", "dedup_replayed_messages", "duplicate_payload_report",
                       "offset_coverage_report", "clean_sale_topic", "price_decoded_sales", "cost_mismatch_report",
                       "late_row_audit", "late_row_summary", "watermark_timeline", "watermark_delay_coverage",
                       "clock_skew_report", "event_lag_quantiles"]),
        (records, ["record_minute_totals", "price_sale_records", "unpriced_sale_records", "dedup_sale_records",
                   "sale_record_validation", "encode_sale_json", "publish_sale_records",
                   "conditional_product_assignment", "observed_vs_declared_weights"]),
        (producer, ["backdate_late_ticks", "tick_record_slots", "weight_intervals", "weighted_shop_assignment",
                    "distribution_validation", "synthetic_sale_records", "sale_message_producer"]),
        (events, ["events_minute_totals", "events_hour_totals", "events_json_roundtrip", "price_lineitems"]),
        (streams, ["shop_minute_revenue_stream", "console_preview",
                   "minute_totals_merge_stream", "backfill_records_into_totals", "stream_decode_to_table",
                   "stream_dedup_messages", "file_stream_record_totals", "stream_sale_message_producer"]),
    ]
    for name in names
}
