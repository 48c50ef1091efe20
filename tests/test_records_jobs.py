"""Sale-export, producer and shared-event jobs against their expected-result SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for
from tillflow.plans import events, producer, records
from tillflow.plans import records_sql as sql

SALE = ["transactionTimestamp", "shopId", "productId", "amount", "totalCost"]
TOTALS = ["window_start", "window_end", "shopId", "total_cost", "txn_count"]

CASES = [
    (records.record_minute_totals, sql.RECORD_MINUTE_REVENUE_SQL, TOTALS, ["window_start", "shopId"]),
    (records.price_sale_records, sql.PRICED_SALE_RECORDS_SQL, SALE + ["unitPrice", "lineTotal"], None),
    (records.unpriced_sale_records, sql.UNPRICED_PRODUCTS_SQL,
     ["productId", "sale_rows", "shops", "first_time", "last_time"], ["productId"]),
    (records.dedup_sale_records, sql.DISTINCT_SALE_RECORDS_SQL, SALE + ["copies"], None),
    (records.sale_record_validation, sql.RECORD_PROBLEM_COUNTS_SQL, ["problem", "rows", "share"], ["problem"]),
    (records.observed_vs_declared_weights, sql.OBSERVED_VS_DECLARED_SQL,
     ["dist", "given", "value", "observed", "expected"], ["dist", "given", "value"]),
    (producer.backdate_late_ticks, sql.BACKDATED_TICKS_SQL, ["tickId", "tickTime", "late", "eventTime"], ["tickId"]),
    (producer.tick_record_slots, sql.TICK_SLOTS_SQL, ["tickId", "recordIndex", "eventTime"], ["tickId", "recordIndex"]),
    (producer.weight_intervals, sql.WEIGHT_INTERVALS_SQL,
     ["dist", "given", "value", "seq", "weight", "lo", "hi"], ["dist", "given", "value"]),
    (producer.weighted_shop_assignment, sql.WEIGHTED_SHOP_ASSIGNMENT_SQL, ["tickId", "shopId"], ["tickId"]),
    (producer.synthetic_sale_records, sql.SYNTHETIC_SALES_SQL,
     ["tickId", "recordIndex", "transactionTimestamp", "shopId", "productId", "amount", "totalCost"],
     ["tickId", "recordIndex"]),
    (producer.distribution_validation, sql.DISTRIBUTION_CHECKS_SQL,
     ["dist", "given", "entries", "total_weight", "zero_weights", "negative_weights", "unpriced", "unknown_shop", "ok"],
     ["dist", "given"]),
    (events.events_minute_totals, sql.EVENTS_MINUTE_REVENUE_SQL, TOTALS, ["window_start", "shopId"]),
    (events.events_hour_totals, sql.EVENTS_HOUR_REVENUE_SQL, TOTALS, ["window_start", "shopId"]),
    (events.events_json_roundtrip, sql.EVENT_SALES_AS_INSTANTS_SQL, ["event_id"] + SALE, None),
    (events.price_lineitems, sql.PRICED_LINEITEMS_SQL,
     ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "unit_price", "line_total"], None),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,expected,columns,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder_name, job, expected, columns, keys):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    con = duck_for(folder)
    got = spark_rows(job(spark, folder), columns)
    want = duck_rows(con, expected, columns)
    assert_same_rows(got, want, [columns.index(k) for k in keys] if keys else None, label=job.__name__)
