"""Counts of messages per kind and minute, on the audit topic and on any other."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for
from tillflow.functions.codec import decode_fields
from tillflow.plans import message_log_sql, streams
from tillflow.sources.messages import SALE_TOPIC
from tillflow.sources.tables import AUDIT_EVENT_SCHEMA, SALE_RECORD_SCHEMA


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_audit_events_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    counts = streams.audit_event_minute_counts_stream(spark, tables)
    expected = duck_rows(duck_for(tables), message_log_sql.AUDIT_EVENTS_BY_MINUTE_SQL, counts.columns)
    assert expected
    assert_same_rows(spark_rows(counts), expected)


def test_sales_counted_like_the_revenue_job(spark, sf0001, tmp_path):
    _, table = streams.run_event_counts(streams.message_stream(spark, sf0001), str(tmp_path), SALE_TOPIC,
                                        SALE_RECORD_SCHEMA, "transactionTimestamp", "shopId")
    columns = ["window_start", "shopId", "txn_count"]
    expected = duck_rows(duck_for(sf0001), message_log_sql.SHOP_MINUTE_REVENUE_SQL, columns)
    counts = spark.read.parquet(table).withColumnRenamed("event_count", "txn_count")
    assert_same_rows(spark_rows(counts, columns), expected)


def test_only_json_strings_are_strings(spark):
    # Payloads made up for the test.
    time = '"at": "2024-01-01 00:00:05"'
    payloads = [f'{{"event": " Void ", {time}}}', f'{{"event": 5, {time}}}', f'{{"event": {{"a": 1}}, {time}}}',
                f'{{"event": "5", {time}}}', f'{{{time}}}', f'{{"event": "void", {time}}} junk', None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "n int, value string")
    wanted = T.StructType([AUDIT_EVENT_SCHEMA["event"], AUDIT_EVENT_SCHEMA["at"]])
    found = spark_rows(decode_fields(rows, wanted, keep=("n",)).orderBy("n"), ["event", "at"])
    at = dt.datetime(2024, 1, 1, 0, 0, 5)
    assert [event for event, _ in found] == [" Void ", None, None, "5", None, None, None]
    assert [time is not None for _, time in found] == [True] * 5 + [False] * 2
    assert {time for _, time in found[:5]} == {at}
