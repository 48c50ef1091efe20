"""Sessions, unusual hours and observed distributions against SQL, and small cases made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for
from tillflow.operators.sessions import against_usual, trading_sessions
from tillflow.plans import producer, trading
from tillflow.plans import trading_sql as sql

CASES = [
    (trading.shop_trading_sessions, sql.TRADING_SESSIONS_SQL,
     ["shopId", "session_start", "session_end", "total_cost", "txn_count", "next_start"], ["shopId", "session_start"]),
    (trading.shop_hour_against_usual, sql.SHOP_HOUR_AGAINST_USUAL_SQL,
     ["shopId", "hour", "revenue", "txn_count", "weeks", "usual_revenue"], ["shopId", "hour"]),
    (trading.producer_tables_from_sales, sql.OBSERVED_DISTRIBUTIONS_SQL,
     ["dist", "given", "value", "number"], ["dist", "given", "value"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,expected,columns,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder_name, job, expected, columns, keys):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = spark_rows(job(spark, folder), columns)
    assert_same_rows(got, duck_rows(duck_for(folder), expected, columns), [columns.index(k) for k in keys],
                     label=job.__name__)


def _sales(spark, rows):
    return spark.createDataFrame(rows, "at string, shopId int, totalCost double").select(
        F.to_timestamp("at").alias("transactionTimestamp"), "shopId", "totalCost")


def test_a_break_of_exactly_the_gap_does_not_end_a_session(spark):
    sales = _sales(spark, [
        ("2026-03-01 23:50:00", 1, 1.0), ("2026-03-02 00:20:00", 1, None), ("2026-03-02 00:50:00.001", 1, None),
        ("2026-03-01 23:50:00", None, 2.0), (None, 1, 9.0)])
    got = {(r.shopId, r.session_start.minute, r.total_cost, r.txn_count, r.next_start is None)
           for r in trading_sessions(sales).collect()}
    assert got == {(1, 50, 1.0, 2, False), (1, 50, None, 1, True), (None, 50, 2.0, 1, True)}


def test_silent_hours_are_listed_where_the_shop_sold_before(spark):
    hourly = _sales(spark, [("2026-03-01 08:00:00", 1, 6.0), ("2026-03-15 08:00:00", 1, None)]).select(
        F.col("transactionTimestamp").alias("window_start"), "shopId", F.col("totalCost").alias("total_cost"),
        F.lit(2).cast("long").alias("txn_count"))
    first, last = (F.to_timestamp(F.lit(t)) for t in ("2026-03-01 00:00:00", "2026-03-16 00:00:00"))
    got = sorted((r.hour.day, r.revenue, r.txn_count, r.weeks, r.usual_revenue)
                 for r in against_usual(hourly, first, last).collect())
    assert got == [(1, 6.0, 2, 0, None), (8, 0.0, 0, 1, 6.0), (15, 0.0, 2, 2, 3.0)]


def test_usual_price_is_the_lowest_of_the_most_frequent(spark):
    rows = [(1, 7, 2, 0.69), (1, 7, 1, 0.34), (1, 7, 1, 5.0), (1, 8, 3, 1e300), (1, 8, 0, 1.0), (None, 8, 1, 1.0)]
    sales = spark.createDataFrame(rows, "shopId int, productId int, amount int, totalCost double")
    observed = {(r.dist, r.value): r.number for r in trading.observed_distributions(sales).collect()}
    assert observed["price", 7] == 0.34
    assert observed["shop", 1] == 1.0 and observed["product", 7] == 0.75
    prices = sales.where("amount = 2").select(trading.unit_price_of_sale().alias("price")).collect()
    assert [r.price for r in prices] == [0.35]


def test_producer_can_draw_from_derived_tables(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "derived-producer")
    trading.producer_tables_from_sales(spark, sf0001, folder)
    spark.read.parquet(f"{sf0001}/sale_ticks.parquet").write.parquet(f"{folder}/sale_ticks.parquet")
    sales = producer.synthetic_sale_records(spark, folder)
    asked = spark.read.parquet(f"{folder}/sale_ticks.parquet").agg(F.sum("numberRecords")).first()[0]
    assert sales.count() == asked
    assert sales.where("shopId IS NULL OR productId IS NULL OR amount IS NULL OR totalCost IS NULL").count() == 0
