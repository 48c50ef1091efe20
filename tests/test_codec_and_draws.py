"""Decode edge cases, the encode/decode round trip, and properties of the weighted draws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillflow.functions.codec import SALE_FIELDS, decode_sales, decode_sales_with_outcome, sale_json

UTC = dt.timezone.utc

# Made-up payloads covering each decode rule; the last column is the expected decode.
CASES = [
    ('{\n  "transactionTimestamp" : "2019-03-26 08:50:30.174",\n  "shopId" : 1,\n  "productId" : 2,\n'
     '  "amount" : 1,\n  "totalCost" : 40.0\n}', (dt.datetime(2019, 3, 26, 8, 50, 30, 174000), 1, 2, 1, 40.0)),
    ("not json", (None,) * 5),
    ("{}", (None,) * 5),
    (None, (None,) * 5),
    ("null", (None,) * 5),
    ('[{"shopId": 1}]', (None,) * 5),
    ('{"transactionTimestamp":"2026-03-23 12:43:39.555","shopId":1,"p', (None,) * 5),
    ('{"transactionTimestamp":"nope","shopId":3,"totalCost":1.5}', (None, 3, None, None, 1.5)),
    ('{"transactionTimestamp":"","shopId":3}', (None, 3, None, None, None)),
    ('{"transactionTimestamp":1553590230,"shopId":1,"totalCost":5}',
     (dt.datetime(2019, 3, 26, 8, 50, 30), 1, None, None, 5.0)),
    ('{"transactionTimestamp":"1553590230"}', (None,) * 5),
    ('{"transactionTimestamp":"2019-03-26 08:50:30","shopid":7,"shopId":null,"amount":-2}',
     (dt.datetime(2019, 3, 26, 8, 50, 30), None, None, -2, None)),
    ('{"transactionTimestamp":"2019-03-26 08:50:30.1","shopId":"x","productId":2.5,"amount":3000000000,'
     '"totalCost":"NaN","note":"é京"}', (dt.datetime(2019, 3, 26, 8, 50, 30, 100000), None, None, None, None)),
    ('{"transactionTimestamp":"2019-02-30 10:00:00"}', (None,) * 5),
    ('{"transactionTimestamp":"1969-12-31 23:59:59.999999","shopId":1}',
     (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), 1, None, None, None)),
    ('  \n {"transactionTimestamp": "2019-03-26 08:51:00.000" , "totalCost" : 40 } \n ',
     (dt.datetime(2019, 3, 26, 8, 51), None, None, None, 40.0)),
]


def _naive(ts):
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_decode_edge_cases(spark):
    df = spark.createDataFrame([(i, None if v is None else v.encode()) for i, (v, _) in enumerate(CASES)],
                               "i int, value binary")
    got = {r.i: r for r in decode_sales(df, "value", keep=("i",)).collect()}
    for i, (_, want) in enumerate(CASES):
        row = got[i]
        assert (_naive(row.transactionTimestamp), row.shopId, row.productId, row.amount, row.totalCost) == want, i


def test_decode_outcomes(spark):
    df = spark.createDataFrame([(None,), (b"not json",), (b"{}",), (b'{"transactionTimestamp":"nope"}',),
                                (b'{"transactionTimestamp":"2019-03-26 08:50:30"}',)], "value binary")
    outcomes = [r.outcome for r in decode_sales_with_outcome(df).collect()]
    assert sorted(outcomes) == sorted(["null_value", "not_object", "bad_timestamp", "bad_timestamp", "readable"])


def test_session_time_zone_does_not_change_decoding_or_windows(spark):
    from tillflow.functions.timecols import floor_time
    df = spark.createDataFrame([(b'{"transactionTimestamp":"2019-03-26 23:59:59.999"}',)], "value binary")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = decode_sales(df).select(F.unix_micros("transactionTimestamp").alias("us"),
                                      F.unix_micros(floor_time("transactionTimestamp", "1 day")).alias("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.us == 1553644799999000
    assert row.day == 1553558400000000


def test_encode_then_decode_gives_rows_back(spark, odd):
    records = spark.read.parquet(f"{odd}/sale_records.parquet")
    encoded = records.select(*SALE_FIELDS, sale_json().alias("json"))
    back = decode_sales(encoded, "json", keep=SALE_FIELDS).toDF(
        *[f"in_{c}" for c in SALE_FIELDS], *SALE_FIELDS)
    truncated = F.timestamp_millis(F.floor(F.unix_micros("in_transactionTimestamp") / 1000).cast("bigint"))
    same = [truncated.eqNullSafe(F.col("transactionTimestamp"))]
    same += [F.col(f"in_{c}").eqNullSafe(F.col(c)) for c in SALE_FIELDS[1:]]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    assert back.filter(~cond).count() == 0
    assert back.count() == records.count()


def test_encoded_time_is_utc_millisecond_text(spark):
    t = dt.datetime(2019, 3, 26, 8, 50, 30, 174000, tzinfo=UTC)
    df = spark.createDataFrame([(t, 1, 2, 1, 40.0)], "transactionTimestamp timestamp, shopId int, productId int, "
                                                     "amount int, totalCost double")
    text = df.select(sale_json().alias("j")).first().j
    assert '"transactionTimestamp":"2019-03-26 08:50:30.174"' in text


def test_draws_do_not_depend_on_partitioning(spark, sf0001):
    from tillflow.plans import producer
    a = producer.synthetic_sale_records(spark, sf0001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = producer.synthetic_sale_records(spark, sf0001)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _within_bound(observed, n, w):
    return abs(observed / n - w) <= 5 * math.sqrt(w * (1 - w) / n) + 1 / n


def test_weighted_shop_shares_match_weights(spark, sf001):
    from tillflow.plans import producer
    drawn = producer.weighted_shop_assignment(spark, sf001)
    weights = spark.read.parquet(f"{sf001}/shop_weights.parquet")
    total = weights.agg(F.sum("weight")).first()[0]
    counts = {r.shopId: r["count"] for r in drawn.groupBy("shopId").count().collect()}
    n = drawn.count()
    assert None not in counts
    for r in weights.collect():
        w = r.weight / total
        if r.weight == 0:
            assert r.shopId not in counts
        assert _within_bound(counts.get(r.shopId, 0), n, w), r.shopId


def test_conditional_products_follow_their_shop(spark, sf001):
    from tillflow.plans import records
    drawn = records.conditional_product_assignment(spark, sf001)
    pw = spark.read.parquet(f"{sf001}/product_weights.parquet")
    assert drawn.count() == spark.read.parquet(f"{sf001}/sale_records.parquet").count()
    # every drawn product is declared for its shop with positive weight
    bad = drawn.filter(F.col("productId").isNotNull()).join(
        pw.filter("weight > 0").select(F.col("shopId").cast("int").alias("shopId"),
                                       F.col("productId").cast("int").alias("productId")),
        ["shopId", "productId"], "left_anti")
    assert bad.count() == 0
    shop1 = drawn.filter("shopId = 1")
    n = shop1.count()
    counts = {r.productId: r["count"] for r in shop1.groupBy("productId").count().collect()}
    rows = pw.filter("shopId = 1").collect()
    total = sum(r.weight for r in rows)
    for r in rows:
        assert _within_bound(counts.get(r.productId, 0), n, r.weight / total), r.productId


def test_strict_pricing_fails_on_unlisted_product(spark):
    import pytest
    from tillflow.operators.pricing import with_unit_price
    sales = spark.createDataFrame([(1, 2), (99, 1), (None, 1)], "productId int, amount int")
    prices = spark.createDataFrame([(1, 9.99)], "productId bigint, unitPrice double")
    lenient = {r.productId: r.unitPrice for r in with_unit_price(sales, prices).collect()}
    assert lenient == {1: 9.99, 99: None, None: None}
    with pytest.raises(Exception):
        with_unit_price(sales, prices, strict=True).collect()


def test_flagship_plan_shape(spark, sf0001):
    from tillflow.plans import message_log
    plan = message_log.shop_minute_revenue(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    scan = message_log.shop_minute_revenue(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shops_records)]" in scan
    assert scan.count("from_json(StructField(v,StructType(StructField(transactionTimestamp,StringType,true),") == 1


# Made up for the test: payloads that begin with a sale but are not one complete JSON object.
@pytest.mark.parametrize("change", [
    lambda sale: sale + " junk", lambda sale: sale + sale, lambda sale: sale + "}",
    lambda sale: sale.replace('"', "'"), lambda sale: sale.replace("40.0", "NaN")])
def test_incomplete_objects_are_not_sales(spark, change):
    sale = '{"transactionTimestamp":"2026-03-02 10:00:00.000","shopId":1,"productId":2,"amount":1,"totalCost":40.0}'
    rows = spark.createDataFrame([(sale,), (change(sale),)], "value string")
    good, bad = decode_sales_with_outcome(rows, "value").collect()
    assert good.outcome == "readable" and good.totalCost == 40.0
    assert bad.outcome == "not_object" and not any(bad[c] is not None for c in SALE_FIELDS)
