"""Jobs on the shared event and order tables, read as sales.

``events`` rows become sales: event time is ``ts`` truncated to milliseconds,
``shopId = user_id mod 2 + 1``, ``productId = event_id mod 4 + 1``,
``amount = event_id mod 3 + 1`` and ``totalCost = value``.  Its ``ts`` is a
wall-clock ``TIMESTAMP_NTZ``; rollups keep that type, and the message path
reads it as a UTC instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.codec import SALE_FIELDS, decode_sales, sale_json
from tillflow.functions.money import sum_cents_as_double
from tillflow.functions.timecols import floor_ntz, ntz_as_utc_instant
from tillflow.operators.joins import bounded_broadcast
from tillflow.operators.rollup import bucket_totals
from tillflow.sources.tables import read_table


def events_as_sales(events: DataFrame) -> DataFrame:
    """The event table as sales; event time stays wall-clock (``TIMESTAMP_NTZ``)."""
    return events.select(
        "event_id",
        floor_ntz("ts", "1 millisecond").alias("transactionTimestamp"),
        (F.col("user_id") % 2 + 1).cast("int").alias("shopId"),
        (F.col("event_id") % 4 + 1).cast("int").alias("productId"),
        (F.col("event_id") % 3 + 1).cast("int").alias("amount"),
        F.col("value").alias("totalCost"))


def _event_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_as_sales(read_table(spark, tables_dir, "events"))


def event_revenue(sales: DataFrame, size: str) -> DataFrame:
    return bucket_totals(sales, "transactionTimestamp", size, ["shopId"],
                         [sum_cents_as_double(F.col("totalCost")).alias("total_cost"),
                          F.count(F.lit(1)).alias("txn_count")], ntz=True)


def events_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shop per-minute revenue (exact cents, as a double) on the event table."""
    return event_revenue(_event_sales(spark, tables_dir), "1 minute")


def events_hour_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shop per-hour revenue (exact cents, as a double) on the event table."""
    return event_revenue(_event_sales(spark, tables_dir), "1 hour")


def events_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events as sales, encoded as sale JSON and decoded back: the consumer's message path."""
    sales = _event_sales(spark, tables_dir).withColumn(
        "transactionTimestamp", ntz_as_utc_instant("transactionTimestamp"))
    encoded = sales.select("event_id", sale_json().alias("value"))
    return decode_sales(encoded, "value", keep=("event_id",)).select("event_id", *SALE_FIELDS)


def price_lineitems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the part's retail price and the line total (price times quantity)."""
    lines = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    parts = bounded_broadcast(read_table(spark, tables_dir, "part")
                              .select(F.col("p_partkey"), F.col("p_retailprice").alias("unit_price")))
    joined = lines.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left")
    return joined.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "unit_price",
                         (F.col("unit_price") * F.col("l_quantity")).alias("line_total"))
