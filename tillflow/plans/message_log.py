"""Jobs over the sale message log (``sale_messages``).

All of them read one topic, count each (partition, offset) once and decode
payloads with :mod:`tillflow.functions.codec`.  Rollups bucket event time into
epoch-aligned UTC windows; a null shop is its own group; costs are summed as
doubles unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.codec import SALE_FIELDS, decode_sales, payload_text, sale_json
from tillflow.functions.money import sum_cents
from tillflow.functions.timecols import duration_us, floor_time, seconds_between, shift_time
from tillflow.operators import lateness, quality
from tillflow.operators.pricing import line_total, with_unit_price
from tillflow.operators.rollup import bucket_totals, revenue_totals, sliding_totals
from tillflow.plans.storage import materialize, replace_table
from tillflow.session import table_path
from tillflow.sources.messages import (POSITION, SALE_TOPIC, classified_messages, datable_sales,
                                       decoded_messages, read_topic, select_topic,
                                       unique_messages)
from tillflow.sources.tables import read_table

CLEAN_TOPIC = "shops_records_clean"
LATE_DELAY = "5 minutes"
CANDIDATE_DELAYS_MINUTES = [1, 2, 5, 10, 30, 60, 240]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_messages")


# --- source steps ---------------------------------------------------------------------------

def read_sale_topic(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC) -> DataFrame:
    """One topic of the log from its earliest offset: each (partition, offset) once, seven columns."""
    return read_topic(_log(spark, tables_dir), topic)


def message_payload_text(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC) -> DataFrame:
    """Each sale message's value as UTF-8 text, with its log position."""
    rows = select_topic(_log(spark, tables_dir), topic)
    return rows.select(*POSITION, payload_text(F.col("value")).alias("value")).distinct()


def decode_sale_messages(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC) -> DataFrame:
    """Each sale message decoded against the five-field sale schema; bad input becomes nulls."""
    return decoded_messages(_log(spark, tables_dir), topic, carry=()).select(*POSITION, *SALE_FIELDS)


def undatable(classified: DataFrame) -> DataFrame:
    """Classified messages without a readable event time, with the reason and the payload text."""
    bad = classified.filter(F.col("transactionTimestamp").isNull())
    return bad.select(*POSITION, "timestamp", F.col("outcome").alias("reason"), "raw")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC,
                            table: str | None = None) -> DataFrame:
    """Set aside undatable sale messages in a quarantine table, with a reason."""
    path = table or table_path(spark, "sale_quarantine")
    return replace_table(undatable(classified_messages(_log(spark, tables_dir), topic)), path)


def decode_quality_summary(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC) -> DataFrame:
    """Per partition and broker hour, counts of sale messages by decode outcome."""
    return quality.decode_quality(_log(spark, tables_dir), topic)


def payload_field_audit(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC) -> DataFrame:
    """How many sale messages carry each top-level field name."""
    return quality.payload_fields(_log(spark, tables_dir), topic)


def dedup_replayed_messages(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The whole log, every topic, each (topic, partition, offset) once, stored as a table."""
    path = table or table_path(spark, "sale_messages_clean")
    return replace_table(unique_messages(_log(spark, tables_dir)), path)


def duplicate_payload_report(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC) -> DataFrame:
    """Sales resent by producers: identical payload bytes at two or more offsets."""
    repeated = quality.repeated_payloads(select_topic(_log(spark, tables_dir), topic))
    found = decode_sales(repeated, "value", keep=("value", "copies", "first_seen", "last_seen", "partitions"))
    return found.filter(F.col("transactionTimestamp").isNotNull()).select(
        payload_text(F.col("value")).alias("payload"), "copies", "first_seen", "last_seen", "partitions")


def offset_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets held, messages, repeats and gaps."""
    return quality.offset_coverage(_log(spark, tables_dir))


def clean_sale_messages(classified: DataFrame, clean_topic: str = CLEAN_TOPIC) -> DataFrame:
    """Every datable sale of the classified messages, as canonical compact JSON for ``clean_topic``."""
    sales = classified.filter(F.col("transactionTimestamp").isNotNull())
    return sales.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                        F.lit(clean_topic).alias("topic"), sale_json().alias("value"))


def clean_sale_topic(spark: SparkSession, tables_dir: str, clean_topic: str = CLEAN_TOPIC,
                     publish: str = "table", servers: str | None = None) -> DataFrame:
    """Republish every datable sale once as compact JSON and quarantine the rest.

    ``publish="kafka"`` sends the messages (keyless) to ``clean_topic``;
    ``publish="table"`` stores them as the topic's table.  Either way the
    undatable messages go to the quarantine table.  The log is decoded once.
    """
    classified = materialize(classified_messages(_log(spark, tables_dir)), "classified-messages")
    clean = clean_sale_messages(classified, clean_topic)
    replace_table(undatable(classified), table_path(spark, "sale_quarantine"))
    if publish == "kafka":
        from tillflow.sources.kafka import write_kafka_batch
        write_kafka_batch(clean.select(F.lit(None).cast("binary").alias("key"), "value", "topic"),
                          servers=servers)
        return clean
    return replace_table(clean, table_path(spark, clean_topic))


# --- rollups --------------------------------------------------------------------------------

def minute_revenue(log: DataFrame, size: str = "1 minute", keys: list[str] | None = None) -> DataFrame:
    """Revenue and transactions per key per event-time window over datable sales."""
    keys = ["shopId"] if keys is None else keys
    sales = datable_sales(log, carry=(), fields=("transactionTimestamp", *keys, "totalCost"))
    return revenue_totals(sales, size=size, keys=keys)


def shop_minute_revenue_backfill(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The consumer's result rebuilt in batch from the whole log, stored as a table (replaced on rerun)."""
    path = table or table_path(spark, "shop_minute_revenue")
    return replace_table(minute_revenue(_log(spark, tables_dir)), path)


def shop_minute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per shop per minute, without storing the result."""
    return minute_revenue(_log(spark, tables_dir))


def shop_hour_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per shop per one-hour window."""
    return minute_revenue(_log(spark, tables_dir), size="1 hour")


def shop_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per shop per UTC day."""
    return minute_revenue(_log(spark, tables_dir), size="1 day")


def product_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per product per minute."""
    return minute_revenue(_log(spark, tables_dir), keys=["productId"])


def all_shops_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per minute across all shops."""
    return minute_revenue(_log(spark, tables_dir), keys=[])


def shop_minute_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items sold and transactions per shop per minute."""
    sales = datable_sales(_log(spark, tables_dir), carry=(), fields=("transactionTimestamp", "shopId", "amount"))
    return bucket_totals(sales, "transactionTimestamp", "1 minute", ["shopId"],
                         [F.sum(F.col("amount").cast("bigint")).alias("units"),
                          F.count(F.lit(1)).alias("txn_count")])


def sliding_window_totals(spark: SparkSession, tables_dir: str, size: str = "10 minutes",
                          slide: str = "1 minute") -> DataFrame:
    """Revenue and transactions per shop over windows of ``size`` sliding by ``slide``."""
    fine = minute_revenue(_log(spark, tables_dir), size=slide)
    return sliding_totals(fine, size=size, slide=slide)


def shop_minute_revenue_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per shop per minute as exact cents (``DECIMAL(18,2)``)."""
    sales = datable_sales(_log(spark, tables_dir), carry=(), fields=("transactionTimestamp", "shopId", "totalCost"))
    return bucket_totals(sales, "transactionTimestamp", "1 minute", ["shopId"],
                         [sum_cents(F.col("totalCost")).alias("total_cost"),
                          F.count(F.lit(1)).alias("txn_count")])


def ingest_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and messages per shop per broker-time minute, undecodable messages included."""
    msgs = decoded_messages(_log(spark, tables_dir), carry=("timestamp",))
    return bucket_totals(msgs, "timestamp", "1 minute", ["shopId"],
                         [F.sum("totalCost").alias("total_cost"), F.count(F.lit(1)).alias("messages")])


def window_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and minute: sales that arrived after their window ended, and their cost."""
    sales = datable_sales(_log(spark, tables_dir), carry=("timestamp",),
                          fields=("transactionTimestamp", "shopId", "totalCost"))
    window_end = shift_time(floor_time("transactionTimestamp", "1 minute"), "1 minute")
    revised = F.col("timestamp") >= window_end
    return bucket_totals(sales, "transactionTimestamp", "1 minute", ["shopId"], [
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.when(revised, 1).otherwise(0)).cast("bigint").alias("revisions"),
        F.sum(F.when(revised, F.col("totalCost"))).alias("revision_cost"),
        F.max("timestamp").alias("last_arrival")])


def assign_minute_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each datable sale message tagged with its one-minute event-time window."""
    sales = datable_sales(_log(spark, tables_dir), carry=(), fields=("transactionTimestamp",))
    start = floor_time("transactionTimestamp", "1 minute")
    return sales.select(*POSITION, "transactionTimestamp", start.alias("window_start"),
                        shift_time(start, "1 minute").alias("window_end"))


# --- pricing --------------------------------------------------------------------------------

def priced_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = datable_sales(_log(spark, tables_dir), carry=())
    prices = read_table(spark, tables_dir, "product_prices")
    priced = with_unit_price(sales, prices)
    return priced.select(*POSITION, "shopId", "productId", "amount", "totalCost", "unitPrice",
                         line_total("unitPrice", "amount").alias("expectedCost"))


def price_decoded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded sales with the listed unit price and the expected cost."""
    return priced_messages(spark, tables_dir)


def cost_mismatch_report(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Sale messages whose cost differs from unit price times items by more than ``tolerance``."""
    priced = priced_messages(spark, tables_dir)
    diff = F.col("totalCost") - F.col("expectedCost")
    return (priced.filter(F.col("expectedCost").isNotNull() & F.col("totalCost").isNotNull()
                          & (F.abs(diff) > F.lit(tolerance)))
            .select(*POSITION, "shopId", "productId", "amount", "totalCost", "expectedCost",
                    diff.alias("difference")))


# --- lateness -------------------------------------------------------------------------------

def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datable_sales(_log(spark, tables_dir), carry=("timestamp",),
                         fields=("transactionTimestamp", "shopId", "totalCost"))


def late_row_audit(spark: SparkSession, tables_dir: str, delay: str = LATE_DELAY) -> DataFrame:
    """Each datable sale with the watermark in force at its arrival and whether it was late."""
    audited = lateness.arrival_watermarks(_arrivals(spark, tables_dir), delay)
    return audited.select(*POSITION, "timestamp", "transactionTimestamp", "window_end", "watermark", "late")


def late_row_summary(spark: SparkSession, tables_dir: str, delay: str = LATE_DELAY) -> DataFrame:
    """Per shop and event hour: sales and revenue a watermark would have turned away."""
    audited = lateness.arrival_watermarks(_arrivals(spark, tables_dir), delay)
    late = F.col("late")
    behind = seconds_between("watermark", "transactionTimestamp")
    return audited.groupBy("shopId", floor_time("transactionTimestamp", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_messages"),
        F.sum(F.when(late, F.col("totalCost"))).alias("late_cost"),
        F.max(F.when(late, behind)).alias("max_behind_s"))


def watermark_timeline(spark: SparkSession, tables_dir: str, delay: str = LATE_DELAY) -> DataFrame:
    """Minute by minute of broker time: arrivals, event-time progress, watermark and late arrivals."""
    audited, minutes = lateness.arrival_frames(_arrivals(spark, tables_dir), delay)
    per_minute = audited.groupBy(floor_time("timestamp", "1 minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("late_arrivals"))
    joined = per_minute.join(minutes.select("minute", "seen_through_minute"), "minute")
    return joined.select("minute", "arrivals", F.col("seen_through_minute").alias("max_event_time"),
                         shift_time("seen_through_minute", -duration_us(delay)).alias("watermark"),
                         "late_arrivals")


def watermark_delay_coverage(spark: SparkSession, tables_dir: str,
                             delays_minutes: list[int] | None = None) -> DataFrame:
    """For candidate watermark delays, the share of sale messages that would arrive too late."""
    delays = CANDIDATE_DELAYS_MINUTES if delays_minutes is None else delays_minutes
    return lateness.late_counts_by_delay(_arrivals(spark, tables_dir), delays)


def clock_skew_report(spark: SparkSession, tables_dir: str, allowance_s: float = 60.0) -> DataFrame:
    """Sale messages stamped more than ``allowance_s`` ahead of their broker time."""
    sales = datable_sales(_log(spark, tables_dir), carry=("timestamp",),
                          fields=("transactionTimestamp", "shopId"))
    ahead = seconds_between("transactionTimestamp", "timestamp")
    return (sales.withColumn("ahead_s", ahead).filter(F.col("ahead_s") > F.lit(allowance_s))
            .select(*POSITION, "shopId", "transactionTimestamp", "timestamp", "ahead_s"))


def event_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Per shop: approximate median, 90th and 99th percentile of arrival lag, exact min and max.

    Quantiles come from a mergeable sketch (``percentile_approx``) combined per
    task before the shuffle; ``accuracy`` 1,000 bounds the rank error by 0.1%
    of each shop's messages.
    """
    sales = datable_sales(_log(spark, tables_dir), carry=("timestamp",),
                          fields=("transactionTimestamp", "shopId"))
    lag = seconds_between("timestamp", "transactionTimestamp")
    stats = sales.select("shopId", lag.alias("lag_s")).groupBy("shopId").agg(
        F.count(F.lit(1)).alias("messages"), F.min("lag_s").alias("min_lag_s"),
        F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("lag_s").alias("max_lag_s"))
    return stats.select("shopId", "messages", "min_lag_s", F.col("q")[0].alias("p50_lag_s"),
                        F.col("q")[1].alias("p90_lag_s"), F.col("q")[2].alias("p99_lag_s"), "max_lag_s")
