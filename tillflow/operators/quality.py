"""Health reports on the message log and the sale exports.

Every report is a pair of aggregations with map-side combining: first to one
row per message (or per distinct row), then to the report's grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.codec import (OUTCOME_BAD_TIMESTAMP, OUTCOME_NOT_OBJECT, OUTCOME_NULL_VALUE,
                                      OUTCOME_READABLE, SALE_FIELDS, decode_sales_with_outcome, object_keys,
                                      payload_text)
from tillflow.functions.timecols import floor_time
from tillflow.sources.messages import POSITION, select_topic


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def decode_quality(log: DataFrame, topic: str) -> DataFrame:
    """Per (partition, broker hour): rows, messages, repeats and decode outcomes."""
    rows = decode_sales_with_outcome(select_topic(log, topic), "value",
                                    keep=(*POSITION, "timestamp"))
    # Copies of a position are equal rows, so grouping by every kept column counts them.
    per_message = (rows.groupBy(*POSITION, "timestamp", "outcome", "shopId", "productId", "amount", "totalCost")
                   .agg(F.count(F.lit(1)).alias("copies")))
    readable = F.col("outcome") == F.lit(OUTCOME_READABLE)
    all_set = (F.col("shopId").isNotNull() & F.col("productId").isNotNull()
               & F.col("amount").isNotNull() & F.col("totalCost").isNotNull())
    report = per_message.groupBy("partition", floor_time("timestamp", "1 hour").alias("hour")).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        _count_if(F.col("outcome") == F.lit(OUTCOME_NULL_VALUE)).alias("null_value"),
        _count_if(F.col("outcome") == F.lit(OUTCOME_NOT_OBJECT)).alias("not_object"),
        _count_if(F.col("outcome") == F.lit(OUTCOME_BAD_TIMESTAMP)).alias("bad_timestamp"),
        _count_if(readable & F.col("shopId").isNull()).alias("null_shop"),
        _count_if(readable & F.col("totalCost").isNull()).alias("null_cost"),
        _count_if(readable & all_set).alias("valid"))
    return report.select("partition", "hour", "rows", "messages",
                         (F.col("rows") - F.col("messages")).alias("repeated_rows"),
                         "null_value", "not_object", "bad_timestamp", "null_shop", "null_cost", "valid")


def payload_fields(log: DataFrame, topic: str, declared=SALE_FIELDS) -> DataFrame:
    """How many messages carry each top-level field name (names compared exactly)."""
    keys = F.array_distinct(object_keys(payload_text(F.col("value"))))
    per_message = select_topic(log, topic).select(*POSITION, keys.alias("fields")).distinct()
    counts = (per_message.select(F.explode("fields").alias("field"))
              .groupBy("field").agg(F.count(F.lit(1)).alias("messages")))
    return counts.withColumn("in_schema", F.col("field").isin(*declared))


def repeated_payloads(log: DataFrame) -> DataFrame:
    """Payload bytes held by two or more distinct log positions; null payloads do not count.

    Payloads are counted by their SHA-256, first per partition, so a hot payload
    costs one row per task and partition.  Only the payload at the first position
    of each repeated hash is then fetched from the log.
    """
    messages = log.where("value is not null").select(
        *POSITION, "timestamp", F.unhex(F.sha2("value", 256)).alias("digest")).distinct()
    per_partition = messages.groupBy("digest", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("offset"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    repeated = per_partition.groupBy("digest").agg(
        F.min(F.struct(*POSITION)).alias("first"), F.sum("n").cast("bigint").alias("copies"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("partitions")).where("copies >= 2")
    report = ["copies", "first_seen", "last_seen", "partitions"]
    fetched = repeated.select("digest", "first.*", *report).join(log.select(*POSITION, "value"), list(POSITION))
    # The log can hold a position more than once.
    return fetched.groupBy("digest", *report).agg(F.first("value").alias("value")).drop("digest")


def offset_coverage(log: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, distinct offsets, rows, gaps and broker-time range."""
    per_offset = (log.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"),
                       F.max("timestamp").alias("t1")))
    report = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("rows"),
        F.min("t0").alias("first_time"), F.max("t1").alias("last_time"))
    return report.select("topic", "partition", "min_offset", "max_offset", "messages", "rows",
                         (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
                         "first_time", "last_time")
