"""Jobs that emit JSON messages: their values decode back to the rows they encode."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.functions.codec import SALE_FIELDS, decode_sales


def _decoded(messages, value_col="value", keep=()):
    return decode_sales(messages, value_col, keep=keep)


def _same_multiset(a, b):
    from collections import Counter
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_producer_messages_decode_to_synthetic_sales(spark, sf0001):
    from tillflow.plans import producer
    messages = producer.sale_message_producer(spark, sf0001)
    assert set(messages.columns) == {"key", "value", "topic"}
    assert messages.filter(F.col("key").isNotNull() | (F.col("topic") != "shops_records")).count() == 0
    sales = producer.synthetic_sale_records(spark, sf0001).select(*SALE_FIELDS)
    assert _same_multiset(_decoded(messages).select(*SALE_FIELDS), sales)
    # every message carries exactly the five sale fields
    keys = messages.select(F.array_sort(F.json_object_keys("value")).alias("k")).distinct().collect()
    assert [r.k for r in keys] == [sorted(SALE_FIELDS)]


def test_streaming_producer_publishes_the_same_messages(spark, sf0001):
    from tillflow.plans import producer, streams
    batch = producer.sale_message_producer(spark, sf0001)
    stream = streams.stream_sale_message_producer(spark, sf0001)
    assert _same_multiset(_decoded(stream).select(*SALE_FIELDS), _decoded(batch).select(*SALE_FIELDS))


def test_published_records_decode_to_the_exports(spark, odd):
    from tillflow.plans import records
    published = records.publish_sale_records(spark, odd)
    exports = spark.read.parquet(f"{odd}/sale_records.parquet")
    ms = F.timestamp_millis(F.floor(F.unix_micros("transactionTimestamp") / 1000).cast("bigint"))
    assert _same_multiset(_decoded(published).select(*SALE_FIELDS),
                          exports.withColumn("transactionTimestamp", ms).select(*SALE_FIELDS))


def test_clean_topic_holds_each_datable_sale_once(spark, odd):
    from tillflow.plans import message_log
    clean = message_log.clean_sale_topic(spark, odd)
    decoded = message_log.decode_sale_messages(spark, odd).filter(F.col("transactionTimestamp").isNotNull())
    back = _decoded(clean, keep=("source_partition", "source_offset")).withColumnRenamed(
        "source_partition", "partition").withColumnRenamed("source_offset", "offset")
    ms = F.timestamp_millis(F.floor(F.unix_micros("transactionTimestamp") / 1000).cast("bigint"))
    assert _same_multiset(back.select("partition", "offset", *SALE_FIELDS),
                          decoded.withColumn("transactionTimestamp", ms).select("partition", "offset", *SALE_FIELDS))
    assert clean.filter(F.col("topic") != "shops_records_clean").count() == 0
