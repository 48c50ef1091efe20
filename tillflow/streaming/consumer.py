"""The consumer: sale topic -> decoded sales -> per-shop windowed totals, as a stream.

The same transformation serves a Kafka subscription and a stored replay of
the log read as a file stream.  A log position seen twice (a replayed stretch
of the log) is passed on once by streaming de-duplication on
(partition, offset); with a Kafka source each offset arrives once anyway.

Output modes:

* ``complete`` - the classic consumer: the watermark is declared but no
  row is dropped and no state is evicted; every micro-batch re-emits all
  groups.  State grows with the number of (minute, shop) groups.
* ``update`` - each micro-batch emits only the groups it changed; rows whose
  window ended at or before the watermark are dropped and closed windows are
  evicted from state.  This is the bounded-state form for long-running jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.codec import SALE_FIELDS, decode_fields, decode_sales, decode_sales_with_outcome
from tillflow.operators.rollup import flatten_window, streaming_revenue_totals
from tillflow.sources.messages import POSITION, SALE_TOPIC, select_topic

TOTAL_COLUMNS = ["window_start", "window_end", "shopId", "total_cost", "txn_count"]


def decoded_sale_stream(envelopes: DataFrame, topic: str = SALE_TOPIC, dedup: bool = True,
                        fields: tuple[str, ...] = SALE_FIELDS) -> DataFrame:
    """Each message of ``topic`` once, decoded; works on streaming and batch frames.

    Decoding comes first, so the de-duplication state and shuffle hold only
    narrow decoded rows.
    """
    decoded = decode_sales(select_topic(envelopes, topic), "value", keep=(*POSITION, "timestamp"))
    decoded = decoded.select(*POSITION, "timestamp", *fields)
    return decoded.dropDuplicates(list(POSITION)) if dedup else decoded


def classified_sale_stream(envelopes: DataFrame, topic: str = SALE_TOPIC, dedup: bool = True) -> DataFrame:
    decoded = decode_sales_with_outcome(select_topic(envelopes, topic), "value",
                                        keep=(*POSITION, "timestamp"))
    return decoded.dropDuplicates(list(POSITION)) if dedup else decoded


def consumer_totals(envelopes: DataFrame, topic: str = SALE_TOPIC, size: str = "1 minute",
                    watermark: str | None = "5 minutes", dedup: bool = True) -> DataFrame:
    """Revenue and transaction count per shop per event-time window (``window`` struct kept)."""
    sales = decoded_sale_stream(envelopes, topic, dedup,
                                fields=("transactionTimestamp", "shopId", "totalCost"))
    return streaming_revenue_totals(sales, size=size, watermark=watermark)


def revised_totals(envelopes: DataFrame, topic: str = SALE_TOPIC, size: str = "1 minute", watermark: str = "5 minutes",
                   dedup: bool = True, count_drops: bool = False) -> DataFrame:
    """Like :func:`consumer_totals`, for update output: state is kept for open windows only.

    Copies of a message are found within its window, behind the watermark, so their
    positions are forgotten when the window closes; a copy that comes later is too late
    anyway.  That step also drops late messages one by one, so the running query counts
    messages and not groups of them.  ``count_drops`` makes each count once where the log
    repeats late messages, at the price of remembering every position.
    """
    sales = decoded_sale_stream(envelopes, topic, dedup and count_drops,
                                fields=("transactionTimestamp", "shopId", "totalCost"))
    sales = sales.withWatermark("transactionTimestamp", watermark).select(
        *POSITION, F.window("transactionTimestamp", size).alias("window"), "shopId", "totalCost")
    if dedup or count_drops:
        sales = sales.dropDuplicates([*POSITION, "window"])
    return sales.groupBy("window", "shopId").agg(F.sum("totalCost").alias("total_cost"),
                                                 F.count(F.lit(1)).alias("txn_count"))


def event_counts(envelopes: DataFrame, topic: str, schema: T.StructType, time_field: str, group_field: str,
                 size: str = "1 minute", watermark: str = "5 minutes", dedup: bool = True) -> DataFrame:
    """Messages of any topic per ``group_field`` and event-time window (``window`` struct kept).

    ``schema`` declares the payload's fields; messages without a readable
    ``time_field`` are left out, a null group is a group.
    """
    wanted = T.StructType([schema[time_field], schema[group_field]])
    events = decode_fields(select_topic(envelopes, topic), wanted, keep=POSITION)
    if dedup:
        events = events.dropDuplicates(list(POSITION))
    return (events.withWatermark(time_field, watermark)
            .groupBy(F.window(time_field, size).alias("window"), group_field)
            .agg(F.count(F.lit(1)).alias("event_count")))


def flat_totals(batch: DataFrame) -> DataFrame:
    return flatten_window(batch).select(*TOTAL_COLUMNS)


def datable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("transactionTimestamp").isNotNull())
