"""When a shop trades, and how its hours compare with the weeks before.

Both work on totals per shop and stretch of time.  These are combined inside each
task before the shuffle, so the ordered part that follows grows with the time that
the sales span and not with their number, however busy one shop is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.timecols import duration_us, floor_time, shift_time

WEEK = "7 days"


def trading_sessions(sales: DataFrame, gap: str = "30 minutes", keys: list[str] | None = None) -> DataFrame:
    """Stretches of sales per key without a break longer than ``gap``, with revenue and transactions.

    Sales in one epoch-aligned bucket as long as ``gap`` are always less than the gap
    apart, so a session is a run of whole buckets and only their first and last event
    times matter.  Sales without an event time are left out; a null key is a key.
    """
    keys = ["shopId"] if keys is None else keys
    buckets = sales.where(F.col("transactionTimestamp").isNotNull()).groupBy(
        *keys, floor_time("transactionTimestamp", gap).alias("_bucket")).agg(
        F.min("transactionTimestamp").alias("_first"), F.max("transactionTimestamp").alias("_last"),
        F.sum("totalCost").alias("_cost"), F.count(F.lit(1)).alias("_sales"))
    in_order = Window.partitionBy(*keys).orderBy("_bucket")
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = F.when(silence <= duration_us(gap), 0).otherwise(1)
    numbered = buckets.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order))
    sessions = numbered.groupBy(*keys, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_cost").alias("total_cost"), F.sum("_sales").alias("txn_count"))
    following = F.lead("session_start").over(Window.partitionBy(*keys).orderBy("_session"))
    return sessions.select(*keys, "session_start", "session_end", "total_cost", "txn_count",
                           following.alias("next_start"))


def against_usual(hourly: DataFrame, first_hour, last_hour, weeks: int = 3) -> DataFrame:
    """Each shop hour's revenue beside the mean of the same hour in the ``weeks`` weeks before.

    ``hourly`` has ``window_start, shopId, total_cost, txn_count`` for hours with sales;
    ``first_hour`` and ``last_hour`` bound the hours that count, and hours between them
    without sales have revenue 0.  An hour is listed if the shop sold in it or in its
    history.  Every hour's total is sent to the hours that it is history of, so no join
    with a calendar is needed.
    """
    known = hourly.where(F.col("window_start").between(first_hour, last_hour))
    week = duration_us(WEEK)
    sent = known.select("shopId", F.coalesce("total_cost", F.lit(0.0)).alias("_cost"), "txn_count", "window_start",
                        F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("_later"))
    sent = sent.withColumn("hour", F.timestamp_micros(F.unix_micros("window_start") + F.col("_later") * F.lit(week)))
    itself = F.col("_later") == 0
    hours = sent.where(F.col("hour") <= last_hour).groupBy("shopId", "hour").agg(
        F.coalesce(F.sum(F.when(itself, F.col("_cost"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(itself, F.col("txn_count"))), F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce(F.sum(F.when(~itself, F.col("_cost"))), F.lit(0.0)).alias("_before"))
    past = sum((F.when(shift_time("hour", -week * back) >= first_hour, 1).otherwise(0)
                for back in range(1, weeks + 1)), F.lit(0))
    return hours.withColumn("weeks", past.cast("int")).select(
        "shopId", "hour", "revenue", "txn_count", "weeks",
        F.when(F.col("weeks") > 0, F.col("_before") / F.col("weeks")).alias("usual_revenue"))
