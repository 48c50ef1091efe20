"""Watermark analysis of a message log: when would a running job call a sale late?

A streaming job's watermark is global: the greatest event time seen so far,
minus a delay.  For a stored log we reconstruct, for every message, the
watermark in force when it arrived - the greatest event time among messages
with a strictly earlier broker timestamp - and whether its window had closed.

That is a running maximum in broker-time order.  Computing it with one
unpartitioned window would pull the whole log through one task, so it is
built bottom-up instead:

1. collapse messages to one row per distinct broker timestamp (partial
   aggregation, so a burst at one instant costs one row per task);
2. take maxima per broker minute and per day;
3. running maxima across days (one row per day), across the minutes of each
   day (at most 1,440 rows per window partition) and across the distinct
   timestamps of each minute (bounded by the clock's resolution, not by data
   volume);
4. join the per-timestamp watermark back to the messages.

The messages and the per-instant maxima feed several branches, so both are
written once to the shared folder and read back, instead of re-parsing the
log for every branch.

The day and minute tables grow with the time span, not with data volume;
adaptive execution broadcasts them at run time when their shuffled size is
small, and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.timecols import duration_us, floor_time, shift_time
from tillflow.plans.storage import materialize

_BEFORE = (Window.unboundedPreceding, -1)


def event_time_prefix(sales: DataFrame, arrival_col: str = "timestamp",
                      event_col: str = "transactionTimestamp") -> tuple[DataFrame, DataFrame]:
    """Greatest event time seen before each arrival instant and before/through each minute.

    Returns ``(per_instant, per_minute)``:

    * ``per_instant``: ``arrival, minute, seen_before`` - greatest event time
      among messages with a strictly earlier arrival time (null if none);
    * ``per_minute``: ``minute, seen_before_minute, seen_through_minute`` -
      greatest event time of arrivals before ``minute`` and before
      ``minute + 1 minute``.
    """
    per_instant = materialize(sales.groupBy(F.col(arrival_col).alias("arrival"))
                              .agg(F.max(event_col).alias("latest"))
                              .withColumn("minute", floor_time("arrival", "1 minute")), "arrival-maxima")
    per_minute = per_instant.groupBy("minute").agg(F.max("latest").alias("minute_latest"))
    per_minute = per_minute.withColumn("day", floor_time("minute", "1 day"))
    per_day = per_minute.groupBy("day").agg(F.max("minute_latest").alias("day_latest"))
    days = per_day.select(
        "day", F.max("day_latest").over(Window.orderBy("day").rowsBetween(*_BEFORE)).alias("before_day"))
    minutes = (per_minute.join(days, "day")
               .select("minute", "minute_latest",
                       F.greatest(F.max("minute_latest").over(
                           Window.partitionBy("day").orderBy("minute").rowsBetween(*_BEFORE)),
                           F.col("before_day")).alias("seen_before_minute")))
    minutes = minutes.select("minute", "seen_before_minute",
                             F.greatest("seen_before_minute", "minute_latest").alias("seen_through_minute"))
    instants = (per_instant.join(minutes.select("minute", "seen_before_minute"), "minute")
                .select("arrival", "minute",
                        F.greatest(F.max("latest").over(
                            Window.partitionBy("minute").orderBy("arrival").rowsBetween(*_BEFORE)),
                            F.col("seen_before_minute")).alias("seen_before")))
    return instants, minutes


def _window_end(event_col: str, window: str):
    return shift_time(floor_time(event_col, window), window)


def arrival_frames(sales: DataFrame, delay: str = "5 minutes", arrival_col: str = "timestamp",
                   event_col: str = "transactionTimestamp", window: str = "1 minute") -> tuple[DataFrame, DataFrame]:
    """``(audited, per_minute)``: each message with its watermark and lateness, and the minute prefix table.

    ``audited`` adds ``window_end``, the ``watermark`` in force at arrival and
    ``late`` - true exactly when the message's event-time window ended at or
    before the watermark; a row older than the watermark is not late while its
    window is open.
    """
    sales = materialize(sales, "arrivals")
    instants, minutes = event_time_prefix(sales, arrival_col, event_col)
    joined = sales.join(instants.select(F.col("arrival").alias(arrival_col), "seen_before"), arrival_col)
    watermark = shift_time("seen_before", -duration_us(delay))
    audited = (joined.withColumn("window_end", _window_end(event_col, window))
               .withColumn("watermark", watermark)
               .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
               .drop("seen_before"))
    return audited, minutes


def arrival_watermarks(sales: DataFrame, delay: str = "5 minutes", arrival_col: str = "timestamp",
                       event_col: str = "transactionTimestamp", window: str = "1 minute") -> DataFrame:
    """Each message with ``window_end``, the ``watermark`` in force at its arrival and ``late``."""
    return arrival_frames(sales, delay, arrival_col, event_col, window)[0]


def late_counts_by_delay(sales: DataFrame, delays_minutes: list[int], arrival_col: str = "timestamp",
                         event_col: str = "transactionTimestamp", window: str = "1 minute") -> DataFrame:
    """For each candidate delay, how many messages a watermark of that delay would call late."""
    sales = materialize(sales, "arrivals")
    instants, _ = event_time_prefix(sales, arrival_col, event_col)
    joined = sales.join(instants.select(F.col("arrival").alias(arrival_col), "seen_before"), arrival_col)
    window_end = _window_end(event_col, window)
    flags = [F.sum(F.when(window_end <= shift_time("seen_before", -d * 60_000_000), 1).otherwise(0))
             .alias(f"late_{d}") for d in delays_minutes]
    counts = joined.agg(F.count(F.lit(1)).alias("messages"), *flags)
    rows = F.explode(F.array(*[F.struct(F.lit(d).cast("int").alias("delay_minutes"),
                                        F.col(f"late_{d}").cast("bigint").alias("late_messages"))
                               for d in delays_minutes]))
    out = counts.select("messages", rows.alias("r")).select("r.delay_minutes", "messages", "r.late_messages")
    return out.withColumn("late_share",
                          F.when(F.col("messages") > 0, F.col("late_messages") / F.col("messages")))
