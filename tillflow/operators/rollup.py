"""Windowed rollups: sums and counts per key per event-time window.

Batch rollups bucket time with epoch arithmetic and aggregate with Spark's
partial + final hash aggregation, so each task combines its own rows before
the shuffle and a hot shop or minute costs one partial row per task.  The
streaming form uses ``window()`` on a watermarked column so that Spark can
evict closed windows from state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.timecols import duration_us, floor_ntz, floor_time, shift_time
from tillflow.functions.timecols import ntz_from_micros, ntz_micros


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def bucket_totals(df: DataFrame, time_col: str, size: str, keys: list[str],
                  aggs: list[Column], ntz: bool = False) -> DataFrame:
    """One row per (window_start, *keys) holding at least one row, with ``aggs``.

    Rows with a null time are left out; null keys form their own groups.
    """
    floor = floor_ntz if ntz else floor_time
    rows = df.filter(F.col(time_col).isNotNull())
    grouped = rows.groupBy(floor(time_col, size).alias("window_start"), *keys).agg(*aggs)
    if ntz:
        end = ntz_from_micros(ntz_micros("window_start") + F.lit(duration_us(size)))
    else:
        end = shift_time("window_start", size)
    out = [c for c in grouped.columns if c not in ("window_start",)]
    return grouped.select("window_start", end.alias("window_end"), *out)


def revenue_totals(df: DataFrame, time_col: str = "transactionTimestamp", size: str = "1 minute",
                   keys: list[str] | None = None, cost_col: str = "totalCost") -> DataFrame:
    """Revenue (``total_cost``) and transaction count (``txn_count``) per key per window."""
    keys = ["shopId"] if keys is None else keys
    return bucket_totals(df, time_col, size, keys,
                         [F.sum(cost_col).alias("total_cost"), F.count(F.lit(1)).alias("txn_count")])


def sliding_totals(minute_totals: DataFrame, size: str = "10 minutes", slide: str = "1 minute",
                   keys: list[str] | None = None) -> DataFrame:
    """Sliding-window totals built from tumbling ``slide``-long totals.

    Each fine bucket is added to the ``size / slide`` windows that cover it, so
    the fan-out applies to pre-aggregated rows instead of every sale.
    """
    keys = ["shopId"] if keys is None else keys
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole number of slides")
    fan = size_us // slide_us
    start_us = F.unix_micros("window_start")
    covering = minute_totals.select(
        *keys, "total_cost", "txn_count",
        F.explode(F.sequence(F.lit(0), F.lit(fan - 1))).alias("_k"),
        start_us.alias("_start_us"))
    shifted = covering.select(
        *keys, "total_cost", "txn_count",
        F.timestamp_micros(F.col("_start_us") - F.col("_k") * F.lit(slide_us)).alias("window_start"))
    grouped = shifted.groupBy("window_start", *keys).agg(
        F.sum("total_cost").alias("total_cost"), F.sum("txn_count").alias("txn_count"))
    return grouped.select("window_start", shift_time("window_start", size).alias("window_end"),
                          *keys, "total_cost", "txn_count")


def streaming_revenue_totals(sales: DataFrame, time_col: str = "transactionTimestamp",
                             size: str = "1 minute", slide: str | None = None,
                             watermark: str | None = "5 minutes", keys: list[str] | None = None,
                             cost_col: str = "totalCost") -> DataFrame:
    """The consumer's aggregate: ``window()`` per key with an optional watermark.

    Works on streaming and batch frames; the result keeps Spark's ``window``
    struct, flattened by :func:`flatten_window`.
    """
    keys = ["shopId"] if keys is None else keys
    src = sales.withWatermark(time_col, watermark) if watermark else sales
    win = F.window(F.col(time_col), size, slide or size)
    return src.groupBy(win.alias("window"), *keys).agg(
        F.sum(cost_col).alias("total_cost"), F.count(F.lit(1)).alias("txn_count"))


def flatten_window(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)
