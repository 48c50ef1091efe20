"""Per-shop watermarks: each shop's own event times close its windows.

Spark's watermark is one for the whole stream, so a till with a fast clock closes
every shop's windows.  Here each shop keeps its latest event time and its open windows
in Spark's state store, and a window is emitted once, when its shop has moved past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillflow.functions.timecols import duration_us, floor_time
from tillflow.sources.messages import POSITION, SALE_TOPIC
from tillflow.streaming.consumer import datable, decoded_sale_stream

_CLOSED = "shopId int, start long, total_cost double, txn_count long"
# The latest event and broker times seen, and the open windows with their sales.
_STATE = "latest long, arrived long, starts array<long>, costs array<double>, priced array<long>, counts array<long>"


def judge_arrivals(sales: pd.DataFrame, latest: int | None, delay: int, size: int) -> pd.Series:
    """Whether each sale comes in time, given its shop's ``latest`` event time before them.

    ``sales`` has the columns ``arrived``, ``event`` and ``start`` in microseconds.  A sale is
    judged by the events that arrived strictly before it, so equal arrivals don't judge each other.
    """
    nothing = np.iinfo("int64").min
    seen = sales.groupby("arrived")["event"].max().cummax()
    before = seen.shift(fill_value=nothing).clip(lower=nothing if latest is None else latest)
    before = sales["arrived"].map(before)
    return (before == nothing) | (sales["start"] + size > before.where(before != nothing, 0) - delay)


def final_totals(envelopes: DataFrame, topic: str = SALE_TOPIC, size: str = "1 minute",
                 delay: str = "5 minutes") -> DataFrame:
    """Revenue and transactions per shop and window, once the shop's own watermark has passed the window.

    A shop's watermark is the latest event time among its earlier messages minus
    ``delay``; sales of windows that it has passed are dropped.  A null shop is a shop.
    Messages must arrive in order of broker time, equal ones in the same micro-batch:
    then micro-batches don't matter, and a copy of a message is known by its broker
    time, so no positions are remembered.  One task holds a shop's share of one
    micro-batch, which the source's limit for a trigger bounds.
    """
    size_us, delay_us = duration_us(size), duration_us(delay)

    def close_windows(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        latest, arrived, *held = state.get if state.exists else (None, None, [], [], [], [])
        sales = pd.concat(chunks).drop_duplicates(list(POSITION))
        if arrived is not None:
            sales = sales[sales["arrived"] > arrived]
        if sales.empty:
            return
        kept = sales[judge_arrivals(sales, latest, delay_us, size_us)]
        new = kept.groupby("start")["totalCost"].agg(cost="sum", priced="count", sales="size").reset_index()
        windows = pd.concat([pd.DataFrame(dict(zip(new.columns, held))), new] if held[0] else [new])
        windows = windows.groupby("start", as_index=False).sum()
        newest = int(sales["event"].max())
        latest = newest if latest is None else max(newest, latest)
        closed = windows["start"] + size_us <= latest - delay_us
        state.update((latest, int(sales["arrived"].max()), *(windows.loc[~closed, c].tolist() for c in windows)))
        final = windows[closed]
        if len(final):
            yield pd.DataFrame({"shopId": pd.array([key[0]] * len(final), dtype="Int32"), "start": final["start"].array,
                                "total_cost": final["cost"].where(final["priced"] > 0).array,
                                "txn_count": final["sales"].array})

    sales = datable(decoded_sale_stream(envelopes, topic, dedup=False,
                                        fields=("transactionTimestamp", "shopId", "totalCost")))
    timed = sales.select(*POSITION, "shopId", "totalCost", F.unix_micros("timestamp").alias("arrived"),
                         F.unix_micros("transactionTimestamp").alias("event"),
                         F.unix_micros(floor_time("transactionTimestamp", size)).alias("start"))
    closed = timed.groupBy("shopId").applyInPandasWithState(close_windows, _CLOSED, _STATE, "append",
                                                            GroupStateTimeout.NoTimeout)
    return closed.select(F.timestamp_micros("start").alias("window_start"),
                         F.timestamp_micros(F.col("start") + size_us).alias("window_end"),
                         "shopId", "total_cost", "txn_count")
