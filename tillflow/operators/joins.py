"""Joins against small lookup tables, broadcast only behind a size check.

``bounded_broadcast`` counts the rows of the candidate side, combined per task.
Within the bound it is broadcast; beyond it the frame is returned unchanged and
Spark plans a shuffle join.  The count reads the lookup table, never the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffle join."""
    if df.isStreaming:
        return df
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
