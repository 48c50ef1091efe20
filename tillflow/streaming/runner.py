"""Starting and finishing streaming queries with checkpoints and table sinks.

``run`` starts a checkpointed query and either waits until the available
input is processed (``availableNow``, for backfills and tests) or returns the
running query (``processing_time``, for a service that runs until stopped).
Sinks are ``foreachBatch`` functions that write a table and, optionally, print
a preview of each micro-batch: its first rows, untruncated, without pulling
the whole batch to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], str | None]


def with_preview(sink: BatchFn, rows: int = 20) -> BatchFn:
    """``sink``, which returns where it wrote, followed by the first ``rows`` rows written, untruncated."""
    def run(batch: DataFrame, batch_id: int) -> None:
        path = sink(batch, batch_id)
        print(f"Batch: {batch_id}")
        batch.sparkSession.read.parquet(path).show(rows, truncate=False)
    return run


def run(df: DataFrame, sink: BatchFn, checkpoint: str, mode: str = "append",
        processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` into ``sink`` with a checkpoint; block until done unless ``processing_time``."""
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def observed_drops(query: StreamingQuery) -> list[tuple[int, datetime, int]]:
    """``(batch_id, watermark, dropped)`` of the query's recent micro-batches, oldest first.

    ``watermark`` is the one reached before the batch; the next batch is judged by it.
    ``dropped`` counts the rows that the query's operators turned away as too late.
    """
    batches = {}
    for progress in query.recentProgress:
        reached = datetime.fromisoformat(progress.eventTime.get("watermark", "1970-01-01T00:00:00.000Z"))
        dropped = sum(int(operator.numRowsDroppedByWatermark) for operator in progress.stateOperators)
        # A trigger without new data reports the last batch again, without drops.
        before = batches.get(progress.batchId, (reached, 0))
        batches[progress.batchId] = min(before[0], reached), before[1] + dropped
    return [(batch, *seen) for batch, seen in sorted(batches.items())]
