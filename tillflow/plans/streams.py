"""Streaming jobs over the message log, the exports and the producer's ticks.

Each job reads its table as a file stream with a declared schema (a stored
replay stands in for the Kafka topic; :mod:`tillflow.sources.kafka` reads the
real one), runs checkpointed micro-batches until the available input is
processed and returns the table its sink wrote.  Restarting a job with the
same checkpoint resumes after the last completed micro-batch.

Locations default to fresh folders under the session's shared folder; pass
``work`` to resume a previous run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.codec import OUTCOME_READABLE, SALE_FIELDS
from tillflow.operators.lateness import arrival_watermarks
from tillflow.operators.rollup import flatten_window, streaming_revenue_totals
from tillflow.plans.message_log import minute_revenue
from tillflow.plans.producer import DEFAULT_SEED, as_messages, synthesize
from tillflow.plans.storage import materialize
from tillflow.session import run_folder
from tillflow.sources.messages import AUDIT_TOPIC, LOG_POSITION, POSITION, SALE_TOPIC, datable_sales
from tillflow.sources.tables import (AUDIT_EVENT_SCHEMA, ENVELOPE_SCHEMA, MAX_FILES_PER_TRIGGER, SALE_RECORD_SCHEMA,
                                     TICK_SCHEMA, stream_named_table)
from tillflow.streaming import consumer, merge, runner, shop_clocks

TOTAL_KEYS = ["window_start", "window_end", "shopId"]
TOTAL_COLUMNS = consumer.TOTAL_COLUMNS


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return work or run_folder(spark, job)


def message_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_named_table(spark, tables_dir, "sale_messages", ENVELOPE_SCHEMA, max_files or MAX_FILES_PER_TRIGGER)


# --- the consumer ------------------------------------------------------------------------------

def run_complete_totals(envelopes: DataFrame, work: str, preview_rows: int = 0,
                        processing_time: str | None = None, dedup: bool = True, topic: str = SALE_TOPIC):
    """The consumer in complete output mode; the table holds the latest complete result.

    ``dedup`` keeps each log position once (needed for stored replays; a Kafka
    source delivers each offset once, so its consumers can turn it off and
    keep no de-duplication state).
    """
    table = f"{work}/totals"
    totals = consumer.consumer_totals(envelopes, topic, dedup=dedup)

    def write(batch, batch_id):
        consumer.flat_totals(batch).write.mode("overwrite").parquet(table)
        return table
    sink = runner.with_preview(write, preview_rows) if preview_rows else write
    query = runner.run(totals, sink, f"{work}/checkpoint", mode="complete",
                       processing_time=processing_time)
    return query, table


def shop_minute_revenue_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                               preview_rows: int = 0) -> DataFrame:
    """The consumer job: stream the sale topic, keep per-shop per-minute totals, complete output."""
    work = _work(spark, "shop_minute_revenue_stream", work)
    _, table = run_complete_totals(message_stream(spark, tables_dir), work, preview_rows)
    return spark.read.parquet(table)


def run_event_counts(envelopes: DataFrame, work: str, topic: str, schema: T.StructType, time_field: str,
                     group_field: str, processing_time: str | None = None, dedup: bool = True):
    """Messages of any topic per group and minute, complete output; the table holds the latest result.

    With ``processing_time`` the query runs until stopped.  ``envelopes`` may be a
    Kafka subscription, which takes the broker and the starting position.
    """
    table = f"{work}/counts"
    counts = consumer.event_counts(envelopes, topic, schema, time_field, group_field, dedup=dedup)

    def write(batch, batch_id):
        flatten_window(batch).write.mode("overwrite").parquet(table)
    return runner.run(counts, write, f"{work}/checkpoint", mode="complete", processing_time=processing_time), table


def audit_event_minute_counts_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Till audit events per kind and minute: the consumer on another topic with another payload."""
    work = _work(spark, "audit_event_minute_counts_stream", work)
    _, table = run_event_counts(message_stream(spark, tables_dir), work, AUDIT_TOPIC, AUDIT_EVENT_SCHEMA, "at", "event")
    return spark.read.parquet(table)


def replay_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Envelope files landing anywhere under ``source_dir``, oldest first, read once each."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def run_update_totals(envelopes: DataFrame, work: str, watermark: str = "5 minutes",
                      preview_rows: int = 0, processing_time: str | None = None, dedup: bool = True,
                      topic: str = SALE_TOPIC, count_drops: bool = False):
    """The consumer in update output mode, with late rows past the watermark dropped.

    Each micro-batch's changed groups are stored in a changelog keyed by batch
    id; :func:`latest_totals` gives every group's latest emission.  With ``count_drops``
    :func:`runner.observed_drops` counts every dropped message once.
    """
    table = f"{work}/changes"
    totals = consumer.revised_totals(envelopes, topic, watermark=watermark, dedup=dedup, count_drops=count_drops)

    def write(batch, batch_id):
        return merge.append_changes(consumer.flat_totals(batch), table, batch_id)
    sink = runner.with_preview(write, preview_rows) if preview_rows else write
    query = runner.run(totals, sink, f"{work}/checkpoint", mode="update", processing_time=processing_time)
    return query, table


def latest_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """Every group's latest update-mode emission from a totals changelog."""
    latest = merge.latest_changes(spark, changelog, TOTAL_KEYS, ["total_cost", "txn_count"])
    return latest.select(*TOTAL_COLUMNS)


def run_update_sale_totals(sales: DataFrame, work: str, watermark: str = "5 minutes",
                           cost_col: str = "totalCost", processing_time: str | None = None):
    """Update-mode per-shop minute totals over a stream of typed sales, stored as a changelog."""
    table = f"{work}/changes"
    totals = streaming_revenue_totals(sales, watermark=watermark, cost_col=cost_col)

    def write(batch, batch_id):
        merge.append_changes(flatten_window(batch).select(*TOTAL_COLUMNS), table, batch_id)
    query = runner.run(totals, write, f"{work}/checkpoint", mode="update", processing_time=processing_time)
    return query, table


def run_final_totals(envelopes: DataFrame, work: str, delay: str = "5 minutes", topic: str = SALE_TOPIC,
                     processing_time: str | None = None):
    """The consumer with a watermark per shop; each shop minute is appended to the table once, when final."""
    table = f"{work}/final"
    writer = (shop_clocks.final_totals(envelopes, topic, delay=delay).writeStream.format("parquet")
              .option("path", table).option("checkpointLocation", f"{work}/checkpoint"))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start(), table
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query, table


def revisions(spark: SparkSession, changelog: str) -> DataFrame:
    """Every emission in a totals changelog with its micro-batch id and the values that it revises."""
    # A group has one row for each micro-batch that changed it before its window closed.
    group = Window.partitionBy("window_start", "shopId").orderBy("batch_id")
    return spark.read.parquet(changelog).select(
        F.col("batch_id").cast("long").alias("batch_id"), *TOTAL_COLUMNS,
        F.lag("total_cost").over(group).alias("prev_total_cost"),
        F.lag("txn_count").over(group).alias("prev_txn_count"))


def drops_per_batch(spark: SparkSession, observed: list[tuple], log: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """What the running consumer dropped in each micro-batch, beside what an audit of its input calls late.

    ``observed`` has a row of :func:`runner.observed_drops` for every micro-batch; ``log``
    holds the sale messages with the ``batch_id`` and ``batch_start`` that they arrived in.
    The audit's watermark moves with each arrival and the consumer's only between
    micro-batches, so the consumer drops at most what the audit calls late.
    """
    # A batch is judged by the watermark that the one before it began with.
    reached = {batch: watermark for batch, watermark, _ in observed if watermark.timestamp() > 0}
    rows = [(batch, reached.get(batch - 1), dropped) for batch, _, dropped in observed]
    dropped = spark.createDataFrame(rows, "batch_id long, watermark timestamp, dropped_sales long")
    batch = ["batch_id", "batch_start"]
    arrivals = arrival_watermarks(datable_sales(log, carry=("timestamp", *batch), fields=()), delay)
    audited = arrivals.groupBy("batch_id").agg(F.count("*").alias("sales"), F.count_if("late").alias("late_sales"))
    none = F.lit(0).cast("long")
    return (log.select(*batch).distinct().join(dropped, "batch_id").join(audited, "batch_id", "left")
            .select(*batch, "watermark", F.coalesce("sales", none).alias("sales"), "dropped_sales",
                    F.coalesce("late_sales", none).alias("late_sales")))


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The groups that a stopped consumer still holds, read from its checkpoint without changing it."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    totals = operators.where("operatorName = 'stateStoreSave'").agg(F.max("operatorId")).first()[0]
    state = spark.read.format("statestore").option("operatorId", totals).load(checkpoint)
    # The state's values are the running aggregates, in the order in which the consumer computes them.
    cost, count = (F.col("value")[field.name] for field in state.schema["value"].dataType.fields[-2:])
    return state.select(F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                        F.col("key.shopId").alias("shopId"), cost.alias("total_cost"), count.alias("txn_count"))


def store_totals(spark: SparkSession, changelog: str, table: str) -> None:
    """Store every group's latest emission as a totals table, which merges and repairs can change."""
    merge.merge_totals(spark, latest_totals(spark, changelog), table, "changelog", TOTAL_KEYS, ["total_cost"],
                       ["txn_count"], how="replace")


def repair_totals(spark: SparkSession, table: str, log: DataFrame) -> DataFrame:
    """Correct stored totals that lack sales, such as those dropped as too late, from the full ``log``.

    Returns one row for each corrected group with its values before and after; a
    group that was missing had no cost and no sales.  A second run finds nothing.
    """
    full, stored = minute_revenue(log).alias("full"), merge.read_totals(spark, table, TOTAL_COLUMNS).alias("stored")
    same = (F.col("full.window_start") == F.col("stored.window_start")) & F.col("full.shopId").eqNullSafe(
        F.col("stored.shopId"))
    before = F.coalesce("stored.txn_count", F.lit(0)).cast("long")
    repaired = materialize(full.join(stored, same, "left").where(before != F.col("full.txn_count")).select(
        *[f"full.{key}" for key in TOTAL_KEYS], F.col("stored.total_cost").alias("stored_cost"),
        before.alias("stored_count"), F.col("full.total_cost").alias("full_cost"),
        F.col("full.txn_count").alias("full_count")), "repaired-totals")
    corrected = repaired.select(*TOTAL_KEYS, F.col("full_cost").alias("total_cost"),
                                F.col("full_count").alias("txn_count"))
    merge.merge_totals(spark, corrected, table, f"repair-{uuid.uuid4().hex}", TOTAL_KEYS, ["total_cost"],
                       ["txn_count"], how="replace")
    return repaired


def console_preview(spark: SparkSession, tables_dir: str, rows: int = 20, work: str | None = None) -> DataFrame:
    """Watch the consumer by eye: print each micro-batch's first ``rows`` rows, untruncated.

    Returns the rows printed for the last micro-batch.
    """
    work = _work(spark, "console_preview", work)
    preview = f"{work}/preview"
    totals = consumer.consumer_totals(message_stream(spark, tables_dir))

    def keep_preview(batch, batch_id):
        consumer.flat_totals(batch).limit(rows).write.mode("overwrite").parquet(preview)
        return preview
    runner.run(totals, runner.with_preview(keep_preview, rows), f"{work}/checkpoint", mode="complete")
    return spark.read.parquet(preview)


# --- merges into stored totals -------------------------------------------------------------------

def run_merge_stream(envelopes: DataFrame, table: str, checkpoint: str, processing_time: str | None = None,
                     dedup: bool = True):
    """Stream datable sales; each micro-batch's totals are added to the stored table exactly once."""
    sales = consumer.datable(consumer.decoded_sale_stream(envelopes, dedup=dedup,
                                                          fields=("transactionTimestamp", "shopId", "totalCost")))

    def write(batch, batch_id):
        from tillflow.operators.rollup import revenue_totals
        merge.merge_totals(batch.sparkSession, revenue_totals(batch), table, batch_id,
                           TOTAL_KEYS, ["total_cost"], ["txn_count"], how="add", source=checkpoint)
    return runner.run(sales, write, checkpoint, mode="append", processing_time=processing_time)


def minute_totals_merge_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the sale topic into stored per-shop per-minute totals, merging every micro-batch."""
    work = _work(spark, "minute_totals_merge_stream", work)
    table = f"{work}/totals"
    run_merge_stream(message_stream(spark, tables_dir), table, f"{work}/checkpoint")
    return merge.read_totals(spark, table, TOTAL_COLUMNS)


def merge_stream_from_files(spark: SparkSession, source_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the merging stream over the replay files in ``source_dir``."""
    table = f"{work}/totals"
    run_merge_stream(replay_stream(spark, source_dir, max_files), table, f"{work}/checkpoint")
    return merge.read_totals(spark, table, TOTAL_COLUMNS)


def backfill_records_into_totals(spark: SparkSession, tables_dir: str, work: str | None = None,
                                 backfill_id: str | None = None) -> DataFrame:
    """Add the typed exports' per-shop per-minute totals to the totals built from the log.

    The stored table starts as the batch backfill of the log; the exports are
    merged under ``backfill_id``, so running the same backfill again changes
    nothing.  A ``work`` folder may hold earlier backfills, so it needs an id.
    """
    if work and not backfill_id:
        raise ValueError("name the backfill when merging into an existing folder")
    from tillflow.operators.rollup import revenue_totals
    from tillflow.sources.tables import read_table
    work = _work(spark, "backfill_records_into_totals", work)
    table = f"{work}/totals"
    merge.merge_totals(spark, minute_revenue(read_table(spark, tables_dir, "sale_messages")), table,
                       "log-backfill", TOTAL_KEYS, ["total_cost"], ["txn_count"], how="add")
    records = revenue_totals(read_table(spark, tables_dir, "sale_records"))
    merge.merge_totals(spark, records, table, backfill_id or "records", TOTAL_KEYS, ["total_cost"], ["txn_count"],
                       how="add")
    return merge.read_totals(spark, table, TOTAL_COLUMNS)


# --- decode, de-duplicate, file streams ----------------------------------------------------------

def stream_decode_to_table(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream decoded sales into a sales table and undatable messages into a quarantine table.

    Each micro-batch is written once, to a folder of its own that is overwritten if
    the batch runs again, so every message lands in exactly one table exactly once.
    The tables are the two partitions ``quarantined`` of ``messages``;
    :func:`quarantine_of_stream` reads the second.
    """
    work = _work(spark, "stream_decode_to_table", work)
    classified = consumer.classified_sale_stream(message_stream(spark, tables_dir))
    bad = F.col("outcome") != F.lit(OUTCOME_READABLE)

    def write(batch, batch_id):
        rows = batch.select(*POSITION, "timestamp", *SALE_FIELDS, F.when(bad, F.col("outcome")).alias("reason"),
                            F.when(bad, F.col("raw")).alias("raw"), bad.alias("quarantined"))
        rows.write.mode("overwrite").partitionBy("quarantined").parquet(f"{work}/messages/batch_id={batch_id}")
    runner.run(classified, write, f"{work}/checkpoint", mode="append")
    return _decoded_messages(spark, work).where("not quarantined").select(*POSITION, "timestamp", *SALE_FIELDS)


def _decoded_messages(spark: SparkSession, work: str) -> DataFrame:
    sale = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SALE_RECORD_SCHEMA)
    schema = f"partition int, offset long, timestamp timestamp, {sale}, reason string, raw string, quarantined boolean"
    return spark.read.schema(schema).parquet(f"{work}/messages")


def quarantine_of_stream(spark: SparkSession, work: str) -> DataFrame:
    """The messages without a readable event time that ``stream_decode_to_table`` set aside in ``work``."""
    return _decoded_messages(spark, work).where("quarantined").select(*POSITION, "timestamp", "reason", "raw")


def stream_dedup_messages(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the whole log and pass each (topic, partition, offset) on exactly once to a table."""
    work = _work(spark, "stream_dedup_messages", work)
    out = f"{work}/messages"
    unique = message_stream(spark, tables_dir).dropDuplicates(list(LOG_POSITION))
    query = (unique.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)


def file_stream_record_totals(spark: SparkSession, tables_dir: str, work: str | None = None,
                              max_files: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Typed exports read as a file stream with a declared schema; per-shop minute totals, complete output.

    With ``processing_time`` the stream runs until stopped and takes up new files;
    otherwise it ends with the files present.
    """
    work = _work(spark, "file_stream_record_totals", work)
    table = f"{work}/totals"
    records = stream_named_table(spark, tables_dir, "sale_records", SALE_RECORD_SCHEMA,
                                 max_files or MAX_FILES_PER_TRIGGER)
    totals = streaming_revenue_totals(records, watermark=None)

    def write(batch, batch_id):
        flatten_window(batch).select(*TOTAL_COLUMNS).write.mode("overwrite").parquet(table)
    runner.run(totals, write, f"{work}/checkpoint", mode="complete",
               processing_time=processing_time).awaitTermination()
    return spark.read.parquet(table)


def start_producer(spark: SparkSession, tables_dir: str, work: str, topic: str = SALE_TOPIC, seed: int = DEFAULT_SEED,
                   publish: str = "table", servers: str | None = None, processing_time: str | None = None):
    """Start publishing the sales that ticks ask for; returns the running query.

    With ``processing_time`` it keeps publishing for new ticks until stopped, else it
    ends with the ticks present.  ``publish="kafka"`` streams the messages to the broker;
    ``publish="table"`` appends them to ``work/messages``, where each lands once.
    """
    ticks = stream_named_table(spark, tables_dir, "sale_ticks", TICK_SCHEMA)
    messages = as_messages(synthesize(spark, tables_dir, ticks, seed), topic)
    if publish == "kafka":
        from tillflow.sources.kafka import kafka_stream_writer
        writer = kafka_stream_writer(messages, f"{work}/checkpoint", servers=servers)
    else:
        writer = (messages.writeStream.format("parquet").option("path", f"{work}/messages")
                  .option("checkpointLocation", f"{work}/checkpoint"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def stream_sale_message_producer(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC,
                                 seed: int = DEFAULT_SEED, work: str | None = None) -> DataFrame:
    """The producer as a stream: ticks in, drawn and priced sale messages out, checkpointed."""
    work = _work(spark, "stream_sale_message_producer", work)
    start_producer(spark, tables_dir, work, topic, seed).awaitTermination()
    return spark.read.parquet(f"{work}/messages")


def start_shop(spark: SparkSession, tables_dir: str, work: str, topic: str = SALE_TOPIC, servers: str | None = None,
               processing_time: str = "1 second"):
    """Producer and consumer at once: new ticks become sales on ``topic``, and these totals per shop and minute.

    Both run until stopped.  Returns the two queries and the table that always holds the
    latest complete result.  With ``servers`` the topic is one of that Kafka broker, else
    a folder of messages in ``work``.
    """
    producing = start_producer(spark, tables_dir, f"{work}/producer", topic, publish="kafka" if servers else "table",
                               servers=servers, processing_time=processing_time)
    if servers:
        from tillflow.sources.kafka import read_kafka_stream
        published = read_kafka_stream(spark, topic, servers)
    else:
        producing.processAllAvailable()
        published = (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", str(MAX_FILES_PER_TRIGGER))
                     .parquet(f"{work}/producer/messages"))
    # The producer's messages arrive once each, so no positions need remembering.
    consuming, table = run_complete_totals(published, f"{work}/consumer", processing_time=processing_time, dedup=False,
                                           topic=topic)
    return producing, consuming, table


def producer_consumer_totals(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC,
                             work: str | None = None) -> DataFrame:
    """The totals of a consumer that ran beside the producer until all present ticks were sold."""
    producing, consuming, table = start_shop(spark, tables_dir, _work(spark, "producer_consumer_totals", work), topic)
    try:
        producing.processAllAvailable()
        consuming.processAllAvailable()
    finally:
        producing.stop()
        consuming.stop()
    return spark.read.parquet(table)
