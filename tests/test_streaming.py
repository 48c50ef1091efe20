"""Streaming behaviour: the recorded golden trace, watermark drops, restarts, idempotent merges."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tillflow.sources.tables import ENVELOPE_SCHEMA
from tillflow.streaming import consumer, merge, runner

UTC = dt.timezone.utc

# Sales of the recorded consumer run (all on 2019-03-26), one list per micro-batch:
# (time, shopId, productId, amount, totalCost).  Batches 10 and 11 extend it with a real drop.
TRACE = [
    [("08:50:30.174", 1, 2, 1, 40.0), ("08:50:30.174", 1, 3, 3, 45.0)],
    [("08:51:30.174", 1, 2, 1, 40.0), ("08:51:30.174", 1, 4, 1, 22.0)],
    [("08:52:30.174", 1, 2, 1, 40.0), ("08:52:30.174", 1, 2, 2, 80.0)],
    [("08:53:30.174", 2, 2, 1, 40.0)],
    [("08:53:30.175", 2, 2, 1, 40.0)],
    [("08:54:30.174", 2, 3, 1, 15.0), ("08:54:30.174", 1, 2, 1, 40.0)],
    [("08:55:30.175", 1, 2, 1, 40.0), ("08:55:30.175", 1, 1, 2, 19.98)],
    [("08:51:30.174", 1, 4, 2, 44.0)],
    [("08:57:30.175", 1, 2, 2, 80.0), ("08:57:30.175", 1, 4, 1, 22.0)],
    [("08:50:45.000", 1, 3, 1, 15.0)],
    [("08:50:50.000", 1, 4, 1, 22.0), ("08:52:10.000", 1, 2, 1, 40.0)],
]

# Update output per micro-batch: (window start minute, shopId, sum, count).
UPDATES = [
    [("08:50", 1, 85.0, 2)],
    [("08:51", 1, 62.0, 2)],
    [("08:52", 1, 120.0, 2)],
    [("08:53", 2, 40.0, 1)],
    [("08:53", 2, 80.0, 2)],
    [("08:54", 2, 15.0, 1), ("08:54", 1, 40.0, 1)],
    [("08:55", 1, 59.980000000000004, 2)],
    [("08:51", 1, 106.0, 3)],
    [("08:57", 1, 102.0, 2)],
    [("08:50", 1, 100.0, 3)],
    [("08:52", 1, 160.0, 3)],
]


def _payload(t, shop, product, amount, cost):
    # Indented like the producer's messages.
    return json.dumps({"transactionTimestamp": f"2019-03-26 {t}", "shopId": shop, "productId": product,
                       "amount": amount, "totalCost": cost}, indent=2)


def _land_trace(spark, landing):
    offset = 0
    broker = dt.datetime(2019, 3, 26, 9, 0, tzinfo=UTC)
    for i, batch in enumerate(TRACE):
        rows = []
        for sale in batch:
            rows.append((None, _payload(*sale).encode(), "shops_records", 0, offset, broker, 0))
            offset += 1
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{i:03d}")
        time.sleep(1.05)


def _stream(spark, landing):
    return (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(landing))


@pytest.fixture(scope="module")
def trace_landing(spark):
    landing = tempfile.mkdtemp(prefix="trace-")
    _land_trace(spark, landing)
    return landing


def _collect_batches(spark, landing, mode):
    seen = {}

    def sink(batch, batch_id):
        rows = consumer.flat_totals(batch).collect()
        seen[batch_id] = sorted((r.window_start.strftime("%H:%M"), r.shopId, r.total_cost, r.txn_count)
                                for r in rows)
    work = tempfile.mkdtemp(prefix="trace-run-")
    totals = consumer.revised_totals if mode == "update" else consumer.consumer_totals
    query = runner.run(totals(_stream(spark, landing)), sink, f"{work}/chk", mode=mode)
    return seen, query


def test_update_output_follows_recorded_trace(spark, trace_landing):
    seen, query = _collect_batches(spark, trace_landing, "update")
    emitted = [seen[b] for b in sorted(seen) if seen[b]]
    assert emitted == [sorted(u) for u in UPDATES]
    assert sum(dropped for _, _, dropped in runner.observed_drops(query)) == 1
    # Positions are forgotten with their windows: only sales from 08:52 on are still remembered.
    positions = [o.numRowsTotal for o in query.recentProgress[-1].stateOperators if o.operatorName == "dedupe"]
    assert sum(positions) == sum(sale[0] >= "08:52" for batch in TRACE for sale in batch) == 11


def test_complete_output_drops_nothing(spark, trace_landing):
    seen, _ = _collect_batches(spark, trace_landing, "complete")
    final = seen[max(seen)]
    assert len(final) == 8
    assert ("08:50", 1, 122.0, 4) in final
    assert ("08:52", 1, 160.0, 3) in final


def test_update_table_keeps_latest_emission(spark, trace_landing):
    from tillflow.plans import streams
    work = tempfile.mkdtemp(prefix="trace-table-")
    _, table = streams.run_update_totals(_stream(spark, trace_landing), work)
    rows = sorted((r.window_start.strftime("%H:%M"), r.shopId, r.total_cost, r.txn_count)
                  for r in streams.latest_totals(spark, table).collect())
    assert ("08:50", 1, 100.0, 3) in rows and ("08:51", 1, 106.0, 3) in rows and ("08:52", 1, 160.0, 3) in rows
    assert len(rows) == 8


def test_merge_is_idempotent_per_batch(spark, scratch_dir):
    table = os.path.join(scratch_dir, "idempotent_totals")
    schema = "window_start timestamp, window_end timestamp, shopId int, total_cost double, txn_count bigint"
    t0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)
    t1 = t0 + dt.timedelta(minutes=1)
    first = spark.createDataFrame([(t0, t1, 1, 10.0, 1), (t0, t1, None, None, 2)], schema)
    second = spark.createDataFrame([(t0, t1, 1, 5.0, 1), (t0, t1, None, 3.0, 1), (t1, t1, 2, 1.0, 1)], schema)
    keys, sums, counts = ["window_start", "window_end", "shopId"], ["total_cost"], ["txn_count"]
    for batch_id, df in [(0, first), (1, second), (1, second), (0, first)]:
        merge.merge_totals(spark, df, table, batch_id, keys, sums, counts)
    got = sorted((r.shopId or -1, r.total_cost, r.txn_count) for r in spark.read.parquet(table).collect())
    assert got == [(-1, 3.0, 3), (1, 15.0, 2), (2, 1.0, 1)]


def test_merge_stream_survives_restarts(spark, sf0001):
    """Log slices land in rounds; the stream stops after each and resumes from its checkpoint."""
    from tests.compare import assert_same_rows, spark_rows
    from tillflow.plans import message_log, streams
    work = tempfile.mkdtemp(prefix="restart-")
    landing = f"{work}/landing"
    log = spark.read.parquet(f"{sf0001}/sale_messages.parquet").withColumn(
        "_slice", F.pmod(F.xxhash64("partition", "offset"), F.lit(3)))
    result = None
    for s in range(3):
        log.filter(F.col("_slice") == s).drop("_slice").coalesce(1).write.parquet(f"{landing}/s{s}")
        result = streams.merge_stream_from_files(spark, landing, f"{work}/run", max_files=1)
    cols = streams.TOTAL_COLUMNS
    want = spark_rows(message_log.shop_minute_revenue(spark, sf0001), cols)
    assert_same_rows(spark_rows(result, cols), want, [0, 2], label="restarted merge stream")


def test_complete_stream_equals_backfill(spark, sf0001):
    from tests.compare import assert_same_rows, spark_rows
    from tillflow.plans import message_log, streams
    cols = streams.TOTAL_COLUMNS
    got = spark_rows(streams.shop_minute_revenue_stream(spark, sf0001), cols)
    want = spark_rows(message_log.shop_minute_revenue(spark, sf0001), cols)
    assert_same_rows(got, want, [0, 2], label="complete stream")


def test_stream_dedup_passes_each_position_once(spark, sf0001):
    from tillflow.plans import streams
    got = streams.stream_dedup_messages(spark, sf0001)
    log = spark.read.parquet(f"{sf0001}/sale_messages.parquet")
    assert got.count() == log.select("topic", "partition", "offset").distinct().count()
    assert got.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_decode_to_tables_splits_every_message_once(spark, sf0001):
    from tillflow.plans import streams
    from tests.compare import assert_same_rows, duck_rows, spark_rows
    from tests.conftest import duck_for
    from tillflow.plans.message_log_sql import QUARANTINED_MESSAGES_SQL
    work = tempfile.mkdtemp(prefix="decode-")
    sales = streams.stream_decode_to_table(spark, sf0001, work)
    log = spark.read.parquet(f"{sf0001}/sale_messages.parquet").filter("topic = 'shops_records'")
    positions = log.select("partition", "offset").distinct().count()
    quarantined = streams.quarantine_of_stream(spark, work)
    columns = ["partition", "offset", "timestamp", "reason", "raw"]
    assert_same_rows(spark_rows(quarantined, columns), duck_rows(duck_for(sf0001), QUARANTINED_MESSAGES_SQL, columns),
                     [0, 1], label="quarantine")
    assert sales.count() + quarantined.count() == positions
    assert sales.join(quarantined, ["partition", "offset"]).count() == 0


def test_consumer_plan_has_one_exchange_and_one_state_store(spark, trace_landing, capsys):
    """Without position de-duplication (a Kafka source) the consumer is scan, decode, one shuffle, one state."""
    work = tempfile.mkdtemp(prefix="shape-")
    totals = consumer.consumer_totals(_stream(spark, trace_landing), dedup=False)
    # The sink must execute each batch: stateful operators commit their state only when it runs.
    def discard(batch, batch_id):
        batch.write.format("noop").mode("overwrite").save()
    query = runner.run(totals, discard, f"{work}/chk", mode="update")
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("StateStoreSave") == 1
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_rerun_of_a_merged_batch_changes_nothing(spark, sf0001):
    """A crash after the merge but before the checkpoint commit makes Spark run the batch again."""
    from tests.compare import assert_same_rows, spark_rows
    from tillflow.plans import message_log, streams
    work = tempfile.mkdtemp(prefix="rerun-")
    landing = f"{work}/landing"
    spark.read.parquet(f"{sf0001}/sale_messages.parquet").coalesce(1).write.parquet(f"{landing}/all")
    first = spark_rows(streams.merge_stream_from_files(spark, landing, f"{work}/run"), streams.TOTAL_COLUMNS)
    commits = os.path.join(work, "run", "checkpoint", "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    # This test's own checkpoint: forget the last commit (and its checksum file).
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = spark_rows(streams.merge_stream_from_files(spark, landing, f"{work}/run"), streams.TOTAL_COLUMNS)
    want = spark_rows(message_log.shop_minute_revenue(spark, sf0001), streams.TOTAL_COLUMNS)
    assert_same_rows(first, want, [0, 2], label="first run")
    assert_same_rows(again, want, [0, 2], label="after re-run")


def test_two_streams_add_to_one_table(spark):
    rows = [(dt.datetime(2026, 3, 2, 10, tzinfo=UTC), 1, 5.0, 1)]
    batch = spark.createDataFrame(rows, "window_start timestamp, shopId int, total_cost double, txn_count long")
    table = f"{tempfile.mkdtemp(prefix='two-streams-')}/totals"
    for source in ("first", "second", "first"):
        merge.merge_totals(spark, batch, table, 0, ["window_start", "shopId"], ["total_cost"], ["txn_count"],
                           source=source)
    assert spark.read.parquet(table).select("total_cost", "txn_count").collect() == [(10.0, 2)]


def test_an_unreadable_table_is_not_replaced(spark):
    table = tempfile.mkdtemp(prefix="unreadable-")
    with open(f"{table}/part-0.parquet", "w") as file:
        file.write("not parquet")
    batch = spark.createDataFrame([(dt.datetime(2026, 3, 2, tzinfo=UTC), 1.0, 1)],
                                  "window_start timestamp, total_cost double, txn_count long")
    with pytest.raises(Exception):
        merge.merge_totals(spark, batch, table, 0, ["window_start"], ["total_cost"], ["txn_count"])
    assert os.listdir(table).count("part-0.parquet") == 1


def test_consumer_follows_the_named_topic(spark):
    from tillflow.plans import streams
    landing, work = (tempfile.mkdtemp(prefix="topic-") for _ in range(2))
    row = (None, _payload("08:00:00.000", 1, 2, 1, 40.0).encode(), "other_shops", 0, 1,
           dt.datetime(2019, 3, 26, 9, tzinfo=UTC), 0)
    spark.createDataFrame([row], ENVELOPE_SCHEMA).write.mode("overwrite").parquet(landing)
    _, table = streams.run_complete_totals(_stream(spark, landing), work, topic="other_shops", preview_rows=5)
    assert [r.total_cost for r in spark.read.parquet(table).collect()] == [40.0]


def test_late_messages_are_counted_one_by_one(spark):
    """Made up for the test: three late sales of one shop and minute, one of them delivered twice."""
    landing, work = tempfile.mkdtemp(prefix="drops-"), tempfile.mkdtemp(prefix="drops-run-")
    broker = dt.datetime(2019, 3, 26, 9, 0, tzinfo=UTC)
    late = [(10, "08:00:01.000"), (11, "08:00:02.000"), (12, "08:00:03.000"), (12, "08:00:03.000")]
    for i, sales in enumerate([[(0, "08:50:00.000")], [(1, "08:51:00.000")], [*late, (13, "08:52:00.000")]]):
        rows = [(None, _payload(t, 1, 2, 1, 1.0).encode(), "shops_records", 0, offset, broker, 0) for offset, t in sales]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{i}")
        time.sleep(1.05)
    from tillflow.plans import streams
    query, table = streams.run_update_totals(_stream(spark, landing), work, count_drops=True)
    assert sum(dropped for _, _, dropped in runner.observed_drops(query)) == 3
    assert {r.txn_count for r in streams.latest_totals(spark, table).collect()} == {1}


def test_producer_and_consumer_run_until_stopped(spark, sf0001):
    """New ticks are sold and counted while both sides run."""
    from pyspark.sql import functions as F

    from tillflow.plans import streams
    tables, work = tempfile.mkdtemp(prefix="shop-"), tempfile.mkdtemp(prefix="shop-run-")
    for name in ("shop_weights", "product_weights", "amount_weights", "product_prices"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    ticks = spark.read.parquet(f"{sf0001}/sale_ticks.parquet").orderBy("tickId").limit(40).cache()
    first = ticks.orderBy("tickId").limit(15)
    first.coalesce(1).write.parquet(f"{tables}/sale_ticks.parquet")
    producing, consuming, table = streams.start_shop(spark, tables, work, topic="any_topic")

    def sold_in(published):
        producing.processAllAvailable()
        consuming.processAllAvailable()
        sold = spark.read.parquet(table).groupBy("window_start").agg(F.sum("txn_count").alias("n")).collect()
        event = F.col("tickTime") - F.expr("CASE WHEN late THEN INTERVAL 5 MINUTES ELSE INTERVAL 0 MINUTES END")
        asked = published.groupBy(F.date_trunc("minute", event).alias("m")).agg(F.sum("numberRecords").alias("n"))
        assert {tuple(r) for r in sold} == {tuple(r) for r in asked.where("n > 0").collect()}

    try:
        sold_in(first)
        assert producing.isActive and consuming.isActive
        ticks.join(first, "tickId", "left_anti").coalesce(1).write.mode("append").parquet(f"{tables}/sale_ticks.parquet")
        sold_in(ticks)
    finally:
        producing.stop()
        consuming.stop()
    assert not producing.isActive and not consuming.isActive
