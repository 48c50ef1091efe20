"""Options that the Kafka adapters pass, lag quantiles against exact ranks, the printed preview."""

from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

from tests.conftest import duck_for
from tillflow.plans import message_log, streams
from tillflow.plans.message_log_sql import DECODED_SALE_MESSAGES_CTE
from tillflow.sources import kafka


class Recorder:
    """Stands in for Spark's reader or writer and keeps what it is given."""

    def __init__(self):
        self.options, self.kind, self.saved = {}, None, False

    def format(self, kind):
        self.kind = kind
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self

    def save(self):
        self.saved = True


def test_kafka_readers_subscribe_to_the_named_topic_from_its_start():
    session = SimpleNamespace(readStream=Recorder(), read=Recorder())
    stream = kafka.read_kafka_stream(session, "tills", "broker:1", max_offsets_per_trigger=500)
    assert stream.kind == "kafka" and stream.options == {
        "kafka.bootstrap.servers": "broker:1", "subscribe": "tills", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500"}
    batch = kafka.read_kafka_batch(session, "tills", "broker:1")
    assert batch.options == {"kafka.bootstrap.servers": "broker:1", "subscribe": "tills",
                             "startingOffsets": "earliest", "endingOffsets": "latest"}


def test_kafka_writers_name_the_topic_and_the_checkpoint(monkeypatch):
    monkeypatch.setenv("TILLFLOW_KAFKA_SERVERS", "other:2")
    messages = SimpleNamespace(write=Recorder(), writeStream=Recorder())
    kafka.write_kafka_batch(messages, "tills")
    assert messages.write.saved and messages.write.options == {"kafka.bootstrap.servers": "other:2", "topic": "tills"}
    writer = kafka.kafka_stream_writer(messages, "/checkpoints/tills")
    assert writer.options == {"kafka.bootstrap.servers": "other:2", "checkpointLocation": "/checkpoints/tills"}


def test_lag_quantiles_are_close_to_exact_ranks(spark, sf0001):
    lags = defaultdict(list)
    for shop, lag in duck_for(sf0001).execute(f"""
            WITH {DECODED_SALE_MESSAGES_CTE}
            SELECT shopId, (epoch_us(timestamp) - epoch_us(transactionTimestamp)) / 1e6 FROM sales""").fetchall():
        lags[shop].append(lag)
    rows = message_log.event_lag_quantiles(spark, sf0001).collect()
    assert {r.shopId: r.messages for r in rows} == {shop: len(values) for shop, values in lags.items()}
    for row in rows:
        values = lags[row.shopId]
        assert abs(row.min_lag_s - min(values)) < 1e-6 and abs(row.max_lag_s - max(values)) < 1e-6
        for share, found in ((0.5, row.p50_lag_s), (0.9, row.p90_lag_s), (0.99, row.p99_lag_s)):
            slack = 0.001 * len(values) + 1
            assert sum(v < found - 1e-6 for v in values) <= share * len(values) + slack
            assert sum(v <= found + 1e-6 for v in values) >= share * len(values) - slack


def test_preview_prints_the_first_rows_in_full(spark, sf0001, capsys):
    shown = streams.console_preview(spark, sf0001, rows=7)
    assert shown.count() == 7
    printed = capsys.readouterr().out
    last = printed[printed.rindex("Batch: "):]
    assert sum(line.startswith("|") for line in last.splitlines()) == 1 + 7
    assert "..." not in last
