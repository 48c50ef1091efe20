"""Kafka adapters for the message log.

The jobs work on any DataFrame with the envelope columns, so a Kafka topic and
a stored replay of it are interchangeable.  These adapters need the
``spark-sql-kafka`` connector on the classpath; the broker address comes from
the caller or the ``TILLFLOW_KAFKA_SERVERS`` environment setting, with a local
default.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

DEFAULT_SERVERS = "localhost:9092"


def bootstrap_servers(servers: str | None = None) -> str:
    return servers or os.environ.get("TILLFLOW_KAFKA_SERVERS") or DEFAULT_SERVERS


def read_kafka_stream(spark: SparkSession, topic: str, servers: str | None = None,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; rows carry the seven envelope columns."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers(servers))
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_kafka_batch(spark: SparkSession, topic: str, servers: str | None = None) -> DataFrame:
    """The whole retained topic as a batch DataFrame, earliest to latest."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers(servers))
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())


def write_kafka_batch(messages: DataFrame, topic: str | None = None, servers: str | None = None) -> None:
    """Publish rows with ``value`` (and optional ``key``/``topic``) columns; every task sends."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers(servers))
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def kafka_stream_writer(messages: DataFrame, checkpoint: str, topic: str | None = None,
                        servers: str | None = None) -> DataStreamWriter:
    """A checkpointed streaming Kafka sink for ``messages``; call ``.start()``."""
    writer = (messages.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers(servers))
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    return writer
