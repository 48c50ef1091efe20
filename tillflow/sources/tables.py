"""Named Parquet tables in a folder, and the declared schemas of the inputs.

A tables folder holds one ``<name>.parquet`` entry per table (a file or a
folder of part files).  Streaming reads need a declared schema, so the
schemas of the tables the jobs read are stated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The message log's fixed envelope, as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Typed sale exports.
SALE_RECORD_SCHEMA = T.StructType([
    T.StructField("transactionTimestamp", T.TimestampType(), True),
    T.StructField("shopId", T.IntegerType(), True),
    T.StructField("productId", T.IntegerType(), True),
    T.StructField("amount", T.IntegerType(), True),
    T.StructField("totalCost", T.DoubleType(), True),
])

# The producer's clock: each tick asks for numberRecords sales.
TICK_SCHEMA = T.StructType([
    T.StructField("tickId", T.LongType(), True),
    T.StructField("tickTime", T.TimestampType(), True),
    T.StructField("numberRecords", T.IntegerType(), True),
    T.StructField("late", T.BooleanType(), True),
])

# The payload of till audit messages.
AUDIT_EVENT_SCHEMA = T.StructType([
    T.StructField("auditId", T.LongType(), True),
    T.StructField("tillId", T.StringType(), True),
    T.StructField("event", T.StringType(), True),
    T.StructField("at", T.TimestampType(), True),
])

SCHEMAS = {
    "sale_messages": ENVELOPE_SCHEMA,
    "sale_records": SALE_RECORD_SCHEMA,
    "sale_ticks": TICK_SCHEMA,
}


# Files that one micro-batch takes at most, so that a backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 100


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_location(tables_dir, name))


def is_single_file(tables_dir: str, name: str) -> bool:
    """True when table ``name`` is stored as one local file (so it is read in few splits)."""
    import os

    from tillflow.session import is_local_path, local_os_path
    location = table_location(tables_dir, name)
    return is_local_path(location) and os.path.isfile(local_os_path(location))


def stream_named_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                       max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming read of table ``name`` in ``tables_dir`` with a declared schema.

    A table stored as a folder of part files streams from that folder; a
    table stored as one file streams from ``tables_dir`` filtered to its file
    name, since a file stream source watches folders.
    """
    location = table_location(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(tables_dir, name):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(location)
