"""Event-time analytics for shop sales on Spark.

The package decodes sale messages from a message log, rolls them up into
per-shop event-time windows (batch and Structured Streaming alike), audits
late data against a watermark, prices and encodes sales, and draws
reproducible weighted synthetic sales from declared distributions.

Sub-packages:

* ``functions`` - Column expressions (JSON codec, time buckets, hashed draws, money).
* ``sources``   - table, message-log and Kafka readers and writers.
* ``operators`` - DataFrame -> DataFrame building blocks (rollups, pricing, sampling, ...).
* ``streaming`` - Structured Streaming jobs, idempotent table merges and sinks.
* ``plans``     - the named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
