"""The message log: topic selection, replay clean-up and decoded sales.

A log table holds the Kafka envelope.  A replay or restart can store the same
(topic, partition, offset) more than once; such rows are copies - equal in
every column - so each message is kept once.  Because copies are whole-row
equal, rows holding text or bytes are cleaned with a whole-row ``distinct``
(a hash aggregation; keeping the first copy of variable-length columns would
need a sort-based one), and narrow decoded rows with ``dropDuplicates`` on the
log position, which is cheaper for fixed-width columns.  Both combine copies
inside each task before the shuffle, and both shuffle on keys that include the
log position, which spread evenly whatever the shop or payload skew.  The
clean-up runs after decoding and projection, so only narrow rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.codec import SALE_FIELDS, decode_sales, decode_sales_with_outcome

SALE_TOPIC = "shops_records"
AUDIT_TOPIC = "shop_audit"
POSITION = ("partition", "offset")
LOG_POSITION = ("topic", "partition", "offset")


def select_topic(log: DataFrame, topic: str = SALE_TOPIC) -> DataFrame:
    """Rows of one topic, matched exactly; the filter reaches the Parquet scan."""
    return log.filter(F.col("topic") == F.lit(topic))


def unique_messages(log: DataFrame) -> DataFrame:
    """Each log position once; copies of a position are equal rows, so whole-row distinct suffices."""
    return log.distinct()


def read_topic(log: DataFrame, topic: str = SALE_TOPIC) -> DataFrame:
    """One topic from its earliest offset: each (partition, offset) once, envelope unchanged."""
    return unique_messages(select_topic(log, topic))


def decoded_messages(log: DataFrame, topic: str = SALE_TOPIC,
                     carry: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Every message of ``topic`` once, with its position, ``carry`` columns and decoded fields."""
    keep = (*POSITION, *carry)
    decoded = decode_sales(select_topic(log, topic), "value", keep=keep)
    return decoded.dropDuplicates(list(POSITION))


def datable_sales(log: DataFrame, topic: str = SALE_TOPIC,
                  carry: tuple[str, ...] = ("timestamp",),
                  fields: tuple[str, ...] = SALE_FIELDS) -> DataFrame:
    """Messages with a readable event time, each once.

    The event-time test runs after the clean-up: placed before it,
    the optimizer would push it into the scan and parse every payload twice.
    """
    keep = (*POSITION, *carry)
    decoded = decode_sales(select_topic(log, topic), "value", keep=keep)
    cols = list(dict.fromkeys([*keep, "transactionTimestamp", *fields]))
    unique = decoded.select(*cols).dropDuplicates(list(POSITION))
    return unique.filter(F.col("transactionTimestamp").isNotNull())


def classified_messages(log: DataFrame, topic: str = SALE_TOPIC,
                        carry: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Every message of ``topic`` once, decoded, with its decode ``outcome`` and text ``raw``."""
    keep = (*POSITION, *carry)
    decoded = decode_sales_with_outcome(select_topic(log, topic), "value", keep=keep)
    return decoded.distinct()
