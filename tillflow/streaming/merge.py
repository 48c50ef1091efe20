"""Idempotent merges of per-batch totals into a stored totals table.

The stored table is Parquet partitioned by the UTC day of ``window_start``,
so a merge rewrites only the days a batch touches.  Without a transactional
table format, exactly-once needs a small protocol, keyed by a batch id
(the micro-batch id, or a name for a one-off backfill):

1. if the commit log lists the id as applied, do nothing;
2. unless the log lists it as staged, read the touched days, combine them with
   the batch and write the result to a staging folder, then log "staged";
3. overwrite the touched day partitions from the staging folder and log
   "applied".

A failure before (2) completes leaves the table untouched, so the batch is
recomputed; a failure after it re-applies the staged result, which is the same
every time.  Either way a batch counts once.  Several streams may add to one
table, but one after the other: merges that run at the same time can overwrite
each other's days.

``how="add"`` adds the batch's sums and counts to stored rows;
``how="replace"`` overwrites stored rows with the batch's values (for update
output, whose rows are already cumulative).  Keys match null-safely.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PARTITION_COL = "window_day"


def _day_number(time_col: str):
    """Days since the epoch of a UTC instant; independent of the session time zone."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(86_400_000_000)).cast("int")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _log_path(table: str) -> str:
    return f"{table}_commits"


def _batch_log(table: str, batch_id: str) -> str:
    # One folder per batch id keeps the check independent of how many batches ran before.
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in batch_id)
    return f"{_log_path(table)}/batch={safe}"


def _states(spark: SparkSession, table: str, batch_id: str) -> set[str]:
    log = _read_or_none(spark, _batch_log(table, batch_id))
    if log is None:
        return set()
    return {r["state"] for r in log.select("state").distinct().collect()}


def _log(spark: SparkSession, table: str, batch_id: str, state: str) -> None:
    row = spark.createDataFrame([(batch_id, state)], "batch_id string, state string")
    row.coalesce(1).write.mode("append").parquet(_batch_log(table, batch_id))


def _add(a: str, b: str):
    left, right = F.col(f"_old.{a}"), F.col(f"_new.{b}")
    return F.when(left.isNull(), right).when(right.isNull(), left).otherwise(left + right)


def combine(old: DataFrame | None, new: DataFrame, keys: list[str], sums: list[str], counts: list[str],
            how: str = "add") -> DataFrame:
    """Stored rows merged with batch rows by ``keys`` (null-safe)."""
    cols = [*keys, *sums, *counts]
    new = new.select(*cols)
    if old is None:
        return new
    old = old.select(*cols)
    cond = None
    for k in keys:
        c = F.col(f"_old.{k}").eqNullSafe(F.col(f"_new.{k}"))
        cond = c if cond is None else (cond & c)
    present = F.col("_new._present").isNotNull()
    joined = old.alias("_old").join(new.withColumn("_present", F.lit(True)).alias("_new"), cond, "full")
    out = [F.when(present, F.col(f"_new.{k}")).otherwise(F.col(f"_old.{k}")).alias(k) for k in keys]
    if how == "add":
        out += [_add(s, s).alias(s) for s in sums]
        out += [(F.coalesce(F.col(f"_old.{c}"), F.lit(0)) + F.coalesce(F.col(f"_new.{c}"), F.lit(0))).alias(c)
                for c in counts]
    elif how == "replace":
        out += [F.when(present, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in [*sums, *counts]]
    else:
        raise ValueError(f"unknown merge {how!r}")
    return joined.select(*out)


def merge_totals(spark: SparkSession, batch: DataFrame, table: str, batch_id: str | int,
                 keys: list[str], sums: list[str], counts: list[str], how: str = "add",
                 time_col: str = "window_start", source: str = "") -> None:
    """Merge ``batch`` into the stored ``table`` exactly once for ``batch_id`` of ``source``.

    Streams number their micro-batches from 0, so each names itself as ``source``.
    """
    origin = hashlib.sha256(source.encode()).hexdigest()[:16] if source else "backfill"
    batch_id = f"{origin}-{batch_id}"
    states = _states(spark, table, batch_id)
    if states:
        # A re-run micro-batch must still execute: stateful operators upstream commit their
        # state only when the batch runs.  Its rows are not merged again.
        batch.write.format("noop").mode("overwrite").save()
    if "applied" in states:
        return
    # A batch is staged only after the one before it was applied, so one copy is enough.
    staging = f"{table}_staging/{origin}"
    if "staged" not in states:
        new = batch.withColumn(PARTITION_COL, _day_number(time_col)).persist()
        try:
            days = [r[0] for r in new.select(PARTITION_COL).distinct().collect()]
            current = _read_or_none(spark, table)
            if current is not None:
                current = current.filter(F.col(PARTITION_COL).isin(days))
            merged = combine(current, new, [*keys], sums, counts, how)
            merged = merged.withColumn(PARTITION_COL, _day_number(time_col))
            merged.write.mode("overwrite").parquet(staging)
        finally:
            new.unpersist()
        _log(spark, table, batch_id, "staged")
    # Rebalancing lets adaptive execution write right-sized files per touched day.
    staged = spark.read.parquet(staging).hint("rebalance", PARTITION_COL)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COL).parquet(table))
    _log(spark, table, batch_id, "applied")


def read_totals(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table).select(*columns)


# --- changelogs of update output -----------------------------------------------------------------

def append_changes(batch: DataFrame, changelog: str, batch_id: int) -> str:
    """Store one micro-batch of update output under its batch id (a re-run rewrites the same folder)."""
    path = f"{changelog}/batch_id={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    return path


def latest_changes(spark: SparkSession, changelog: str, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that emitted it.

    Update output re-emits a group with its cumulative values whenever it
    changes, so the latest emission is the group's current value.  Resolving
    it is an ordinary aggregation (combined per task before the shuffle).
    """
    changes = spark.read.parquet(changelog)
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
