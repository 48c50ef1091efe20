"""Weighted draws from declared discrete distributions.

A distribution is a weight table ``(given, value, weight, seq)``: one
distribution per ``given`` (e.g. products given a shop), or a single one when
``given`` is absent.  :func:`compile_intervals` turns it into cumulative
intervals in ``seq`` order, normalised by the distribution's total.  Running
sums are exact decimals, so one row's ``hi`` equals the next row's ``lo`` bit
for bit and the last ``hi`` is exactly 1.0.

A draw matches a uniform ``u`` in ``[0, 1)`` against the intervals: the first
row in ``seq`` order with positive weight and ``hi >= u``.  Instead of a range
(non-equi) join, intervals are cut at ``buckets`` equal-width points and
exploded to one row per bucket they overlap; the draw is then an equi-join on
``(given, floor(u * buckets))`` against that small, broadcast table, with the
interval test as a residual filter.  Each row meets one or two candidates.

Uniforms come from :func:`tillflow.functions.draws.uniform`, keyed on row
content, so draws never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import bounded_broadcast

_EXACT = "decimal(38,18)"
_NO_GIVEN = "_all"


def compile_intervals(weights: DataFrame, value_col: str, given_col: str | None = None,
                      weight_col: str = "weight", seq_col: str = "seq") -> DataFrame:
    """Cumulative intervals: ``given, value, seq, weight (normalised), lo, hi, raw_weight``."""
    given = F.col(given_col) if given_col else F.lit(None).cast("bigint")
    rows = weights.select(given.cast("bigint").alias("given"), F.col(value_col).cast("bigint").alias("value"),
                          F.col(seq_col).cast("int").alias("seq"), F.col(weight_col).cast("double").alias("raw_weight"))
    part = Window.partitionBy("given")
    ordered = part.orderBy("seq", "value")
    exact = F.col("raw_weight").cast(_EXACT)
    staged = rows.select(
        "*",
        F.sum(exact).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_through"),
        F.sum(exact).over(part).alias("_total"),
        F.row_number().over(part.orderBy(F.col("seq").desc(), F.col("value").desc())).alias("_from_end"))
    # A distribution without positive total has no intervals to draw from (nulls, never a failure).
    total = F.when(F.col("_total") > 0, F.col("_total").cast("double"))
    lo = (F.col("_through") - exact).cast("double") / total
    hi = F.when(F.col("_from_end") == 1, F.lit(1.0)).otherwise(F.col("_through").cast("double") / total)
    return staged.select("given", "value", "seq", (F.col("raw_weight") / total).alias("weight"),
                         lo.alias("lo"), hi.alias("hi"), "raw_weight")


def _bucket_count(intervals: DataFrame) -> int:
    largest = intervals.groupBy("given").count().agg(F.max("count")).first()[0] or 1
    size = 16
    while size < 4 * largest:
        size *= 2
    return size


def bucketed_intervals(intervals: DataFrame, buckets: int) -> DataFrame:
    """Positive-weight intervals, one row per equal-width bucket each overlaps."""
    first = F.floor(F.col("lo") * buckets).cast("int")
    last = F.least(F.floor(F.col("hi") * buckets).cast("int"), F.lit(buckets - 1))
    return (intervals.filter((F.col("raw_weight") > 0) & F.col("lo").isNotNull())
            .select(F.coalesce(F.col("given"), F.lit(-1)).alias("_given_key"),
                    F.col("value").alias("_drawn"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                    F.explode(F.sequence(first, last)).alias("_bucket")))


def draw(df: DataFrame, u_col: str, intervals: DataFrame, out_col: str, given_col: str | None = None,
         buckets: int | None = None, max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Add ``out_col``: the value drawn for uniform ``u_col`` (null when no interval matches).

    With ``given_col`` the distribution is chosen per row; a null or unknown
    given yields null.
    """
    buckets = buckets or _bucket_count(intervals)
    table = bounded_broadcast(bucketed_intervals(intervals, buckets), max_broadcast_rows)
    u = F.col(u_col)
    probe = df.withColumn("_bucket", F.least(F.floor(u * buckets).cast("int"), F.lit(buckets - 1)))
    if given_col:
        probe = probe.withColumn("_given_key", F.col(given_col).cast("bigint"))
    else:
        probe = probe.withColumn("_given_key", F.lit(-1).cast("bigint"))
    inside = ((u > F.col("_lo")) | ((u == 0) & (F.col("_lo") == 0))) & (u <= F.col("_hi"))
    cond = [probe["_given_key"] == table["_given_key"], probe["_bucket"] == table["_bucket"], inside]
    joined = probe.join(table, cond, "left")
    cols = [c for c in df.columns if c != out_col]
    return joined.select(*[probe[c] for c in cols], F.col("_drawn").alias(out_col))


def expand_slots(ticks: DataFrame, count_col: str = "numberRecords", index_col: str = "recordIndex") -> DataFrame:
    """One row per requested record: ``index_col`` = 1..count; a count of 0 or null gives none."""
    n = F.col(count_col)
    slots = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return ticks.select("*", F.explode(slots).alias(index_col))


def backdate(ts_col: str, flag_col: str, by_us: int):
    """``ts`` moved back by ``by_us`` microseconds where ``flag`` is true; unchanged otherwise."""
    ts = F.col(ts_col)
    moved = F.timestamp_micros(F.unix_micros(ts) - F.lit(by_us))
    return F.when(F.col(flag_col) == F.lit(True), moved).otherwise(ts)


def occurrences(df: DataFrame, cols: list[str], occurrence_col: str = "occurrence",
                chunk: int = 65_536) -> DataFrame:
    """Every input row once per copy, numbered within its set of equal rows.

    Equal rows carry no key of their own, so draws keyed on content alone
    would repeat for them.  Counting copies (map-side combined), cutting large
    counts into chunks and spreading the chunks over tasks gives each copy a
    stable number without moving a hot group through one task.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = counted.select(*cols, "_copies",
                            F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk).cast("bigint")))
                            .alias("_chunk"))
    spread = chunks.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)
    return spread.select(*cols, F.explode(F.sequence(first, last)).alias(occurrence_col))
