"""Operators against brute-force Python versions on small made-up rows, odd cases included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillflow.operators import lateness
from tillflow.operators.sampling import compile_intervals, draw, occurrences

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)


def _brute_watermarks(rows, delay_s=300):
    out = {}
    for i, (arrival, event, _) in enumerate(rows):
        earlier = [e for a, e, _ in rows if a < arrival]
        wm = max(earlier) - dt.timedelta(seconds=delay_s) if earlier else None
        start = event.replace(second=0, microsecond=0)
        end = start + dt.timedelta(minutes=1)
        out[i] = (wm, wm is not None and end <= wm)
    return out


def test_watermark_at_arrival_matches_brute_force(spark):
    # Made-up arrivals: bursts sharing one broker instant, a sale stamped far in the future,
    # late sales hours behind, null shops, and arrivals spread over several days.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        arrival = BASE + dt.timedelta(seconds=rng.choice([0, 1, 1, 2, 60, 61, 3600, 86400 + 5]) + i * 37)
        event = arrival - dt.timedelta(seconds=rng.choice([0, 3, 45, 200, 400, 7200]))
        rows.append((arrival, event, rng.choice([1, 2, None])))
    rows.append((BASE + dt.timedelta(seconds=500), BASE + dt.timedelta(days=3), 9))
    rows.append((BASE + dt.timedelta(seconds=500), BASE - dt.timedelta(days=1), None))
    df = spark.createDataFrame([(i, a, e, s) for i, (a, e, s) in enumerate(rows)],
                               "id int, timestamp timestamp, transactionTimestamp timestamp, shopId int")
    got = {r.id: (r.watermark, r.late) for r in lateness.arrival_watermarks(df).collect()}
    want = _brute_watermarks(rows)
    assert len(got) == len(rows)
    for i, (wm, late) in want.items():
        g_wm, g_late = got[i]
        g_wm = None if g_wm is None else g_wm.replace(tzinfo=UTC) if g_wm.tzinfo is None else g_wm
        assert (g_wm, g_late) == (wm, late), i


def test_late_counts_shrink_as_the_delay_grows(spark, sf0001):
    from tillflow.plans import message_log
    rows = sorted((r.delay_minutes, r.late_messages) for r in message_log.watermark_delay_coverage(spark, sf0001).collect())
    counts = [c for _, c in rows]
    assert counts == sorted(counts, reverse=True)


def _brute_draw(weights, u):
    total = sum(w for _, w in weights)
    if total <= 0:
        return None
    acc = 0.0
    for value, w in weights:
        hi = (acc + w) / total
        if w > 0 and hi >= u:
            return value
        acc += w
    return None


def test_draw_matches_first_interval_reaching_u(spark):
    # Made-up distributions: unnormalised totals, zero weights first, middle and last.
    dists = {1: [(10, 0.0), (11, 2.0), (12, 0.0), (13, 1.0), (14, 1.0), (15, 0.0)],
             2: [(20, 0.5), (21, 0.5)],
             3: [(30, 0.0)]}
    weights = spark.createDataFrame([(g, v, w, i + 1) for g, rows in dists.items() for i, (v, w) in enumerate(rows)],
                                    "shopId bigint, productId bigint, weight double, seq int")
    intervals = compile_intervals(weights, "productId", "shopId")
    bounds = {(r.given, r.value): (r.lo, r.hi) for r in intervals.collect()}
    assert bounds[(1, 15)][1] == 1.0 and bounds[(2, 21)][1] == 1.0
    us = [0.0, 0.25, 0.5, 0.5000001, 0.75, 0.9999999, bounds[(1, 11)][1], bounds[(1, 13)][1]]
    us += [random.Random(3).random() for _ in range(50)]
    probes = spark.createDataFrame([(i, g, u) for i, u in enumerate(us) for g in (1, 2, 3, 4, None)],
                                   "id int, shopId bigint, u double")
    got = {(r.id, r.shopId): r.drawn for r in draw(probes, "u", intervals, "drawn", given_col="shopId").collect()}
    for i, u in enumerate(us):
        for g in (1, 2, 3, 4, None):
            want = _brute_draw(dists[g], u) if g in dists else None
            assert got[(i, g)] == want, (i, g, u)


def test_occurrences_number_every_copy(spark):
    # Made-up rows: one row repeated many times (a hot group), nulls, and singletons.
    rows = [(1, "a")] * 300 + [(None, None)] * 3 + [(2, "b"), (3, None)]
    df = spark.createDataFrame(rows, "k int, s string")
    out = occurrences(df, ["k", "s"], chunk=64)
    got = sorted((r.k if r.k is not None else -1, r.s or "", r.occurrence) for r in out.collect())
    want = sorted([(1, "a", i) for i in range(1, 301)] + [(-1, "", i) for i in range(1, 4)]
                  + [(2, "b", 1), (3, "", 1)])
    assert got == want
    assert out.filter(F.col("occurrence").isNull()).count() == 0
