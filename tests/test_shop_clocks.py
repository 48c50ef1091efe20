"""Per-shop watermarks on sales made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from tillflow.plans import streams
from tillflow.sources.tables import ENVELOPE_SCHEMA

START = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def _message(offset, arrival_s, event_s, shop, cost):
    event = (START + dt.timedelta(seconds=event_s)).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
    value = json.dumps({"transactionTimestamp": event, "shopId": shop, "productId": 1, "amount": 1, "totalCost": cost})
    return None, value.encode(), "shops_records", 0, offset, START + dt.timedelta(seconds=arrival_s), 0


def _final_totals(spark, folder, sales, cuts):
    """Run the stream once for each batch of arrivals that ``cuts`` ends, going on from its checkpoint."""
    for number, (low, high) in enumerate(zip([-1, *cuts], [*cuts, 10**9])):
        rows = [_message(i, *sale) for i, sale in enumerate(sales) if low < sale[0] <= high]
        spark.createDataFrame(rows + rows[:2], ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{number}")
        _, table = streams.run_final_totals(streams.replay_stream(spark, f"{folder}/in"), f"{folder}/run")
    return sorted((round((r.window_start - START.replace(tzinfo=None)).total_seconds()), str(r.shopId), r.total_cost,
                   r.txn_count) for r in spark.read.parquet(table).collect())


def _expected(sales):
    seen, totals = {}, {}
    for arrival in sorted({s[0] for s in sales}):
        together = [s for s in sales if s[0] == arrival]
        for _, event, shop, cost in together:
            minute = event // 60 * 60
            if shop not in seen or minute + 60 > seen[shop] - 300:
                totals.setdefault((minute, shop), []).append(cost)
        for _, event, shop, _ in together:
            seen[shop] = max(event, seen.get(shop, event))
    return sorted((minute, str(shop), sum(c for c in costs if c is not None) if set(costs) != {None} else None,
                   len(costs)) for (minute, shop), costs in totals.items() if minute + 60 <= seen[shop] - 300)


def test_micro_batches_and_restarts_do_not_matter(spark, scratch_dir):
    draw = random.Random(5)
    sales = [(draw.randrange(0, 1800, 5), 0, draw.choice([1, 1, 1, 2, None]), draw.choice([1.0, 2.5, None]))
             for _ in range(400)]
    sales = [(at, at - draw.choice([0, 3, 200, 900]), shop, cost) for at, _, shop, cost in sorted(sales, key=lambda s: s[0])]
    want = _expected(sales)
    assert len(want) > 40
    assert _final_totals(spark, os.path.join(scratch_dir, "clocks-one"), sales, []) == want
    assert _final_totals(spark, os.path.join(scratch_dir, "clocks-three"), sales, [500, 1200]) == want


def test_a_fast_clock_closes_only_its_own_shop(spark, scratch_dir):
    sales = [(0, 0, 1, 1.0), (0, 0, 2, 1.0), (5, 7200, 1, 1.0), (10, 5, 1, 1.0), (10, 5, 2, 1.0), (400, 400, 2, 1.0)]
    assert _final_totals(spark, os.path.join(scratch_dir, "clocks-fast"), sales, [5]) == [
        (0, "1", 1.0, 1), (0, "2", 2.0, 2)]
