"""Lost demand, book stock and replayed orders against day-by-day arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.operators import availability as AVAIL
from tests.builders import LEDGER_SCHEMA, day


def history(spark, skus):
    """A ledger from {sku: [(day, stock, supply, sales)]}."""
    rows = []
    for sku, days in skus.items():
        previous = None
        for d, stock, supply, sales in days:
            rows.append((day(d), sku, "evening", "P", float(stock), float(supply), previous, float(sales)))
            previous = float(stock)
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def plain_replay(days, calendar):
    """The replay of one SKU, a count at a time."""
    held, ordered, unmet, sold = [days[0][1]], 0.0, 0.0, days[0][3]
    for (before, *_), (_, _, _, sales) in zip(days, days[1:]):
        order = max(0.0, sold / sum(d <= before for d in calendar) * 7 - held[-1])
        ordered += order
        unmet += max(0.0, sales - held[-1] - order)
        held.append(max(0.0, held[-1] + order - sales))
        sold += sales
    stocks = [d[1] for d in days]
    return len(days), stocks.count(0), sum(h < 1e-6 for h in held), np.mean(stocks), np.mean(held), ordered, unmet


def test_replayed_orders(spark):
    rng = np.random.default_rng(8)
    skus = {
        f"s{i}": [(int(d), int(rng.integers(0, 6)), 0, int(rng.integers(0, 9))) for d in sorted(rng.choice(np.arange(1, 29), rng.integers(1, 20), replace=False))]
        for i in range(30)
    }
    calendar = {d for days in skus.values() for d, *_ in days}
    got = {r[0]: tuple(r)[1:] for r in AVAIL.replay_orders(history(spark, skus)).collect()}
    assert set(got) == set(skus)
    for sku, days in skus.items():
        assert got[sku] == pytest.approx(plain_replay(days, calendar), abs=1e-6)


def test_empty_shelves(spark):
    sold_out = [(1, 6, 0, 0), (3, 0, 0, 6), (6, 0, 0, 0), (7, 4, 5, 1)]
    rows = {"a": sold_out, "once": [(2, 3, 0, 0)], "longer": [*sold_out[:3], (9, 0, 0, 0)]}
    got = {r[0]: tuple(r)[1:] for r in AVAIL.lost_demand(history(spark, rows)).collect()}
    # Open: two days to the 3rd, one to the 7th as a delivery came; empty: the 3rd to the 6th.
    assert got["a"] == pytest.approx((4.0, 3, 3, 7 / 3, 7.0, 7 / 3 * 7 - 4))
    assert got["once"] == (3.0, 0, 0, 0.0, 0.0, 0.0)
    assert got["longer"] == pytest.approx((0.0, 2, 6, 3.0, 18.0, 21.0))


def test_book_stock_is_carried_on_from_the_last_count(spark):
    counts = spark.createDataFrame([(day(2), "a", 10.0), (day(5), "a", 4.0)], "date DATE, sku_id STRING, stock DOUBLE")
    supply = spark.createDataFrame([(day(1), "a", 50.0), (day(4), "a", 2.0), (day(3), "b", 1.0)], "date DATE, sku_id STRING, supply DOUBLE")
    sold = spark.createDataFrame([(day(2), "a", 9.0), (day(4), "a", 3.0), (day(5), "a", 4.0), (day(6), "a", 5.0)], "date DATE, sku_id STRING, units DOUBLE")
    got = sorted((r.sku_id, r.date.day, r.expected_stock, r.deviation, r.book_stock) for r in AVAIL.perpetual_inventory(counts, supply, sold).collect())
    assert got == [
        ("a", 1, None, None, None),
        ("a", 2, None, None, 10.0),
        ("a", 4, 9.0, None, 9.0),
        ("a", 5, 5.0, -1.0, 4.0),
        ("a", 6, -1.0, None, -1.0),
        ("b", 3, None, None, None),
    ]
