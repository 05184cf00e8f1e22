"""Weekly retraining and the order backtest: no model or order may know later rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import backtest as BACK
START = dt.date(2024, 1, 3)  # a Wednesday


def ledger_rows(days=26, skus=4, seed=1):
    rng = np.random.default_rng(seed)
    return [
        (START + dt.timedelta(d), f"s{s}", "evening", f"P{s}", float(rng.integers(0, 50)), 0.0, None if d == 0 else 1.0, 0.0 if d == 0 else float(rng.integers(0, 9)))
        for s in range(skus)
        for d in range(days)
    ]


def test_orders_are_compared_with_later_demand(spark):
    schema = "sku_id STRING, stock DOUBLE, recommended_order DOUBLE, predicted_sales DOUBLE, ml_recommended_order DOUBLE"
    orders = spark.createDataFrame([("a", 5.0, 10.0, 1.0, 2.0), ("b", 5.0, 0.0, None, 0.0), ("c", 1.0, 3.0, 0.5, 2.5)], schema)
    sold = [(0, "a", 99.0), (1, "a", 4.0), (7, "a", 5.0), (8, "a", 99.0), (3, "b", 2.0), (3, "a ", 7.0)]
    recorded = spark.createDataFrame([(START + dt.timedelta(d), s, u) for d, s, u in sold], "date DATE, sku_id STRING, units DOUBLE")
    first, last = F.lit(START + dt.timedelta(1)), F.lit(START + dt.timedelta(7))
    compared = BACK.order_backtest(orders, recorded, first, last)
    assert sorted(tuple(r)[5:] for r in compared.collect()) == [(0.0, 0.0, 3.0, 2.5), (2.0, 0.0, 0.0, 0.0), (9.0, 4.0, 6.0, -2.0)]
    assert tuple(BACK.order_errors(compared).first()) == (3, 3.0, 1.5)
