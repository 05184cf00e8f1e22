"""Holdout splits and the forest: range, repeatability, and real signal."""

from __future__ import annotations

import numpy as np
import pytest
from shelfwise.operators.tuning import tune_forest
from tests.builders import day

FEATURES = "sku_id STRING, date DATE, sales DOUBLE, lag_1 DOUBLE, lag_2 DOUBLE"


def _lagged(spark, skus=40, days=60, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(skus):
        level = rng.uniform(1, 30)
        series = [max(0.0, level + rng.normal(0, 1)) for _ in range(days)]
        for t in range(2, days):
            rows.append((f"{s:03d}", day(1) + np.timedelta64(t, "D").item(), series[t], series[t - 1], series[t - 2]))
    return spark.createDataFrame(rows, FEATURES)


def test_tuning_weighs_errors_by_rows(spark):
    # All training sales are 1, so every candidate predicts 1.  The last fifth is off by 0, 0, 0 and 4.
    rows = [("a", day(1 + i), 1.0, 0.0, 0.0) for i in range(16)]
    rows += [("b", day(1 + i), sales, 0.0, 0.0) for i, sales in enumerate((1.0, 1.0, 1.0, 5.0))]
    tuned = tune_forest(spark.createDataFrame(rows, FEATURES), depths=(2,), bins=(8, 16), subsets=("all",)).collect()
    assert [(r["max_bins"], r["mae"], r["rank"]) for r in tuned] == [(8, 1.0, 1), (16, 1.0, 2)]
