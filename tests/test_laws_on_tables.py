"""Queries without an exact SQL statement, checked on the tables against their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.approx import LEDGER_QUANTILES
from shelfwise.plans import jobs, oracle
from tests.compare import duckdb_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_are_actual_values_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, ledger = duckdb_rows(data_dir, oracle.SALES_LEDGER_SQL)
    columns = {"stock": 4, "supply": 5, "sales": 7}
    got = {r["measure"]: r for r in jobs.approx_ledger_quantiles(spark, data_dir).collect()}
    assert set(got) == set(columns)
    for measure, idx in columns.items():
        values = np.sort(np.array([row[idx] for row in ledger if row[idx] is not None]))
        n = len(values)
        previous = -math.inf
        for name, q in LEDGER_QUANTILES.items():
            v = got[measure][name]
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks), f"{measure} {name}={v} is not a value of the measure"
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1
            assert v >= previous
            previous = v


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_skus_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, exact = duckdb_rows(data_dir, oracle.DISTINCT_SKUS_PER_DAY_SQL)
    got = {r["date"]: r["skus"] for r in jobs.approx_distinct_skus_per_day(spark, data_dir).collect()}
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert got[d] >= 1 and abs(got[d] - n) <= 0.05 * n


def test_forest_predictions_obey_their_laws(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    scored = jobs.sales_forecast(spark, data_dir)
    marked = jobs.holdout_split(spark, data_dir)
    rows = scored.join(marked, ["sku_id", "date"]).collect()
    _, features = duckdb_rows(data_dir, oracle.LAG_FEATURES_SQL)
    assert len(rows) == len(features)
    train = [r["sales"] for r in rows if not r["is_test"]]
    lo, hi = min(train), max(train)
    by_lags = {}
    for r in rows:
        p = r["predicted_sales"]
        assert p is not None and math.isfinite(p) and lo - 1e-9 <= p <= hi + 1e-9
        by_lags.setdefault((r["lag_1"], r["lag_2"]), set()).add(round(p, 9))
    assert all(len(v) == 1 for v in by_lags.values())
    again = {(r["sku_id"], r["date"]): r["predicted_sales"] for r in jobs.sales_forecast(spark, data_dir).collect()}
    assert all(again[(r["sku_id"], r["date"])] == pytest.approx(r["predicted_sales"]) for r in rows)
    mae = jobs.forecast_holdout_mae(spark, data_dir).first()
    n = len(rows)
    assert mae["test_rows"] == (n + 4) // 5 and mae["train_rows"] == n - mae["test_rows"]
    errors = [abs(r["sales"] - r["predicted_sales"]) for r in rows if r["is_test"]]
    assert 0 <= mae["mae"] <= max(errors)
