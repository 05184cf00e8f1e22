"""Workbook decoding, cleaning, snapshot choice, ledger and advice on built inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ledger as L
from shelfwise.operators import readings as R
from shelfwise.operators import recommendations as REC
from shelfwise.sources import workbooks as WB
from tests.builders import day, sheet_rows, snapshot_ledger_input, workbooks

STOCK = ["sku_id", "product", "qty"]


def test_validation_report_verdicts(spark):
    wb = workbooks(spark, [
        (1, "raw/stocks/остатки_вечер_02.01.2024.xlsx", [" SKU_ID ", "Product", "QTY"]),
        (2, "raw/stocks/остатки_вечер_02.01.2024_b.xlsx", ["sku_id", "product", "количество"]),
        (3, "raw/stocks/~$остатки_вечер_02.01.2024.xlsx", None),
        (4, "raw/stocks/B.XLSX", STOCK),
        (5, "raw/stocks/архив/x_02.01.2024.xlsx", STOCK),
        (6, "raw/supplies/поставки_03.01.2024.xlsx", ["count", "SKU_ID"]),
        (7, "raw/supplies/поставки_x.xlsx", ["sku_id"]),
        (8, "raw/stocks/_hidden.xlsx", STOCK),
    ])
    got = {r["file_id"]: r for r in WB.validation_report(wb).collect()}
    assert set(got) == {1, 2, 3, 6, 7}
    assert got[1]["status"] == "used" and got[1]["missing"] == [] and got[1]["time_of_day"] == "evening"
    assert got[2]["status"] == "missing_columns" and got[2]["missing"] == ["qty"]
    assert got[3]["status"] == "unreadable" and got[3]["missing"] is None
    assert got[6]["status"] == "used" and got[6]["time_of_day"] is None and got[6]["file_date"] == day(3)
    assert got[7]["missing"] == ["count"] and got[7]["file_date"] is None


def test_cells_follow_each_files_header_order(spark):
    wb = workbooks(spark, [
        (1, "raw/stocks/остатки_вечер_02.01.2024.xlsx", ["qty", "ячейка", "SKU_ID", "product", "qty"]),
    ])
    # A short line: the trailing product cell is missing.
    rows = sheet_rows(spark, [(1, 1, ["7", "A1", " 42 ", "Чай"]), (1, 2, ["3", None, "43"])])
    got = sorted(R.clean_stock_readings(wb, rows).collect(), key=lambda r: r["sku_id"])
    assert [(r["sku_id"], r["product"], r["stock"]) for r in got] == [("42", "Чай", 7.0), ("43", None, 3.0)]


def test_readings_dedup_and_snapshot_priority(spark):
    wb = workbooks(spark, [
        (1, "raw/stocks/a_вечер_02.01.2024.xlsx", STOCK),
        (2, "raw/stocks/b_вечер_02.01.2024.xlsx", STOCK),
        (3, "raw/stocks/c_утро_02.01.2024.xlsx", STOCK),
        (4, "raw/stocks/d_02.01.2024.xlsx", STOCK),
    ])
    rows = sheet_rows(spark, [
        (1, 1, ["s", "P", "5"]), (1, 2, ["s", "P", "7"]), (2, 1, ["s", "P", "5"]),
        (3, 1, ["s", "P", "9"]), (4, 1, ["s", "P", "11"]),
        (1, 3, [" ", "P", "1"]), (1, 4, [None, "P", "1"]),
    ])
    readings = R.stock_readings_with_position(wb, rows)
    assert readings.count() == 4
    snap = L.daily_snapshot(readings).collect()
    assert len(snap) == 1 and snap[0]["stock"] == 7.0 and snap[0]["time_of_day"] == "evening"


def test_supply_adds_repeats_and_counts_copies_once(spark):
    wb = workbooks(spark, [
        (1, "raw/supplies/поставки_02.01.2024.xlsx", ["sku_id", "count"]),
        (2, "raw/supplies/поставки_02.01.2024 (2).xlsx", ["sku_id", "count"]),
    ])
    rows = sheet_rows(spark, [
        (1, 1, ["a", "5"]), (1, 2, ["a", "5"]), (1, 2, ["a", "5"]),
        (2, 1, ["a ", "5"]), (1, 3, ["b", "-"]), (1, 4, ["", "9"]),
    ])
    got = {r["sku_id"]: r["supply"] for r in R.daily_supply(wb, rows).collect()}
    assert got == {"a": 15.0, "b": 0.0}


def _edge_ledger(spark):
    stocks = {
        "a": [(1, 10, "A"), (2, 12, "A"), (3, 15, "A"), (4, 9, "A")],
        "b": [(1, 20, "B"), (3, 18, "B")],
        "c": [(1, 0, "C"), (4, 0, "C")],
        "d": [(1, 30, "Old"), (2, 26, "Old"), (3, 18, "New"), (4, 14, "New")],
        "e": [(1, 34, "E"), (4, 30, "E")],
        "f": [(1, 14, "F"), (4, 10, "F")],
        "g": [(1, 9, "G"), (4, 5, "G")],
    }
    supplies = {"a": [(1, 4), (2, 5)], "b": [(2, 10)]}
    snap, sup = snapshot_ledger_input(spark, stocks, supplies)
    return L.sales_ledger(snap, sup)


def test_ledger_edge_cases(spark):
    ledger = _edge_ledger(spark)
    sales = {}
    for r in ledger.orderBy("sku_id", "date").collect():
        sales.setdefault(r["sku_id"], []).append(r["sales"])
    assert sales["a"] == [0, 3, 0, 6]
    assert sales["b"] == [0, 2]
    assert sales["d"] == [0, 4, 8, 4]
    assert ledger.where(F.col("sales") < 0).count() == 0
    assert ledger.groupBy("date", "sku_id").count().where("count > 1").count() == 0


def test_baseline_edge_cases(spark):
    got = {}
    for r in REC.baseline_recommendations(_edge_ledger(spark)).collect():
        got.setdefault(r["sku_id"], []).append(r)
    a = got["a"][0]
    assert a["sales_per_day"] == pytest.approx(2.25) and a["days_of_stock"] == pytest.approx(4)
    assert a["decision"] == "increase_order" and a["recommended_order"] == pytest.approx(6.75)
    assert got["b"][0]["days_of_stock"] == pytest.approx(36) and got["b"][0]["decision"] == "no_order"
    assert math.isinf(got["c"][0]["days_of_stock"]) and got["c"][0]["decision"] == "no_order"
    d = sorted(got["d"], key=lambda r: r["sales_per_day"])
    assert [r["product"] for r in d] == ["New", "New"]
    assert [r["decision"] for r in d] == ["reduce_order", "increase_order"]
    assert d[1]["recommended_order"] == pytest.approx(7)
    assert got["e"][0]["decision"] == "reduce_order"
    assert got["f"][0]["decision"] == "normal_order"
    assert got["g"][0]["decision"] == "increase_order" and got["g"][0]["recommended_order"] == pytest.approx(2)


def test_latest_date_form_and_stand_in_forecast(spark):
    ledger = _edge_ledger(spark)
    latest = {r["sku_id"]: r for r in REC.latest_date_recommendations(ledger).collect()}
    assert "b" not in latest
    assert latest["c"]["decision"] == "increase_order" and latest["c"]["days_of_stock"] == 0.0
    features = L.lag_features(ledger)
    assert sorted((r["sku_id"], r["date"]) for r in features.collect()) == [
        ("a", day(3)), ("a", day(4)), ("d", day(3)), ("d", day(4))
    ]
    forecast = REC.mean_forecast(REC.stand_in_predictions(features))
    ml = {r["sku_id"]: r for r in REC.ml_recommendations(REC.baseline_recommendations(ledger), forecast).collect()}
    assert ml["g"]["predicted_sales"] is None and ml["g"]["ml_recommended_order"] == 0.0
    assert ml["g"]["difference"] == pytest.approx(2)


def test_snapshot_moves_stock_lines_once(spark):
    schema = "date DATE, sku_id STRING, time_of_day STRING, product STRING, stock DOUBLE, pos STRUCT<path: STRING, row_no INT, file_id BIGINT>"
    lines = spark.createDataFrame(
        [(day(1 + i % 3), f"s{i % 5}", "evening", "p", float(i % 7), (f"f{i % 4}", i, i % 4)) for i in range(300)], schema
    )
    by_day = L.daily_snapshot(R.readings_by_day(lines))
    assert by_day._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(by_day.collect()) == sorted(L.daily_snapshot(R.readings_from_lines(lines)).collect())
