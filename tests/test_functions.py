"""Column functions: file names, text cleaning and replenishment rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import (
    days_of_stock,
    days_of_stock_smoothed,
    file_date,
    order_decision,
    quantity,
    reorder_quantity,
    time_of_day,
    trim_unicode,
    velocity_class,
)
from tests.builders import day


def _values(spark, values, expr, schema="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_file_date_takes_first_real_date(spark):
    names = ["x_02.01.2024.xlsx", "copy.xlsx", "x_31.02.2024.xlsx", "a_05.01.2024_b_06.01.2024.xlsx", None]
    assert _values(spark, names, file_date) == [day(2), None, None, day(5), None]


def test_time_of_day_is_case_insensitive_and_morning_first(spark):
    names = ["остатки_УТРО_01.xlsx", "остатки_вечер.xlsx", "утро_вечер.xlsx", "остатки.xlsx"]
    assert _values(spark, names, time_of_day) == ["morning", "evening", "morning", "unknown"]


def test_trim_removes_unicode_white_space(spark):
    values = ["\ta ", "  b  ", " c　", "", None, "in ner"]
    assert _values(spark, values, trim_unicode) == ["a", "b", "c", "", None, "in ner"]


def test_quantity_reads_only_plain_numbers(spark):
    values = [" 5 ", "1e3", "-2", "1,5", "1d", "NaN", None, "12.0", ".5", "n/a", "", "+3", "5."]
    assert _values(spark, values, quantity) == [5.0, 1000.0, -2.0, 0.0, 0.0, 0.0, 0.0, 12.0, 0.5, 0.0, 0.0, 3.0, 0.0]


def test_decision_bands_are_strict(spark):
    covers = [31.0, 30.0, 10.5, 10.0, 5.5, 5.0, 0.0, float("inf")]
    got = _values(spark, covers, order_decision, "v DOUBLE")
    assert got == [
        "no_order", "reduce_order", "reduce_order", "normal_order",
        "normal_order", "increase_order", "increase_order", "no_order",
    ]


def test_velocity_uses_totals(spark):
    totals = [0.0, 4.0, 5.0, 19.0, 20.0]
    assert _values(spark, totals, velocity_class, "v DOUBLE") == ["no_sales", "slow", "medium", "medium", "fast"]


def test_cover_formulas(spark):
    df = spark.createDataFrame([(10.0, 2.5), (0.0, 0.0), (5.0, 0.0)], "stock DOUBLE, rate DOUBLE")
    rows = df.select(
        days_of_stock("stock", "rate").alias("a"),
        days_of_stock_smoothed("stock", "rate").alias("b"),
        reorder_quantity("rate", "stock", 7).alias("c"),
    ).collect()
    assert rows[0]["a"] == 4.0 and rows[0]["c"] == pytest.approx(7.5)
    assert math.isinf(rows[1]["a"]) and rows[1]["b"] == 0.0 and rows[1]["c"] == 0.0
    assert math.isinf(rows[2]["a"]) and rows[2]["b"] == pytest.approx(50000.0)
