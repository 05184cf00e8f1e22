"""Small hand-built inputs in the shape of the inventory tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

WORKBOOKS_SCHEMA = (
    "file_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT, "
    "sheets ARRAY<STRING>, header ARRAY<STRING>"
)
ROWS_SCHEMA = "file_id BIGINT, row_no INT, cells ARRAY<STRING>"
LEDGER_SCHEMA = (
    "date DATE, sku_id STRING, time_of_day STRING, product STRING, stock DOUBLE, "
    "supply DOUBLE, prev_stock DOUBLE, sales DOUBLE"
)


def day(n: int) -> dt.date:
    """Day n of January 2024."""
    return dt.date(2024, 1, n)


def workbooks(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """files: (file_id, path, header) with header a list or None."""
    rows = [
        (fid, path, dt.datetime(2024, 1, 1, 20, 0), 100, ["Лист1"], header)
        for fid, path, header in files
    ]
    return spark.createDataFrame(rows, WORKBOOKS_SCHEMA)


def sheet_rows(spark: SparkSession, lines: list[tuple]) -> DataFrame:
    """lines: (file_id, row_no, cells)."""
    return spark.createDataFrame(lines, ROWS_SCHEMA)


def snapshot_ledger_input(spark: SparkSession, stocks: dict, supplies: dict | None = None):
    """Snapshot and daily supply tables from {sku: [(day, stock, product)]} and {sku: [(day, qty)]}."""
    snap = [
        (day(d), sku, "evening", product, float(s))
        for sku, rows in stocks.items()
        for d, s, product in rows
    ]
    sup = [(day(d), sku, float(q)) for sku, rows in (supplies or {}).items() for d, q in rows]
    return (
        spark.createDataFrame(snap, "date DATE, sku_id STRING, time_of_day STRING, product STRING, stock DOUBLE"),
        spark.createDataFrame(sup, "date DATE, sku_id STRING, supply DOUBLE"),
    )
