"""Cleaned stock readings, daily deliveries and the lines cleaning rejects.

Stock lines are deduplicated after cleaning (equal readings in several
files count once); delivery lines are added up per SKU and day (repeated
lines, split deliveries and re-exported copies each add).  A line that the
input table itself holds twice under the same (file_id, row_no) is one
line and counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import blank_to_null, is_plain_number, quantity, trim_unicode
from shelfwise.sources.workbooks import decode_lines, used_workbooks

READING_COLUMNS = ["date", "time_of_day", "sku_id", "product", "stock"]


def stock_lines(workbooks: DataFrame, stock_rows: DataFrame, *more: Column) -> DataFrame:
    """Cleaned stock lines before deduplication, with their load position.

    Columns: the five reading columns plus ``pos`` = struct(path, row_no,
    file_id); load order is path then line number, with paths compared by
    code points (Spark orders strings by their UTF-8 bytes, the same order).
    Lines without a date or SKU are dropped.  ``more`` are further columns,
    computed from the decoded cells.
    """
    files = used_workbooks(workbooks, "stock")
    lines = decode_lines(stock_rows, files, "stock")
    return lines.select(
        F.col("file_date").alias("date"),
        "time_of_day",
        blank_to_null(trim_unicode("raw_sku_id")).alias("sku_id"),
        trim_unicode("raw_product").alias("product"),
        quantity("raw_qty").alias("stock"),
        F.struct("path", "row_no", "file_id").alias("pos"),
        *more,
    ).where(F.col("date").isNotNull() & F.col("sku_id").isNotNull())


def readings_from_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Distinct readings, each with the position of its first occurrence.

    ``by`` names further columns that keep readings apart.

    The deduplicating aggregate runs partially before its shuffle, so a SKU
    that fills a large share of all lines does not concentrate in one task.
    """
    return lines.groupBy(*by, *READING_COLUMNS).agg(F.min("pos").alias("pos"))


def readings_by_day(lines: DataFrame) -> DataFrame:
    """As :func:`readings_from_lines`, for readers that go on to group by (date, sku_id).

    The lines are dealt out by day and SKU once, and every later step on these
    keys finds them in place, instead of moving lines and readings in turn.
    """
    return readings_from_lines(lines.repartition("date", "sku_id"))


def stock_readings_with_position(workbooks: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Distinct cleaned readings with the position of their first occurrence."""
    return readings_from_lines(stock_lines(workbooks, stock_rows))


def clean_stock_readings(workbooks: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """One row per distinct (date, time_of_day, sku_id, product, stock)."""
    return stock_readings_with_position(workbooks, stock_rows).select(*READING_COLUMNS)


def supply_lines(
    workbooks: DataFrame, supply_rows: DataFrame, read: Callable[[str], Column] = quantity
) -> DataFrame:
    """Cleaned delivery lines: file_id, row_no, date, sku_id, supply as ``read`` takes it from its cell."""
    files = used_workbooks(workbooks, "supply")
    lines = decode_lines(supply_rows, files, "supply")
    return lines.select(
        "file_id",
        "row_no",
        F.col("file_date").alias("date"),
        blank_to_null(trim_unicode("raw_sku_id")).alias("sku_id"),
        read("raw_count").alias("supply"),
    ).where(F.col("date").isNotNull() & F.col("sku_id").isNotNull())


def daily_supply_from_lines(lines: DataFrame) -> DataFrame:
    """Delivered quantity per (date, sku_id), summed over cleaned delivery lines.

    The first aggregate folds copies of one (file_id, row_no) into a single
    line; both aggregates combine map-side before shuffling.
    """
    per_line = lines.groupBy("date", "sku_id", "file_id", "row_no").agg(
        F.max("supply").alias("supply")
    )
    return per_line.groupBy("date", "sku_id").agg(F.sum("supply").alias("supply"))


def daily_supply(workbooks: DataFrame, supply_rows: DataFrame) -> DataFrame:
    """Delivered quantity per (date, sku_id), summed over every used line."""
    return daily_supply_from_lines(supply_lines(workbooks, supply_rows))


def stock_row_quarantine(workbooks: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Stock lines of used files that cleaning drops or changes, with the reason.

    Reasons: no_date (the file name has no real date), no_sku (blank SKU)
    and bad_qty (a quantity that is not a plain number and became 0).  A
    line may carry several reasons; raw_sku and raw_qty are the untrimmed
    cells.
    """
    files = used_workbooks(workbooks, "stock")
    lines = decode_lines(stock_rows, files, "stock")
    sku = trim_unicode("raw_sku_id")
    qty = trim_unicode("raw_qty")
    reasons = F.array(
        F.when(F.col("file_date").isNull(), F.lit("no_date")),
        F.when(sku.isNull() | (sku == ""), F.lit("no_sku")),
        F.when(qty.isNull() | ~is_plain_number(qty), F.lit("bad_qty")),
    )
    flagged = lines.select(
        "file_id",
        "row_no",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        F.col("raw_sku_id").alias("raw_sku"),
        F.col("raw_qty").alias("raw_qty"),
    )
    return flagged.dropDuplicates(["file_id", "row_no", "reason"])
