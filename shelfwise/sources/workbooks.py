"""Workbook selection, header validation and decoding of sheet lines.

A stock or delivery workbook is read only if it sits directly in its raw
folder with a '.xlsx' name (case counts), could be opened, and has every
required column in its first row.  The manifest (``workbooks``) carries the
header per file, so validation is a per-file projection; decoding a sheet
line is a per-row ``try_element_at`` after one join with the file table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.filenames import (
    STOCK_FOLDER,
    SUPPLY_FOLDER,
    file_date,
    is_workbook_name,
    time_of_day,
)
from shelfwise.functions.text import normalize_header_name

# Header names (trimmed, lower-cased) each kind of workbook must carry.
STOCK_COLUMNS = ("sku_id", "product", "qty")
SUPPLY_COLUMNS = ("sku_id", "count")

REQUIRED_COLUMNS = {"stock": STOCK_COLUMNS, "supply": SUPPLY_COLUMNS}

FILE_STATUSES = ("used", "missing_columns", "unreadable")


def _kind_and_name(path: Column) -> tuple[Column, Column]:
    kind = (
        F.when(path.startswith(STOCK_FOLDER), F.lit("stock"))
        .when(path.startswith(SUPPLY_FOLDER), F.lit("supply"))
    )
    name = (
        F.when(kind == "stock", F.substring(path, len(STOCK_FOLDER) + 1, 1 << 30))
        .when(kind == "supply", F.substring(path, len(SUPPLY_FOLDER) + 1, 1 << 30))
    )
    return kind, name


def candidate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Every stock or delivery workbook the jobs consider, with its verdict.

    Columns: file_id, path, kind, name, file_date, time_of_day (NULL for
    deliveries), header_norm, status, missing.  ``missing`` lists absent
    required names in ascending order, is empty for used files and NULL for
    files that could not be opened.
    """
    path = F.col("path")
    kind, name = _kind_and_name(path)
    df = (
        workbooks.select("file_id", "path", "header")
        .withColumn("kind", kind)
        .withColumn("name", name)
        .where(F.col("kind").isNotNull() & is_workbook_name(F.col("name")))
        .withColumn("header_norm", F.transform("header", normalize_header_name))
    )
    required = F.when(
        F.col("kind") == "stock", F.array(*[F.lit(c) for c in STOCK_COLUMNS])
    ).otherwise(F.array(*[F.lit(c) for c in SUPPLY_COLUMNS]))
    missing = F.when(
        F.col("header").isNotNull(),
        F.array_sort(F.array_except(required, F.col("header_norm"))),
    )
    status = (
        F.when(F.col("header").isNull(), F.lit("unreadable"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .otherwise(F.lit("used"))
    )
    return df.select(
        "file_id",
        "path",
        "kind",
        "name",
        file_date(F.col("name")).alias("file_date"),
        F.when(F.col("kind") == "stock", time_of_day(F.col("name"))).alias("time_of_day"),
        "header_norm",
        status.alias("status"),
        missing.alias("missing"),
    )


def validation_report(workbooks: DataFrame) -> DataFrame:
    """One row per candidate workbook: used, missing_columns or unreadable."""
    return candidate_workbooks(workbooks).select(
        "file_id", "path", "kind", "file_date", "time_of_day", "status", "missing"
    )


def skipped_workbooks(workbooks: DataFrame, kind: str | None = None) -> DataFrame:
    """The candidate workbooks that are not read, and why."""
    df = validation_report(workbooks).where(F.col("status") != "used")
    return df if kind is None else df.where(F.col("kind") == kind)


def used_workbooks(workbooks: DataFrame, kind: str) -> DataFrame:
    """Used files of one kind with the 1-based position of each required column.

    A name's position is its first occurrence in the normalised header.
    """
    cols = REQUIRED_COLUMNS[kind]
    df = candidate_workbooks(workbooks).where(
        (F.col("kind") == kind) & (F.col("status") == "used")
    )
    return df.select(
        "file_id",
        "path",
        "file_date",
        "time_of_day",
        *[F.array_position("header_norm", c).cast("int").alias(f"pos_{c}") for c in cols],
    )


def decode_lines(rows: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """Raw cells of each sheet line of a used file, by required column name.

    ``rows`` has (file_id, row_no, cells); ``files`` comes from
    :func:`used_workbooks`.  A cell past the end of a short line is NULL.
    The join is an equi-join on file_id; adaptive execution broadcasts the
    file table when it is small and splits a very large file's lines over
    several tasks when it is not.
    """
    cols = REQUIRED_COLUMNS[kind]
    joined = rows.select("file_id", "row_no", "cells").join(files, "file_id", "inner")
    return joined.select(
        "file_id",
        "row_no",
        "path",
        "file_date",
        "time_of_day",
        *[F.try_element_at("cells", F.col(f"pos_{c}")).alias(f"raw_{c}") for c in cols],
    )
