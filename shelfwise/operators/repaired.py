"""The sales ledger without its known reading errors, and what it tells about losses.

The plain ledger takes an unreadable count for an empty shelf, loses decimal
commas and drops deliveries on days without a count.  Here unreadable lines
are left out, both decimal marks count, and a delivery waits for the SKU's
next count.

Amounts meet the next count of their SKU in one window over the merged
timeline of both, not by a range join.  A SKU has at most one count and one
amount a day, so a window partition is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.filenames import section
from shelfwise.functions.rules import inferred_sales
from shelfwise.functions.text import counted_quantity
from shelfwise.operators import ledger as L
from shelfwise.operators import readings as R

REPAIRED_COLUMNS = [*L.LEDGER_COLUMNS, "ledger_sales"]


def counted_readings(workbooks: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Distinct stock readings under both ways to read a quantity.

    Columns: those of a reading, ``counted`` (NULL where the quantity can't
    be read), the position of the first occurrence, and the least and the
    greatest warehouse section among the files that hold it.
    """
    lines = R.stock_lines(
        workbooks,
        stock_rows,
        counted_quantity("raw_qty").alias("counted"),
        section(F.substring_index("path", "/", -1)).alias("section"),
    )
    # Dealt out as the snapshot needs them, so that readings don't move again.
    return lines.repartition("date", "sku_id").groupBy(*R.READING_COLUMNS, "counted").agg(
        F.min("pos").alias("pos"),
        F.min("section").alias("first_section"),
        F.max("section").alias("last_section"),
    )


def counted_snapshot(readings: DataFrame) -> DataFrame:
    """The daily snapshot among the readings whose quantity can be read."""
    readable = readings.where(F.col("counted").isNotNull()).withColumn("stock", F.col("counted"))
    return L.daily_snapshot(R.readings_by_day(readable))


def counted_supply(workbooks: DataFrame, supply_rows: DataFrame) -> DataFrame:
    """Delivered quantity per (date, sku_id); days with only unreadable lines have no row."""
    lines = R.supply_lines(workbooks, supply_rows, counted_quantity)
    return R.daily_supply_from_lines(lines.where(F.col("supply").isNotNull()))


def meet_next_count(counts: DataFrame, amounts: DataFrame, value: str) -> DataFrame:
    """Match each day's amount with its SKU's first count on or after that day.

    ``counts`` and ``amounts`` have at most one row per (sku_id, date).
    Output: sku_id, ``count`` (the matched row's other columns as a struct,
    NULL for amounts after the last count), their ``total`` (NULL if none) and
    the single ``amounts`` as (date, amount).
    """
    rest = [c for c in counts.columns if c != "sku_id"]
    timeline = counts.select("sku_id", "date", F.struct(*rest).alias("count")).unionByName(
        amounts.select("sku_id", "date", F.col(value).alias("amount")), allowMissingColumns=True
    )
    # On one day the amount comes first, so that the day's own count takes it.
    before = (
        Window.partitionBy("sku_id")
        .orderBy("date", F.col("count").isNotNull())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline.withColumn("_turn", F.count("count").over(before))
        .groupBy("sku_id", "_turn")
        .agg(
            F.first("count", ignorenulls=True).alias("count"),
            F.sum("amount").alias("total"),
            F.collect_list(F.when(F.col("amount").isNotNull(), F.struct("date", "amount"))).alias("amounts"),
        )
        .drop("_turn")
    )


def repaired_ledger(matched: DataFrame) -> DataFrame:
    """The ledger's columns from snapshots matched with deliveries by :func:`meet_next_count`."""
    rows = matched.where(F.col("count").isNotNull()).select(
        "count.date",
        "sku_id",
        "count.time_of_day",
        "count.product",
        "count.stock",
        F.coalesce("total", F.lit(0.0)).alias("supply"),
    )
    return rows.withColumn("prev_stock", F.lag("stock", 1).over(L.sku_history())).select(
        *L.LEDGER_COLUMNS[:-1], inferred_sales("prev_stock", "stock", "supply").alias("sales")
    )


def left_out_deliveries(matched: DataFrame) -> DataFrame:
    """Deliveries after their SKU's last count, or of SKUs that were never counted."""
    return (
        matched.where(F.col("count").isNull())
        .select("sku_id", F.explode("amounts").alias("d"))
        .select("d.date", "sku_id", F.col("d.amount").alias("supply"))
    )


def with_ledger_sales(repaired: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the plain ledger's sales of the same day and SKU, to show what the repair changed."""
    plain = ledger.select("date", "sku_id", F.col("sales").alias("ledger_sales"))
    return repaired.join(plain, ["date", "sku_id"], "left").select(*REPAIRED_COLUMNS)


def sku_sections(readings: DataFrame) -> DataFrame:
    """The warehouse section of each SKU of :func:`counted_readings`: NULL if its files name none or several."""
    first, last = F.min("first_section"), F.max("last_section")
    return readings.groupBy("sku_id").agg(F.when(first == last, first).alias("section"))


def section_shrinkage(repaired: DataFrame, recorded: DataFrame, sections: DataFrame) -> DataFrame:
    """Inferred against till-reported sales per section and day, over the days between counts.

    ``recorded`` has the tills' units per (date, sku_id).  Each count but a
    SKU's first covers the days since the one before it.  Counts of SKUs
    without a single section form a group of their own, NULL.
    """
    covered = meet_next_count(repaired.select("sku_id", "date", "prev_stock", "sales"), recorded, "units")
    rows = covered.where(F.col("count.prev_stock").isNotNull()).select(
        "sku_id", "count.date", "count.sales", F.coalesce("total", F.lit(0.0)).alias("units")
    )
    return (
        rows.join(sections, "sku_id", "left")
        .groupBy("section", "date")
        .agg(
            F.count(F.lit(1)).alias("skus"),
            F.sum("sales").alias("inferred_sales"),
            F.sum("units").alias("recorded_units"),
        )
        .withColumn("difference", F.col("inferred_sales") - F.col("recorded_units"))
    )
