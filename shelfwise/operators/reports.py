"""Analysis reports over the ledger and the cleaned inputs.

Profiles and statistics of the ledger, product rankings and classes, and
data-quality reports that show where the inferred numbers come from: lost
deliveries, clipped sales, renamed SKUs, conflicting counts, duplicated and
late workbooks, gaps between counts and stock-outs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.filenames import section
from shelfwise.operators.ledger import LEDGER_COLUMNS, daily_snapshot, sku_history
from shelfwise.operators.ordering import describe_by, with_running_offset
from shelfwise.operators.readings import readings_from_lines
from shelfwise.operators.recommendations import latest_stock
from shelfwise.sources.workbooks import validation_report

LEDGER_MEASURES = ["stock", "supply", "prev_stock", "sales"]
STAT_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """One row: size, date range, distinct dates, SKUs and names, zero-sales rows."""
    return ledger.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(LEDGER_COLUMNS)).cast("int").alias("columns"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").alias("dates"),
        F.countDistinct("sku_id").alias("skus"),
        F.countDistinct("product").alias("products"),
        F.count_if(F.col("sales") == 0).alias("zero_sales_rows"),
    )


def ledger_describe(ledger: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric ledger column."""
    measures = measures or LEDGER_MEASURES
    long = ledger.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in measures
                ]
            )
        ).alias("m")
    ).select("m.measure", "m.value")
    stats = describe_by(long, "measure", "value")
    present = ledger.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    # Every measure gets a row, even over an empty ledger.
    return present.join(stats, "measure", "left").select("measure", *STAT_COLUMNS).fillna(0, ["count"])


def velocity_counts(classes: DataFrame) -> DataFrame:
    """Products per velocity class, most frequent first."""
    return (
        classes.groupBy("category")
        .agg(F.count(F.lit(1)).alias("products"))
        .orderBy(F.col("products").desc(), "category")
    )


def decision_counts(recommendations: DataFrame) -> DataFrame:
    """Recommendation rows per decision, most frequent first."""
    return (
        recommendations.groupBy("decision")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), "decision")
    )


def order_stats_by_decision(recommendations: DataFrame) -> DataFrame:
    """Summary statistics of recommended_order per decision."""
    return describe_by(recommendations, "decision", "recommended_order")


def lost_supply(daily_supply: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Deliveries on a (date, sku_id) that has no stock snapshot."""
    return daily_supply.join(
        snapshot.select("date", "sku_id"), ["date", "sku_id"], "left_anti"
    ).select("date", "sku_id", "supply")


def clipped_sales(ledger: DataFrame) -> DataFrame:
    """Rows whose stock rose more than deliveries explain (sales clipped to 0)."""
    change = F.col("prev_stock") - F.col("stock") + F.col("supply")
    return ledger.where(F.col("prev_stock").isNotNull() & (change < 0)).select(
        "date", "sku_id", "prev_stock", "stock", "supply", change.alias("change")
    )


def sku_renames(ledger: DataFrame) -> DataFrame:
    """SKUs seen under two or more product names, with their latest name.

    Names are first made distinct per SKU by an ordinary aggregate, so the
    collected list holds one entry per name, not per ledger row.
    """
    names = (
        ledger.where(F.col("product").isNotNull())
        .select("sku_id", "product")
        .distinct()
        .groupBy("sku_id")
        .agg(F.array_sort(F.collect_list("product")).alias("names"))
        .where(F.size("names") >= 2)
    )
    latest = latest_stock(ledger).select("sku_id", F.col("product").alias("latest_name"))
    return names.join(latest, "sku_id", "left").select("sku_id", "names", "latest_name")


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """(date, time_of_day, sku_id) counted with two or more different quantities."""
    return (
        readings.groupBy("date", "time_of_day", "sku_id")
        .agg(
            F.countDistinct("stock").alias("readings"),
            F.min("stock").alias("min_stock"),
            F.max("stock").alias("max_stock"),
        )
        .where(F.col("readings") >= 2)
    )


def late_workbooks(workbooks: DataFrame) -> DataFrame:
    """Used workbooks that landed on a later calendar day than their name's date."""
    used = validation_report(workbooks).where(
        (F.col("status") == "used") & F.col("file_date").isNotNull()
    )
    landed = workbooks.select("file_id", "modified_at")
    days_late = F.datediff(F.to_date("modified_at"), F.col("file_date"))
    return (
        used.join(landed, "file_id")
        .withColumn("days_late", days_late.cast("int"))
        .where(F.col("days_late") >= 1)
        .select("file_id", "path", "kind", "file_date", "modified_at", "days_late")
    )


def snapshot_gaps(ledger: DataFrame) -> DataFrame:
    """Rows whose previous count is two or more days earlier."""
    prev_date = F.lag("date", 1).over(sku_history())
    df = ledger.withColumn("prev_date", prev_date).withColumn(
        "gap_days", F.datediff("date", "prev_date").cast("int")
    )
    return df.where(F.col("prev_date").isNotNull() & (F.col("gap_days") >= 2)).select(
        "date", "sku_id", "prev_date", "gap_days", "sales"
    )


def stockout_days(ledger: DataFrame) -> DataFrame:
    """Per SKU: counted days, days counted at zero or below, and their share."""
    return ledger.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("stock") <= 0).alias("stockout_days"),
        (F.count_if(F.col("stock") <= 0) / F.count(F.lit(1))).alias("stockout_share"),
    )


def ledger_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per SKU: opening stock + later deliveries - sales against closing stock.

    ``unexplained`` is never positive: it is the stock increase that clipping
    hid, the sum of ``change`` over the SKU's clipped rows.
    """
    agg = ledger.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("stock", "date").alias("first_stock"),
        F.max_by("stock", "date").alias("last_stock"),
        F.sum("supply").alias("_all_supply"),
        F.min_by("supply", "date").alias("_first_supply"),
        F.sum("sales").alias("total_sales"),
    )
    later = F.col("_all_supply") - F.col("_first_supply")
    return agg.select(
        "sku_id",
        "rows",
        "first_stock",
        "last_stock",
        later.alias("later_supply"),
        "total_sales",
        (F.col("first_stock") + later - F.col("total_sales") - F.col("last_stock")).alias(
            "unexplained"
        ),
    )


def section_stock(stock_lines: DataFrame) -> DataFrame:
    """Stock on hand per warehouse section and day, in units.

    Every section has a snapshot of its own, so a SKU kept in several sections
    counts in each.  Files whose name has no section count as one, NULL.
    """
    lines = stock_lines.withColumn("section", section(F.substring_index("pos.path", "/", -1)))
    snapshot = daily_snapshot(readings_from_lines(lines, "section"), "section")
    return snapshot.groupBy("section", "date").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("stock").alias("stock_on_hand")
    )


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Warehouse-wide totals per ledger date."""
    tod = F.col("time_of_day")
    return ledger.groupBy("date").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("stock").alias("total_stock"),
        F.sum("supply").alias("total_supply"),
        F.sum("sales").alias("total_sales"),
        F.count_if(tod == "evening").alias("evening"),
        F.count_if(tod == "morning").alias("morning"),
        F.count_if(tod == "unknown").alias("unknown"),
    )


def _encoded_cells(cells: str) -> F.Column:
    # Tag values and empty cells apart so that hashing an array cannot
    # confuse a NULL cell with a missing one.
    return F.transform(
        F.col(cells), lambda c: F.coalesce(F.concat(F.lit("v"), c), F.lit("n"))
    )


def _line_hashes(lines: DataFrame, ordinal) -> DataFrame:
    """(file_id, row_no, _h1, _h2): two independent 64-bit hashes of (ordinal, cells)."""
    enc = _encoded_cells("cells")
    # Hash values depend on the input type; ordinals are always hashed as longs.
    ordinal = ordinal.cast("long")
    return lines.select(
        "file_id",
        "row_no",
        F.xxhash64(ordinal, enc, F.size(enc)).alias("_h1"),
        F.xxhash64(F.lit("second"), enc, ordinal).alias("_h2"),
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: number of distinct lines and an order-aware fingerprint (_h1, _h2).

    Each line is hashed where it is read, with its ordinal taken as
    row_no - 1; only 64-bit hashes are shuffled, never the cells.  Copies of
    one (file_id, row_no) are folded before the per-file XOR.  A file whose
    row numbers are not exactly 1..n gets its lines ranked with a
    distributed running count and re-hashed with the true ordinals; only
    such files' lines take that path.
    """
    hashed = (
        _line_hashes(lines, F.col("row_no") - 1)
        .groupBy("file_id", "row_no")
        .agg(F.first("_h1").alias("_h1"), F.first("_h2").alias("_h2"))
    )
    per_file = hashed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row_no").alias("_lo"),
        F.max("row_no").alias("_hi"),
        F.bit_xor("_h1").alias("_h1"),
        F.bit_xor("_h2").alias("_h2"),
    )
    dense = (F.col("_lo") == 1) & (F.col("_hi") == F.col("rows"))
    gapped_files = per_file.where(~dense).select("file_id")
    gapped_lines = lines.join(gapped_files, "file_id", "left_semi").dropDuplicates(
        ["file_id", "row_no"]
    )
    ranked = with_running_offset(gapped_lines.withColumn("_one", F.lit(1)), ["file_id", "row_no"], "_one", "_off")
    starts = ranked.groupBy("file_id").agg(F.min("_off").alias("_start"))
    ranked = ranked.join(starts, "file_id").withColumn("_ord", F.col("_off") - F.col("_start"))
    regapped = _line_hashes(ranked, F.col("_ord")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor("_h1").alias("_h1"),
        F.bit_xor("_h2").alias("_h2"),
    )
    return per_file.where(dense).select("file_id", "rows", "_h1", "_h2").unionByName(regapped)


def duplicate_workbooks(
    workbooks: DataFrame, stock_rows: DataFrame, supply_rows: DataFrame
) -> DataFrame:
    """Groups of two or more files whose decoded content is identical.

    A file's content is its header and its lines in row_no order (the row
    numbers themselves do not matter).  Files are grouped by header, line
    count and a 128-bit fingerprint of their lines (see
    :func:`file_fingerprints`); no file's lines are ever gathered in one
    place.
    """
    lines = stock_rows.select("file_id", "row_no", "cells").unionByName(
        supply_rows.select("file_id", "row_no", "cells")
    )
    files = workbooks.where(F.col("header").isNotNull()).select(
        "file_id", "path", _encoded_cells("header").alias("_hdr")
    )
    keyed = files.join(file_fingerprints(lines), "file_id")
    groups = (
        keyed.groupBy("_hdr", "rows", "_h1", "_h2")
        .agg(F.array_sort(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).alias("files"))
        .where(F.col("files") >= 2)
    )
    return groups.select(
        F.element_at("paths", 1).alias("first_path"), "paths", "files", "rows"
    )
