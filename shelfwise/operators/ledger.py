"""Daily snapshot per SKU, the sales ledger and the forecast's lag features.

Sales are not reported by the warehouse; they are inferred from stock
movement: yesterday's count minus today's plus today's deliveries.  Lags
count snapshot rows, not calendar days, so sales over a gap in the counts
land on one row.

Partitioning: the snapshot aggregate shuffles on (date, sku_id) after a
map-side partial aggregation; the delivery join reuses that partitioning;
the ledger window then shuffles once on sku_id.  After the snapshot a SKU
has at most one row per day, so a window partition is bounded by the
number of days however hot the SKU is in the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rules import inferred_sales, snapshot_priority

SNAPSHOT_COLUMNS = ["date", "sku_id", "time_of_day", "product", "stock"]
LEDGER_COLUMNS = [
    "date",
    "sku_id",
    "time_of_day",
    "product",
    "stock",
    "supply",
    "prev_stock",
    "sales",
]
FEATURE_COLUMNS = LEDGER_COLUMNS + ["lag_1", "lag_2"]


def sku_history() -> Window:
    """A SKU's rows in date order."""
    return Window.partitionBy("sku_id").orderBy("date")


def daily_snapshot(readings_with_position: DataFrame, *by: str) -> DataFrame:
    """One reading per (date, sku_id), and ``by`` if given: evening over morning over unknown.

    Among readings of equal priority the one loaded last (greatest position)
    wins; values are never summed.  ``max_by`` is an ordinary aggregate, so
    no global sort is needed.
    """
    best = F.max_by(
        F.struct("time_of_day", "product", "stock"),
        F.struct(snapshot_priority("time_of_day"), F.col("pos")),
    )
    return (
        readings_with_position.groupBy(*by, "date", "sku_id")
        .agg(best.alias("r"))
        .select(*by, "date", "sku_id", "r.time_of_day", "r.product", "r.stock")
    )


def sales_ledger(snapshot: DataFrame, supply: DataFrame) -> DataFrame:
    """Snapshot rows with same-day supply, previous stock and inferred sales.

    Supply on a day without a snapshot is dropped (left join).  A SKU's
    first row has no previous stock and sales 0, even with a delivery.
    """
    joined = snapshot.join(supply, ["date", "sku_id"], "left").withColumn(
        "supply", F.coalesce(F.col("supply"), F.lit(0.0))
    )
    prev = F.lag("stock", 1).over(sku_history())
    return joined.withColumn("prev_stock", prev).select(
        *LEDGER_COLUMNS[:-1],
        inferred_sales("prev_stock", "stock", "supply").alias("sales"),
    )


def ledger_changes(ledger: DataFrame, snapshot: DataFrame, supply: DataFrame) -> DataFrame:
    """The ledger rows that change when some days' snapshots and supplies are replaced.

    ``ledger`` is the ledger so far; ``snapshot`` and ``supply`` hold the new values
    of every touched (date, sku_id).  A row depends on its own day and on the SKU's
    row before it, so only the touched rows and the ones right after them change.
    """
    keys = ["date", "sku_id"]
    fresh = snapshot.join(supply, keys, "left").withColumn("_touched", F.lit(True))
    kept = ledger.select(*SNAPSHOT_COLUMNS, "supply").join(snapshot.select("sku_id").distinct(), "sku_id", "left_semi")
    kept = kept.join(snapshot.select(*keys), keys, "left_anti").withColumn("_touched", F.lit(False))
    rows = fresh.unionByName(kept).select(
        *SNAPSHOT_COLUMNS,
        F.coalesce("supply", F.lit(0.0)).alias("supply"),
        F.lag("stock", 1).over(sku_history()).alias("prev_stock"),
        (F.col("_touched") | F.lag("_touched", 1, False).over(sku_history())).alias("_changed"),
    )
    return rows.where("_changed").select(
        *LEDGER_COLUMNS[:-1], inferred_sales("prev_stock", "stock", "supply").alias("sales")
    )


def lag_features(ledger: DataFrame, value: str = "sales") -> DataFrame:
    """Add the value one and two rows back per SKU; keep rows that have both.

    Only each SKU's first two rows are dropped; a NULL product keeps its row.
    """
    w = sku_history()
    return (
        ledger.withColumn("lag_1", F.lag(value, 1).over(w))
        .withColumn("lag_2", F.lag(value, 2).over(w))
        .where(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull())
    )
