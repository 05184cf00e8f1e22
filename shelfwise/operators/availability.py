"""What stood on the shelves between counts, what empty shelves cost, and how other orders would have done.

All three start from the repaired ledger.  A SKU has at most one row a day,
so its windows and arrays are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rules import DEFAULT_TARGET_DAYS, reorder_quantity
from shelfwise.operators.ledger import sku_history

#: Smaller amounts are left over from adding decimals and count as 0.
LEAST_AMOUNT = 0.000001


def _clean(amount: Column) -> Column:
    return F.when(F.abs(amount) < LEAST_AMOUNT, F.lit(0.0)).otherwise(amount)


def lost_demand(repaired: DataFrame, target_days: int = DEFAULT_TARGET_DAYS) -> DataFrame:
    """Units not sold while a SKU was sold out, and its order at the rate of the days it could sell.

    The days between two counts are empty if the first found nothing and
    nothing was delivered since; otherwise they are open.
    """
    days = F.datediff("date", F.lag("date", 1).over(sku_history()))
    empty = (F.col("prev_stock") == 0) & (F.col("supply") == 0)
    per_sku = (
        repaired.withColumn("_days", F.coalesce(days, F.lit(0)))
        .groupBy("sku_id")
        .agg(
            F.max_by("stock", "date").alias("stock"),
            F.sum(F.when(empty, F.lit(0)).otherwise(F.col("_days"))).alias("open_days"),
            F.sum(F.when(empty, F.col("_days")).otherwise(F.lit(0))).alias("empty_days"),
            F.sum("sales").alias("_sales"),
        )
    )
    rate = F.when(F.col("open_days") > 0, F.col("_sales") / F.col("open_days")).otherwise(F.lit(0.0))
    return per_sku.withColumn("sales_per_open_day", rate).select(
        "sku_id",
        "stock",
        "open_days",
        "empty_days",
        "sales_per_open_day",
        (F.col("sales_per_open_day") * F.col("empty_days")).alias("lost_units"),
        _clean(reorder_quantity("sales_per_open_day", "stock", target_days)).alias("recommended_order"),
    )


def perpetual_inventory(counts: DataFrame, supply: DataFrame, recorded: DataFrame) -> DataFrame:
    """Book stock per SKU on every day with a count, a delivery or a sale.

    ``counts`` has (date, sku_id, stock), ``supply`` (date, sku_id, supply) and
    ``recorded`` (date, sku_id, units).  Stock is carried on from the last
    count, which stands for the end of its day; ``deviation`` tells how far a new
    count is off.
    """
    entries = counts.select("date", "sku_id", F.col("stock").alias("counted_stock"))
    for amounts in (supply.select("date", "sku_id", "supply"), recorded.select("date", "sku_id", "units")):
        entries = entries.unionByName(amounts, allowMissingColumns=True)
    days = entries.groupBy("date", "sku_id").agg(
        F.max("counted_stock").alias("counted_stock"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("supply", "units")],
    )
    before = sku_history().rowsBetween(Window.unboundedPreceding, -1)
    since = Window.partitionBy("sku_id", "_counts").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("counted_stock", ignorenulls=True).over(before)
    carried = days.withColumn("_last", last).withColumn("_counts", F.count("counted_stock").over(before))
    moved = F.sum(F.col("supply") - F.col("units")).over(since)
    return carried.withColumn("expected_stock", _clean(F.col("_last") + moved)).select(
        "date",
        "sku_id",
        "counted_stock",
        "supply",
        "units",
        "expected_stock",
        _clean(F.col("counted_stock") - F.col("expected_stock")).alias("deviation"),
        F.coalesce("counted_stock", "expected_stock").alias("book_stock"),
    )


def replay_orders(repaired: DataFrame, target_days: int = DEFAULT_TARGET_DAYS) -> DataFrame:
    """Replay each SKU's history as if the rule-based order had been placed after every count.

    Each order arrives before the next count and is worked out from sales up to
    its day alone.  Real deliveries play no part; sales are the demand.
    """
    # One row per ledger date: ranking them is bounded by the calendar.
    dates = repaired.select("date").distinct().select("date", F.row_number().over(Window.orderBy("date")).alias("_day"))
    rows = repaired.join(F.broadcast(dates), "date")
    sold = F.sum("sales").over(sku_history().rowsBetween(Window.unboundedPreceding, 0))
    per_sku = (
        rows.withColumn("rate", sold / F.col("_day"))
        .groupBy("sku_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("date", "stock", "sales", "rate"))).alias("_rows"),
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("stock") == 0).alias("stockout_days"),
            F.avg("stock").alias("mean_stock"),
        )
    )
    first = F.get("_rows", F.lit(0))

    def state(stock: Column, rate: Column, out: Column, total: Column, ordered: Column, unmet: Column) -> Column:
        named = {"stock": stock, "rate": rate, "out": out, "total": total, "ordered": ordered, "unmet": unmet}
        return F.struct(*[value.alias(name) for name, value in named.items()])

    def next_day(now: Column, row: Column) -> Column:
        order = _clean(reorder_quantity(now["rate"], now["stock"], target_days))
        at_hand = now["stock"] + order
        left = _clean(F.greatest(F.lit(0.0), at_hand - row["sales"]))
        missing = _clean(F.greatest(F.lit(0.0), row["sales"] - at_hand))
        out = now["out"] + F.when(left == 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
        return state(left, row["rate"], out, now["total"] + left, now["ordered"] + order, now["unmet"] + missing)

    start = _clean(first["stock"])
    begun = state(start, first["rate"], F.when(start == 0, F.lit(1)).otherwise(F.lit(0)).cast("long"), start, F.lit(0.0), F.lit(0.0))
    later = F.slice("_rows", F.lit(2), F.size("_rows"))
    return per_sku.withColumn("_end", F.aggregate(later, begun, next_day)).select(
        "sku_id",
        "days",
        "stockout_days",
        F.col("_end.out").alias("simulated_stockout_days"),
        "mean_stock",
        (F.col("_end.total") / F.col("days")).alias("mean_simulated_stock"),
        F.col("_end.ordered").alias("ordered_units"),
        F.col("_end.unmet").alias("unmet_units"),
    )
