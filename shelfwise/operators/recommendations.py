"""Reorder advice: sales rate, days of cover, decision and order quantity.

Two forms exist.  The daily job keeps every SKU at its own latest date and
gives infinite cover when nothing sells.  The analysis form keeps only SKUs
counted on the ledger's overall latest date and smooths the cover so that
no stock and no sales give 0 days.  Both divide a product's total sales by
the number of distinct dates in the whole ledger.

Global scalars (the day count, the latest date) are scalar subqueries, so
they are computed once as a tiny aggregate and inlined; nothing is
collected to the driver and no row is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rules import (
    DEFAULT_TARGET_DAYS,
    days_of_stock,
    days_of_stock_smoothed,
    forecast_order_quantity,
    order_decision,
    reorder_quantity,
    velocity_class,
)

BASELINE_COLUMNS = [
    "sku_id",
    "product",
    "stock",
    "sales_per_day",
    "days_of_stock",
    "decision",
    "recommended_order",
]
LATEST_DATE_COLUMNS = [
    "sku_id",
    "product",
    "stock",
    "sales",
    "sales_per_day",
    "days_of_stock",
    "decision",
    "recommended_order",
]
FORECAST_COLUMNS = ["predicted_sales", "ml_recommended_order", "difference"]


def ledger_days(ledger: DataFrame) -> Column:
    """Number of distinct dates in the whole ledger, as a scalar subquery."""
    return ledger.agg(F.countDistinct("date")).scalar()


def ledger_last_date(ledger: DataFrame) -> Column:
    """The ledger's latest date, as a scalar subquery."""
    return ledger.agg(F.max("date")).scalar()


def product_sales(ledger: DataFrame) -> DataFrame:
    """Total sales per (sku_id, product); a NULL product is its own group.

    Over the lazy ledger plan, whose window leaves it clustered by sku_id,
    this aggregate needs no shuffle of its own.
    """
    return ledger.groupBy("sku_id", "product").agg(F.sum("sales").alias("sales"))


def velocity_classes(ledger: DataFrame) -> DataFrame:
    """Total sales per product with its class: no_sales, slow, medium or fast."""
    return product_sales(ledger).withColumn("category", velocity_class("sales"))


def latest_stock(ledger: DataFrame) -> DataFrame:
    """Each SKU's latest ledger date with that row's product and stock."""
    last = F.max_by(F.struct("date", "product", "stock"), "date")
    return (
        ledger.groupBy("sku_id")
        .agg(last.alias("r"))
        .select("sku_id", "r.date", "r.product", "r.stock")
    )


def latest_date_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows on the overall latest date (SKUs not counted then are absent)."""
    return ledger.where(F.col("date") == ledger_last_date(ledger))


def _advice(df: DataFrame, cover: Column, target_days: int) -> DataFrame:
    return (
        df.withColumn("days_of_stock", cover)
        .withColumn("decision", order_decision("days_of_stock"))
        .withColumn("recommended_order", reorder_quantity("sales_per_day", "stock", target_days))
    )


def baseline_recommendations(
    ledger: DataFrame, target_days: int = DEFAULT_TARGET_DAYS, rate_by: str = "product"
) -> DataFrame:
    """Rule-based advice per product, at each SKU's own latest date.

    ``rate_by="product"`` groups sales by (sku_id, product) and joins on
    sku_id, so a renamed SKU yields one row per name, each carrying the
    latest name and stock and its own share of the rate.  ``rate_by="sku"``
    gives one row per SKU with the rate over all its names.
    """
    if rate_by not in ("product", "sku"):
        raise ValueError("rate_by must be 'product' or 'sku'")
    keys = ["sku_id", "product"] if rate_by == "product" else ["sku_id"]
    rates = ledger.groupBy(*keys).agg(
        (F.sum("sales") / ledger_days(ledger)).alias("sales_per_day")
    )
    latest = latest_stock(ledger).select("sku_id", "product", "stock")
    joined = latest.join(rates.select("sku_id", "sales_per_day"), "sku_id", "left").withColumn(
        "sales_per_day", F.coalesce(F.col("sales_per_day"), F.lit(0.0))
    )
    return _advice(joined, days_of_stock("stock", "sales_per_day"), target_days).select(
        *BASELINE_COLUMNS
    )


def latest_date_recommendations(
    ledger: DataFrame, target_days: int = DEFAULT_TARGET_DAYS
) -> DataFrame:
    """Analysis form of the advice: SKUs on the latest date, smoothed cover.

    Each latest-date row pairs with every (sku_id, product) sales group of
    its SKU and carries that group's total sales.
    """
    latest = latest_date_rows(ledger).select("sku_id", "product", "stock")
    groups = product_sales(ledger).select(
        "sku_id",
        "sales",
        (F.col("sales") / ledger_days(ledger)).alias("sales_per_day"),
    )
    joined = latest.join(groups, "sku_id", "inner")
    return _advice(joined, days_of_stock_smoothed("stock", "sales_per_day"), target_days).select(
        *LATEST_DATE_COLUMNS
    )


def overstock_risk(ledger: DataFrame, min_stock: float = 10.0) -> DataFrame:
    """Latest-date products that sell slowly or not at all yet hold stock.

    Sales and class match on sku_id and product (NULL-safe); no match
    leaves both NULL and the row is not at risk.
    """
    latest = latest_date_rows(ledger).select("sku_id", "product", "stock")
    classes = velocity_classes(ledger).select(
        F.col("sku_id").alias("v_sku"), F.col("product").alias("v_product"), "sales", "category"
    )
    cond = (F.col("sku_id") == F.col("v_sku")) & F.col("product").eqNullSafe(F.col("v_product"))
    joined = latest.join(classes, cond, "left").select(
        "sku_id", "product", "stock", "sales", "category"
    )
    return joined.where(F.col("category").isin("no_sales", "slow") & (F.col("stock") >= min_stock))


def overstock_recommendations(
    ledger: DataFrame, target_days: int = DEFAULT_TARGET_DAYS
) -> DataFrame:
    """Dead-stock report: at-risk rows with rate, smoothed cover and decision.

    Every sales group of the same SKU contributes a row (renames fan out).
    """
    risk = overstock_risk(ledger)
    rates = product_sales(ledger).select(
        "sku_id", (F.col("sales") / ledger_days(ledger)).alias("sales_per_day")
    )
    joined = risk.join(rates, "sku_id", "left")
    return _advice(joined, days_of_stock_smoothed("stock", "sales_per_day"), target_days).select(
        "sku_id",
        "product",
        "stock",
        "sales",
        "category",
        "sales_per_day",
        "days_of_stock",
        "decision",
        "recommended_order",
    )


def stand_in_predictions(features: DataFrame) -> DataFrame:
    """A fixed predictor, (lag_1 + lag_2) / 2, used to check forecast arithmetic."""
    return features.withColumn("predicted_sales", (F.col("lag_1") + F.col("lag_2")) / 2)


def mean_forecast(predictions: DataFrame) -> DataFrame:
    """Mean prediction per SKU over all its feature rows."""
    return predictions.groupBy("sku_id").agg(F.avg("predicted_sales").alias("predicted_sales"))


def ml_recommendations(
    baseline: DataFrame, forecast: DataFrame, target_days: int = DEFAULT_TARGET_DAYS
) -> DataFrame:
    """Baseline rows with the forecast, the forecast-based order and the gap.

    A SKU without a forecast orders 0 by the model, so its difference equals
    its baseline order.  The decision is not recomputed.
    """
    joined = baseline.join(forecast.select("sku_id", "predicted_sales"), "sku_id", "left")
    return joined.withColumn(
        "ml_recommended_order", forecast_order_quantity("predicted_sales", "stock", target_days)
    ).withColumn("difference", F.col("recommended_order") - F.col("ml_recommended_order")).select(
        *BASELINE_COLUMNS, *FORECAST_COLUMNS
    )


def with_forecast_orders(
    recommendations: DataFrame, forecast: DataFrame, target_days: int = DEFAULT_TARGET_DAYS
) -> DataFrame:
    """Any recommendation rows plus predicted_sales and ml_recommended_order."""
    joined = recommendations.join(forecast.select("sku_id", "predicted_sales"), "sku_id", "left")
    return joined.withColumn(
        "ml_recommended_order", forecast_order_quantity("predicted_sales", "stock", target_days)
    )


def order_comparison(
    latest_recommendations: DataFrame,
    forecast: DataFrame,
    target_days: int = DEFAULT_TARGET_DAYS,
) -> DataFrame:
    """Rule-based against forecast-based orders on the latest-date advice."""
    df = with_forecast_orders(latest_recommendations, forecast, target_days)
    return df.select(
        "sku_id",
        "product",
        "stock",
        "sales_per_day",
        "predicted_sales",
        "recommended_order",
        "ml_recommended_order",
        (F.col("recommended_order") - F.col("ml_recommended_order")).alias("difference"),
    )


def top_k(df: DataFrame, by: str, k: int | None, tie_break: list[str] | None = None) -> DataFrame:
    """The k rows with the largest ``by``; ties by sku_id, product, then the rest.

    All tie-breakers ascend with NULL first.  ``k=None`` gives the full
    sort.  A limit after a sort plans as a per-partition top-k followed by
    one small merge.
    """
    rest = [c for c in df.columns if c not in (by, "sku_id", "product")]
    order = tie_break or (["sku_id", "product"] + rest)
    ordered = df.orderBy(F.col(by).desc(), *[F.col(c).asc_nulls_first() for c in order])
    return ordered if k is None else ordered.limit(k)
