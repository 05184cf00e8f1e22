"""Replenishment rules as column expressions.

All thresholds are strict, so a cover of exactly 30, 10 or 5 days falls into
the lower band, and order quantities are never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of cover above which the decision changes: more than 30 days needs no
# order, more than 10 a reduced order, more than 5 a normal order, and 5 or
# fewer an increased order.
NO_ORDER_ABOVE = 30.0
REDUCE_ORDER_ABOVE = 10.0
NORMAL_ORDER_ABOVE = 5.0

# Total sales below which a product is 'slow' (5) or 'medium' (20); exactly 0
# is 'no_sales', anything else 'fast'.
SLOW_BELOW = 5.0
MEDIUM_BELOW = 20.0

# Added to the daily rate by the smoothed cover formula so that it never
# divides by zero.
COVER_SMOOTHING = 0.0001

# Snapshot preference within a day: an evening count beats a morning count,
# which beats a count of unknown time.
SNAPSHOT_PRIORITY = {"evening": 2, "morning": 1, "unknown": 0}

DEFAULT_TARGET_DAYS = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_of_stock(stock: Column | str, rate: Column | str) -> Column:
    """stock / rate when the rate is positive, else +Infinity.

    The guard wraps the division, which would raise under ANSI mode.
    """
    s, r = _col(stock), _col(rate)
    return F.when(r > 0, s / r).otherwise(F.lit(float("inf")))


def days_of_stock_smoothed(stock: Column | str, rate: Column | str) -> Column:
    """stock / (rate + 0.0001): no stock and no sales give 0 days."""
    return _col(stock) / (_col(rate) + F.lit(COVER_SMOOTHING))


def order_decision(days: Column | str) -> Column:
    """Four-level decision from days of cover."""
    d = _col(days)
    return (
        F.when(d > NO_ORDER_ABOVE, F.lit("no_order"))
        .when(d > REDUCE_ORDER_ABOVE, F.lit("reduce_order"))
        .when(d > NORMAL_ORDER_ABOVE, F.lit("normal_order"))
        .otherwise(F.lit("increase_order"))
    )


def reorder_quantity(rate: Column | str, stock: Column | str, target_days: int) -> Column:
    """max(0, rate * target_days - stock), unrounded."""
    return F.greatest(F.lit(0.0), _col(rate) * F.lit(float(target_days)) - _col(stock))


def forecast_order_quantity(
    predicted: Column | str, stock: Column | str, target_days: int
) -> Column:
    """The reorder quantity with a forecast as the rate; 0 without a forecast."""
    p = _col(predicted)
    return F.when(p.isNull(), F.lit(0.0)).otherwise(reorder_quantity(p, stock, target_days))


def velocity_class(total_sales: Column | str) -> Column:
    """'no_sales', 'slow', 'medium' or 'fast' from a product's total sales."""
    t = _col(total_sales)
    return (
        F.when(t == 0, F.lit("no_sales"))
        .when(t < SLOW_BELOW, F.lit("slow"))
        .when(t < MEDIUM_BELOW, F.lit("medium"))
        .otherwise(F.lit("fast"))
    )


def snapshot_priority(tod: Column | str) -> Column:
    """2 for evening, 1 for morning, 0 for anything else."""
    t = _col(tod)
    return (
        F.when(t == "evening", F.lit(SNAPSHOT_PRIORITY["evening"]))
        .when(t == "morning", F.lit(SNAPSHOT_PRIORITY["morning"]))
        .otherwise(F.lit(SNAPSHOT_PRIORITY["unknown"]))
    )


def inferred_sales(prev_stock: Column | str, stock: Column | str, supply: Column | str) -> Column:
    """Units that left the shelf: max(0, prev_stock - stock + supply); 0 without a previous count."""
    p = _col(prev_stock)
    return F.when(p.isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), p - _col(stock) + _col(supply))
    )
