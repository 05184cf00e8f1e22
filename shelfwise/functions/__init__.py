"""Column expressions: text cleaning, file-name parsing and replenishment rules."""

from shelfwise.functions.filenames import file_date, is_workbook_name, time_of_day
from shelfwise.functions.rules import (
    days_of_stock,
    days_of_stock_smoothed,
    forecast_order_quantity,
    inferred_sales,
    order_decision,
    reorder_quantity,
    snapshot_priority,
    velocity_class,
)
from shelfwise.functions.text import normalize_header_name, quantity, trim_unicode

__all__ = [
    "days_of_stock",
    "days_of_stock_smoothed",
    "file_date",
    "forecast_order_quantity",
    "inferred_sales",
    "is_workbook_name",
    "normalize_header_name",
    "order_decision",
    "quantity",
    "reorder_quantity",
    "snapshot_priority",
    "time_of_day",
    "trim_unicode",
    "velocity_class",
]
