"""How good forecasts and orders would have been: models and advice from the past, held against what came after.

Nothing dated after a cut takes part in what is computed as of that cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rules import DEFAULT_TARGET_DAYS, forecast_order_quantity
from shelfwise.operators import forecast as FC
from shelfwise.operators import ledger as L
from shelfwise.operators import recommendations as REC
from shelfwise.session import checkpoint_dir


def week_start(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


@dataclass
class WeeklyFit:
    """A week's Monday, the forest fitted on all days before it, and the week's rows with their predictions."""

    monday: date
    model: PipelineModel
    scored: DataFrame


def retrain_weekly(
    features: DataFrame,
    label: str = "sales",
    settings: FC.ForestSettings = FC.ForestSettings(),
    parallelism: int = 4,
) -> Iterator[WeeklyFit]:
    """Fit one forest a week on all earlier feature rows and score the week's own rows.

    Weeks that have fewer than two earlier rows are left out.  Only the
    number of rows per week reaches the driver, to know which weeks there
    are.  Equal rows of a week are counted once, and every later fit reads only
    the different ones.  ``features`` are read for each week's predictions, so
    they should be stored.  As a fit is a chain of short jobs, several run side by side.
    """
    checkpoint_dir(features.sparkSession)
    monday_of = week_start(F.col("date")).alias("monday")
    history = FC.count_equal_rows(features, monday_of, label, *settings.features).checkpoint()
    per_week = history.groupBy("monday").agg(F.sum(FC.EQUAL_ROWS).alias("rows"))
    weeks = sorted(map(tuple, per_week.collect()))
    earlier = accumulate((rows for _, rows in weeks), initial=0)
    mondays = [monday for (monday, _), rows in zip(weeks, earlier) if rows >= 2]

    def fit(monday: date) -> WeeklyFit:
        model = FC.fit_forest(history.where(F.col("monday") < F.lit(monday)), label, settings)
        week = (F.col("date") >= F.lit(monday)) & (F.col("date") < F.lit(monday + timedelta(days=7)))
        return WeeklyFit(monday, model, FC.predict(model, features.where(week)).withColumn("week_start", F.lit(monday)))

    with ThreadPoolExecutor(parallelism) as pool:
        yield from pool.map(fit, mondays)


def weekly_errors(scored: DataFrame, label: str = "sales") -> DataFrame:
    """Rows and mean absolute error of each week's predictions."""
    return scored.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col(label) - F.col("predicted_sales"))).alias("mae")
    )


def orders_as_of(
    known: DataFrame, target_days: int = DEFAULT_TARGET_DAYS, settings: FC.ForestSettings = FC.ForestSettings()
) -> DataFrame:
    """Rule-based and forest-based order per SKU from the ledger rows known at the time."""
    advice = REC.baseline_recommendations(known, target_days, rate_by="sku").select("sku_id", "stock", "recommended_order")
    forecast = REC.mean_forecast(FC.forecast_sales(L.lag_features(known), settings=settings).scored)
    return advice.join(forecast, "sku_id", "left").withColumn(
        "ml_recommended_order", forecast_order_quantity("predicted_sales", "stock", target_days)
    )


def order_backtest(orders: DataFrame, recorded: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Compare each SKU's orders with what the tills sold from the first to the last day.

    The order that was needed is the demand beyond the stock at hand; a
    positive error ordered too much.
    """
    sold = recorded.where(F.col("date").between(first_day, last_day)).groupBy("sku_id").agg(F.sum("units").alias("demand"))
    needed = F.greatest(F.lit(0.0), F.col("demand") - F.col("stock"))
    return orders.join(sold, "sku_id", "left").withColumn("demand", F.coalesce("demand", F.lit(0.0))).select(
        "sku_id",
        "stock",
        "recommended_order",
        "predicted_sales",
        "ml_recommended_order",
        "demand",
        needed.alias("needed_order"),
        (F.col("recommended_order") - needed).alias("baseline_error"),
        (F.col("ml_recommended_order") - needed).alias("ml_error"),
    )


def order_errors(backtest: DataFrame) -> DataFrame:
    """One row: the mean absolute error of the rule-based and of the forest-based orders."""
    return backtest.agg(
        F.count(F.lit(1)).alias("skus"),
        F.avg(F.abs("baseline_error")).alias("baseline_mae"),
        F.avg(F.abs("ml_error")).alias("ml_mae"),
    )
