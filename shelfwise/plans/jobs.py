"""Runnable jobs: each takes a session and an input folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Each reads
the Parquet inventory tables under ``data_dir`` (``workbooks``,
``stock_rows``, ``supply_rows``, ``sales_feed``) and returns a lazy result.
Jobs whose purpose is to produce a saved table also replace it under the
session's output root (see :mod:`shelfwise.sources.store`) and return the
table as written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import approx as APPROX
from shelfwise.operators import availability as AVAIL
from shelfwise.operators import backtest as BACK
from shelfwise.operators import forecast as FC
from shelfwise.operators import identity as IDENT
from shelfwise.operators import ledger as L
from shelfwise.operators import readings as R
from shelfwise.operators import recommendations as REC
from shelfwise.operators import repaired as FIX
from shelfwise.operators import reports as REP
from shelfwise.operators import till as TILL
from shelfwise.operators import tuning as TUNE
from shelfwise.plans import replenishment as RUN
from shelfwise.plans.inventory import InventoryPlan
from shelfwise.session import InventoryTables, checkpoint_dir, fresh_dir, output_root, read_inventory_tables
from shelfwise.sources import csv_files as CSV
from shelfwise.sources import schemas as SCHEMAS
from shelfwise.sources import workbooks as WB
from shelfwise.sources import xlsx as XLSX
from shelfwise.sources.store import replace_table

LOG = logging.getLogger("shelfwise")

TILL_FEED_SCHEMA = (
    "entry_id BIGINT, sku_id STRING, sold_on DATE, units DOUBLE, channel STRING, recorded_at TIMESTAMP_NTZ"
)

WEEKLY_SCHEMA = "sku_id STRING, date DATE, week_start DATE, sales DOUBLE, predicted_sales DOUBLE"


def _plan(spark: SparkSession, data_dir: str) -> InventoryPlan:
    return InventoryPlan.from_dir(spark, data_dir)


def _save_and_read(df: DataFrame, table: str) -> DataFrame:
    spark = df.sparkSession
    path = replace_table(df, output_root(spark), table)
    return spark.read.parquet(path)


# -- saved tables of the daily job ---------------------------------------------


def clean_stock_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, deduplicated stock readings; saves them and the skipped stock files."""
    plan = _plan(spark, data_dir)
    replace_table(
        WB.skipped_workbooks(plan.tables.workbooks, "stock"),
        output_root(spark),
        "skipped_stock_workbooks",
    )
    return _save_and_read(plan.readings, "clean_stock_readings")


def daily_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered quantity per SKU and day; saves it and the skipped delivery files."""
    plan = _plan(spark, data_dir)
    replace_table(
        WB.skipped_workbooks(plan.tables.workbooks, "supply"),
        output_root(spark),
        "skipped_supply_workbooks",
    )
    return _save_and_read(plan.daily_supply, "daily_supply")


def daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One main stock reading per SKU and day; saved."""
    return _save_and_read(_plan(spark, data_dir).snapshot, "daily_snapshot")


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ledger with supply, previous stock and inferred sales; saved."""
    # Committing the lazy plan writes the ledger once; the checkpointed
    # ledger would be a second copy.
    return _save_and_read(_plan(spark, data_dir).ledger_plan, "sales_ledger")


def repaired_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger without reading errors; saves it and the deliveries that no later count takes in."""
    plan = _plan(spark, data_dir)
    checkpoint_dir(spark)
    matched = plan.counts_with_deliveries(plan.counted_readings).checkpoint()
    replace_table(FIX.left_out_deliveries(matched), output_root(spark), "left_out_deliveries")
    plain = L.sales_ledger(L.daily_snapshot(R.readings_by_day(plan.counted_readings)), plan.daily_supply)
    return _save_and_read(FIX.with_ledger_sales(FIX.repaired_ledger(matched), plain), "repaired_ledger")


def workbook_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate workbook with its date, time of day and verdict."""
    return _plan(spark, data_dir).validation_report


def stock_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock lines that cleaning drops or changes; saved apart from the readings."""
    plan = _plan(spark, data_dir)
    return _save_and_read(
        R.stock_row_quarantine(plan.tables.workbooks, plan.tables.stock_rows),
        "stock_row_quarantine",
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with sales one and two rows back."""
    return L.lag_features(_plan(spark, data_dir).ledger_plan)


# -- advice ----------------------------------------------------------------------


def baseline_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based reorder advice per product at each SKU's latest date."""
    return _plan(spark, data_dir).baseline


def baseline_recommendations_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based reorder advice with one row per SKU."""
    return _plan(spark, data_dir).baseline_by_sku


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's latest date, product and stock."""
    return REC.latest_stock(_plan(spark, data_dir).ledger_plan)


def latest_date_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice for the products counted on the ledger's latest date."""
    return _plan(spark, data_dir).latest_date_recommendations


def top_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 latest-date recommendations with the highest daily rate."""
    return REC.top_k(_plan(spark, data_dir).latest_date_recommendations, "sales_per_day", 30)


def decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-date recommendation rows per decision."""
    return REP.decision_counts(_plan(spark, data_dir).latest_date_recommendations)


def order_stats_by_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the recommended order per decision."""
    return REP.order_stats_by_decision(_plan(spark, data_dir).latest_date_recommendations)


def velocity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per product with its velocity class."""
    return _plan(spark, data_dir).velocity


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per velocity class."""
    return REP.velocity_counts(_plan(spark, data_dir).velocity)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the highest total sales."""
    return REC.top_k(_plan(spark, data_dir).velocity, "sales", 20).select(
        "sku_id", "product", "sales"
    )


def zero_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose total sales are exactly zero."""
    return (
        _plan(spark, data_dir)
        .velocity.where(F.col("sales") == 0)
        .select("sku_id", "product", "sales")
    )


def overstock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow or unsold latest-date products holding ten or more units."""
    return _plan(spark, data_dir).overstock_risk


def top_overstock_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 at-risk products holding the most stock."""
    return REC.top_k(_plan(spark, data_dir).overstock_risk, "stock", 30)


def overstock_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-stock report with rate, smoothed cover, decision and order."""
    return _plan(spark, data_dir).overstock_recommendations


def top_overstock_by_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 dead-stock rows with the most days of stock."""
    return REC.top_k(_plan(spark, data_dir).overstock_recommendations, "days_of_stock", 30)


# -- forecast arithmetic with the fixed stand-in predictor ---------------------


def mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU mean of the stand-in prediction (lag_1 + lag_2) / 2."""
    features = L.lag_features(_plan(spark, data_dir).ledger_plan)
    return REC.mean_forecast(REC.stand_in_predictions(features))


def ml_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline advice with stand-in forecast orders and the gap."""
    plan = _plan(spark, data_dir)
    return REC.ml_recommendations(plan.baseline, plan.stand_in_forecast, plan.target_days)


def order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-date advice against stand-in forecast orders."""
    plan = _plan(spark, data_dir)
    return REC.order_comparison(
        plan.latest_date_recommendations, plan.stand_in_forecast, plan.target_days
    )


def top_order_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 comparison rows where the rule orders most above the forecast."""
    return REC.top_k(order_comparison(spark, data_dir), "difference", 20)


# -- ledger reports --------------------------------------------------------------


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the ledger."""
    return REP.ledger_profile(_plan(spark, data_dir).ledger_plan)


def ledger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the ledger's numeric columns."""
    return REP.ledger_describe(_plan(spark, data_dir).ledger)


def lost_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries dropped for lack of a same-day snapshot."""
    plan = _plan(spark, data_dir)
    return REP.lost_supply(plan.daily_supply, plan.snapshot)


def clipped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose inferred sales were clipped to zero."""
    return REP.clipped_sales(_plan(spark, data_dir).ledger_plan)


def sku_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with more than one product name."""
    return REP.sku_renames(_plan(spark, data_dir).ledger)


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs counted with different quantities at one date and time of day."""
    return REP.conflicting_readings(_plan(spark, data_dir).readings)


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of workbook files with identical decoded content."""
    t = _plan(spark, data_dir).tables
    return REP.duplicate_workbooks(t.workbooks, t.stock_rows, t.supply_rows)


def late_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used workbooks that landed after the day in their name."""
    return REP.late_workbooks(_plan(spark, data_dir).tables.workbooks)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows following a gap of two or more days."""
    return REP.snapshot_gaps(_plan(spark, data_dir).ledger_plan)


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU share of counted days out of stock."""
    return REP.stockout_days(_plan(spark, data_dir).ledger_plan)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU stock balance and the increase that clipping hid."""
    return REP.ledger_reconciliation(_plan(spark, data_dir).ledger_plan)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse-wide totals per ledger date."""
    return REP.daily_totals(_plan(spark, data_dir).ledger_plan)


def stock_value_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand per warehouse section and day."""
    tables = _plan(spark, data_dir).tables
    return REP.section_stock(R.stock_lines(tables.workbooks, tables.stock_rows))


# -- till feed -------------------------------------------------------------------


def recorded_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units sold per SKU from the till feed."""
    return TILL.recorded_sales_daily(_plan(spark, data_dir).tables.sales_feed)


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred against till-reported sales per SKU and day."""
    plan = _plan(spark, data_dir)
    return TILL.sales_reconciliation(plan.ledger_plan, TILL.recorded_sales_daily(plan.tables.sales_feed))


def section_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred against till-reported sales per warehouse section, over the days between counts."""
    plan = _plan(spark, data_dir)
    return FIX.section_shrinkage(
        FIX.repaired_ledger(plan.counts_with_deliveries(plan.counted_readings)),
        TILL.recorded_sales_daily(plan.tables.sales_feed),
        FIX.sku_sections(plan.counted_readings),
    )


def lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units lost to empty shelves, and orders corrected for them."""
    return AVAIL.lost_demand(_plan(spark, data_dir).repaired_plan)


def perpetual_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book stock on every day with a count, delivery or sale, and how far counts are off."""
    plan = _plan(spark, data_dir)
    counts = FIX.counted_snapshot(plan.counted_readings_plan)
    return AVAIL.perpetual_inventory(counts, plan.counted_supply, TILL.recorded_sales_daily(plan.tables.sales_feed))


def replenishment_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-stock days and stock held, as they were and as rule-based orders would have left them."""
    plan = _plan(spark, data_dir)
    checkpoint_dir(spark)
    return AVAIL.replay_orders(plan.repaired_plan.checkpoint())


def sku_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per SKU over counts, deliveries and tills; saved."""
    plan = _plan(spark, data_dir)
    t = plan.tables
    entries = TILL.clean_entries(TILL.distinct_entries(t.sales_feed))
    return _save_and_read(
        IDENT.sku_master(plan.readings_with_position, R.supply_lines(t.workbooks, t.supply_rows), entries), "sku_master"
    )


# -- approximate and graph reports -------------------------------------------------


def approx_ledger_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of stock, supply and sales."""
    return APPROX.approx_ledger_quantiles(_plan(spark, data_dir).ledger_plan)


def approx_distinct_skus_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct SKUs counted per file date."""
    return APPROX.approx_distinct_skus_per_day(_plan(spark, data_dir).readings)


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best sellers; exact totals are cheap enough at any scale here.

    Product totals are one partial aggregate and the top 20 a per-partition
    top-k, so the exact answer (which meets any stated error bound) costs
    no more than a sketch would.
    """
    return top_sellers(spark, data_dir)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs grouped through shared product names."""
    return IDENT.product_identity_groups(_plan(spark, data_dir).readings)


# -- forecast ---------------------------------------------------------------------


def _report(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Save a small metrics table and log its rows."""
    path = replace_table(df, output_root(spark), table)
    for row in spark.read.parquet(path).collect():
        LOG.info("%s: %s", table, row.asDict())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows marked as forecast test rows (last fifth by SKU then date)."""
    return FC.holdout_split(_plan(spark, data_dir).features).select("sku_id", "date", "is_test")


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for every feature row, trained on the training rows."""
    run = FC.forecast_sales(_plan(spark, data_dir).features)
    return run.scored.select("sku_id", "date", "sales", "lag_1", "lag_2", "predicted_sales")


def forecast_holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test row counts and the forest's test mean absolute error."""
    return FC.forecast_sales(_plan(spark, data_dir).features).holdout


def date_holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest evaluated on the latest dates; reports the test error."""
    run = FC.forecast_sales(_plan(spark, data_dir).features, split="date")
    _report(spark, run.holdout, "date_holdout_metrics")
    return run.scored.where(F.col("is_test")).select("sku_id", "date", "sales", "predicted_sales")


def forecast_with_stock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest with stock and supply added to the lags; reports both test errors."""
    features = _plan(spark, data_dir).features
    wide = FC.forecast_sales(features, settings=FC.ForestSettings(features=tuple(FC.STOCK_FEATURES)))
    lags = FC.forecast_sales(features)
    report = wide.holdout.select(F.lit("lags_stock_supply").alias("model"), "*").unionByName(
        lags.holdout.select(F.lit("lags").alias("model"), "*")
    )
    _report(spark, report, "stock_feature_metrics")
    return wide.scored.select("sku_id", "date", "sales", "predicted_sales")


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day sales forecast per SKU, predictions fed back as lags."""
    plan = _plan(spark, data_dir)
    run = FC.forecast_sales(plan.features)
    return FC.recursive_horizon(run.model, plan.ledger, days=7)


def reorder_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected stock-out day per SKU from the seven-day forecast and the latest stock."""
    plan = _plan(spark, data_dir)
    run = FC.forecast_sales(plan.features)
    horizon = FC.recursive_horizon(run.model, plan.ledger, days=7)
    return FC.stockout_calendar(horizon, REC.latest_stock(plan.ledger))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the forest over a grid of depth, bins and feature sampling."""
    return TUNE.tune_forest(_plan(spark, data_dir).features)


def recorded_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest trained on lagged till-reported daily units; reports the test error."""
    daily = TILL.recorded_sales_daily(_plan(spark, data_dir).tables.sales_feed)
    features = L.lag_features(daily, value="units")
    run = FC.forecast_sales(features, label="units", out="predicted_units")
    _report(spark, run.holdout, "recorded_sales_metrics")
    return run.scored.select("sku_id", "date", "units", "predicted_units")


def weekly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the forest every week on all earlier days and score the new week.

    Keeps each week's model under ``weekly_models`` in the output folder and
    reports each week's error.
    """
    root = fresh_dir(output_root(spark), "weekly_models")
    scored = spark.createDataFrame([], WEEKLY_SCHEMA)
    scored.write.parquet(f"{root}/scored")
    for fit in BACK.retrain_weekly(_plan(spark, data_dir).stored_features):
        fit.model.write().save(f"{root}/model-{fit.monday}")
        fit.scored.select(*scored.columns).write.mode("append").parquet(f"{root}/scored")
    scored = spark.read.schema(WEEKLY_SCHEMA).parquet(f"{root}/scored")
    _report(spark, BACK.weekly_errors(scored), "weekly_forecast_errors")
    return scored


def order_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by rule and by forest as of a week ago, against what the tills sold since; reports both errors."""
    plan = _plan(spark, data_dir)
    cut = F.date_sub(REC.ledger_last_date(plan.ledger), 7)
    orders = BACK.orders_as_of(plan.ledger.where(F.col("date") <= cut), plan.target_days)
    recorded = TILL.recorded_sales_daily(plan.tables.sales_feed)
    compared = _save_and_read(
        BACK.order_backtest(orders, recorded, F.date_add(cut, 1), F.date_add(cut, 7)), "order_backtest"
    )
    _report(spark, BACK.order_errors(compared), "order_backtest_errors")
    return compared


# -- exports and the daily job -------------------------------------------------------


def ledger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as CSV with a byte-order mark and read it back."""
    ledger = _plan(spark, data_dir).ledger_plan
    path = CSV.write_csv(ledger, output_root(spark), "ledger_csv", bom=True)
    return CSV.read_csv(spark, path, SCHEMAS.LEDGER)


def recommendations_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline advice as CSV with a byte-order mark and read it back."""
    baseline = _plan(spark, data_dir).baseline
    path = CSV.write_csv(baseline, output_root(spark), "recommendations_csv", bom=True)
    return CSV.read_csv(spark, path, SCHEMAS.BASELINE)


def notebook_recommendations_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-date advice with stand-in forecast orders, as plain CSV read back."""
    plan = _plan(spark, data_dir)
    df = REC.with_forecast_orders(
        plan.latest_date_recommendations, plan.stand_in_forecast, plan.target_days
    )
    path = CSV.write_csv(df, output_root(spark), "notebook_recommendations_csv", bom=False)
    return CSV.read_csv(spark, path, SCHEMAS.NOTEBOOK_EXPORT)


def replenishment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily batch job over the tables in ``data_dir``; see :mod:`.replenishment`."""
    return RUN.run_replenishment(
        spark, read_inventory_tables(spark, data_dir), output_root(spark)
    ).final


# -- workbook files ------------------------------------------------------------------


def _raw_lines(spark: SparkSession, data_root: str, kind: str) -> DataFrame:
    workbooks, rows = XLSX.ingest_workbooks(spark, data_root, output_root(spark), kind)
    lines = WB.decode_lines(rows, WB.used_workbooks(workbooks, kind), kind)
    return lines.withColumnRenamed("file_date", "date")


def scan_stock_workbooks(spark: SparkSession, data_root: str) -> DataFrame:
    """Lines of the stock workbook files under ``<data_root>/raw/stocks``, tagged with date and time of day.

    Cells are raw texts by required column (sku_id, product, qty as stock);
    files lacking a required column or unreadable are left out.
    """
    return _raw_lines(spark, data_root, "stock").select(
        "path",
        "row_no",
        "date",
        "time_of_day",
        F.col("raw_sku_id").alias("sku_id"),
        F.col("raw_product").alias("product"),
        F.col("raw_qty").alias("stock"),
    )


def scan_supply_workbooks(spark: SparkSession, data_root: str) -> DataFrame:
    """Lines of the delivery workbook files under ``<data_root>/raw/supplies``, tagged with date."""
    return _raw_lines(spark, data_root, "supply").select(
        "path",
        "row_no",
        "date",
        F.col("raw_sku_id").alias("sku_id"),
        F.col("raw_count").alias("supply"),
    )


def workbook_folder_recommendations(spark: SparkSession, data_root: str) -> DataFrame:
    """Baseline advice straight from workbook files: decode, clean, ledger, advice."""
    workbooks, rows = XLSX.ingest_workbooks(spark, data_root, output_root(spark))
    empty_feed = spark.createDataFrame([], TILL_FEED_SCHEMA)
    plan = InventoryPlan(InventoryTables(workbooks, rows, rows, empty_feed))
    return plan.baseline
