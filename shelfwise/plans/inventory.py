"""The inventory chain as one plan: workbooks to ledger and advice.

``InventoryPlan`` wires the operators together once per input so that each
report can ask for the stage it starts from.  Every attribute is a lazy
DataFrame except the ledger, which is materialised once (a reliable
checkpoint in the session's checkpoint folder) the first time it is asked
for: most reports read it several times in one plan, each read pruned to
different columns, and without the checkpoint every read would decode and
aggregate all workbook lines again.  Reads of the checkpoint re-shuffle the
ledger (one row per SKU and day) where an aggregate needs it, which costs
far less than rebuilding it from the lines.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.rules import DEFAULT_TARGET_DAYS
from shelfwise.operators import ledger as L
from shelfwise.operators import readings as R
from shelfwise.operators import recommendations as REC
from shelfwise.operators import repaired as REP
from shelfwise.session import InventoryTables, read_inventory_tables, stored
from shelfwise.sources import workbooks as WB


class InventoryPlan:
    """Lazy stages of the replenishment chain over one set of input tables."""

    def __init__(self, tables: InventoryTables, target_days: int = DEFAULT_TARGET_DAYS):
        self.tables = tables
        self.target_days = target_days

    @classmethod
    def from_dir(
        cls, spark: SparkSession, data_dir: str, target_days: int = DEFAULT_TARGET_DAYS
    ) -> "InventoryPlan":
        return cls(read_inventory_tables(spark, data_dir), target_days)

    @property
    def spark(self) -> SparkSession:
        return self.tables.workbooks.sparkSession

    # -- inputs ----------------------------------------------------------
    @cached_property
    def validation_report(self) -> DataFrame:
        return WB.validation_report(self.tables.workbooks)

    @cached_property
    def readings_with_position(self) -> DataFrame:
        return R.stock_readings_with_position(self.tables.workbooks, self.tables.stock_rows)

    @cached_property
    def readings(self) -> DataFrame:
        return self.readings_with_position.select(*R.READING_COLUMNS)

    @cached_property
    def daily_supply(self) -> DataFrame:
        return R.daily_supply(self.tables.workbooks, self.tables.supply_rows)

    @cached_property
    def snapshot(self) -> DataFrame:
        return L.daily_snapshot(R.readings_by_day(R.stock_lines(self.tables.workbooks, self.tables.stock_rows)))

    @cached_property
    def ledger_plan(self) -> DataFrame:
        """The ledger as a lazy plan over the input tables."""
        return L.sales_ledger(self.snapshot, self.daily_supply)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger for several readers: stored once as Parquet, so that each reads only its columns."""
        return stored(self.ledger_plan, "ledger")

    @cached_property
    def features(self) -> DataFrame:
        return L.lag_features(self.ledger)

    @cached_property
    def stored_features(self) -> DataFrame:
        """The feature rows for many readers."""
        return stored(L.lag_features(self.ledger_plan), "features")

    # -- the ledger without reading errors ---------------------------------
    @cached_property
    def counted_readings_plan(self) -> DataFrame:
        """Readings for both ledgers and the SKUs' sections as a lazy plan, for a single reader."""
        return REP.counted_readings(self.tables.workbooks, self.tables.stock_rows)

    @cached_property
    def counted_readings(self) -> DataFrame:
        """The same for several readers; stored, so that lines are decoded once."""
        return stored(self.counted_readings_plan, "readings")

    @cached_property
    def counted_supply(self) -> DataFrame:
        return REP.counted_supply(self.tables.workbooks, self.tables.supply_rows)

    def counts_with_deliveries(self, readings: DataFrame) -> DataFrame:
        """Daily counts among ``readings``, each with the deliveries it takes in."""
        return REP.meet_next_count(REP.counted_snapshot(readings), self.counted_supply, "supply")

    @cached_property
    def repaired_plan(self) -> DataFrame:
        """The repaired ledger as a lazy plan, for a single reader."""
        return REP.repaired_ledger(self.counts_with_deliveries(self.counted_readings_plan))

    # -- advice ----------------------------------------------------------
    @cached_property
    def baseline(self) -> DataFrame:
        return REC.baseline_recommendations(self.ledger, self.target_days)

    @cached_property
    def baseline_by_sku(self) -> DataFrame:
        return REC.baseline_recommendations(self.ledger, self.target_days, rate_by="sku")

    @cached_property
    def velocity(self) -> DataFrame:
        return REC.velocity_classes(self.ledger_plan)

    @cached_property
    def latest_date_recommendations(self) -> DataFrame:
        return REC.latest_date_recommendations(self.ledger, self.target_days)

    @cached_property
    def overstock_risk(self) -> DataFrame:
        return REC.overstock_risk(self.ledger)

    @cached_property
    def overstock_recommendations(self) -> DataFrame:
        return REC.overstock_recommendations(self.ledger, self.target_days)

    @cached_property
    def stand_in_forecast(self) -> DataFrame:
        return REC.mean_forecast(REC.stand_in_predictions(self.features))
