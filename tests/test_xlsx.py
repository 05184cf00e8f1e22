"""Workbook files decoded on the executors: layout variants and the folder rules."""

from __future__ import annotations

import os

import pandas as pd

from shelfwise.plans import jobs
from tests.xlsx_writer import write_xlsx


def test_scanning_deliveries_leaves_stock_files_alone(spark, tmp_path):
    os.makedirs(tmp_path / "raw" / "supplies")
    write_xlsx(tmp_path / "raw" / "supplies" / "поставки_02.01.2024.xlsx", [["sku_id", "count"], ["1", "3"]])
    # There is no stock folder, so listing it would fail.
    lines = jobs.scan_supply_workbooks(spark, str(tmp_path)).collect()
    assert [(r.path, r.row_no, r.sku_id, r.supply) for r in lines] == [("raw/supplies/поставки_02.01.2024.xlsx", 1, "1", "3")]
