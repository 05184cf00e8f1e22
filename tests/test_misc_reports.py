"""Approximate reports, CSV round trips and SKU groups."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import approx as APPROX
from shelfwise.operators import readings, reports
from shelfwise.operators.identity import product_identity_groups
from tests.builders import day, sheet_rows, workbooks


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = rng.integers(0, 1000, 5000).astype(float)
    df = spark.createDataFrame([(float(v), float(v) * 2, 0.0) for v in vals], "stock DOUBLE, supply DOUBLE, sales DOUBLE")
    got = {r["measure"]: r for r in APPROX.approx_ledger_quantiles(df).collect()}
    s = np.sort(vals)
    n = len(s)
    for name, q in APPROX.LEDGER_QUANTILES.items():
        v = got["stock"][name]
        ranks = np.nonzero(s == v)[0] + 1
        assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark):
    rows = [(day(1 + i % 3), f"sku{i % 700}") for i in range(6000)]
    df = spark.createDataFrame(rows, "date DATE, sku_id STRING")
    for r in APPROX.approx_distinct_skus_per_day(df).collect():
        exact = len({sku for d, sku in rows if d == r["date"]})
        assert abs(r["skus"] - exact) <= 0.05 * exact


def test_identity_groups_match_brute_force(spark):
    edges = [("1", "A"), ("2", "A"), ("2", "B"), ("3", "B"), ("4", "C"), ("5", None), ("6", "D"), ("7", "D"), ("3", "E")]
    readings = spark.createDataFrame(
        [(day(1), "evening", s, p, 1.0) for s, p in edges],
        "date DATE, time_of_day STRING, sku_id STRING, product STRING, stock DOUBLE",
    )
    got = {r["sku_id"]: (r["group_id"], r["group_skus"], r["group_names"]) for r in product_identity_groups(readings).collect()}
    assert got == {
        "1": ("1", 3, 3), "2": ("1", 3, 3), "3": ("1", 3, 3),
        "4": ("4", 1, 1), "5": ("5", 1, 0), "6": ("6", 2, 1), "7": ("6", 2, 1),
    }


def test_duplicates_ignore_row_numbers_but_not_order(spark):
    from shelfwise.operators.reports import duplicate_workbooks
    from tests.builders import sheet_rows, workbooks

    hdr = ["sku_id", "count"]
    wb = workbooks(spark, [
        (1, "raw/supplies/a.xlsx", hdr), (2, "raw/supplies/a (2).xlsx", hdr),
        (3, "raw/supplies/b.xlsx", hdr), (4, "raw/supplies/c.xlsx", hdr),
        (5, "raw/supplies/d.xlsx", ["sku_id", "COUNT"]), (6, "raw/supplies/e.xlsx", hdr),
    ])
    lines = [(1, 1, ["x", "1"]), (1, 2, ["y", None]),
             (2, 3, ["x", "1"]), (2, 7, ["y", None]),   # same lines, other numbers
             (3, 1, ["y", None]), (3, 2, ["x", "1"]),   # same lines, other order
             (4, 1, ["x", "1"]), (4, 2, ["y"]),         # missing cell instead of NULL
             (5, 1, ["x", "1"]), (5, 2, ["y", None]),   # other header
             (6, 1, ["x", "1"]), (6, 2, ["y", None]), (6, 2, ["y", None])]  # a copied line
    got = [(r["first_path"], r["paths"], r["files"], r["rows"]) for r in duplicate_workbooks(wb, sheet_rows(spark, lines), sheet_rows(spark, [])).collect()]
    assert got == [("raw/supplies/a (2).xlsx", ["raw/supplies/a (2).xlsx", "raw/supplies/a.xlsx", "raw/supplies/e.xlsx"], 3, 2)]


def test_a_long_chain_of_linked_products_is_one_group(spark):
    from shelfwise.operators.identity import product_identity_groups

    # Made-up SKUs: the smallest at one end, the rest descending, one shared name each.
    order = [0, *range(299, 0, -1)]
    links = [(f"{order[i + d]:04d}", f"name {i}") for i in range(299) for d in (0, 1)]
    readings = spark.createDataFrame([*links, ("9999", None)], "sku_id string, product string")
    groups = {(r.group_id, r.group_skus, r.group_names) for r in product_identity_groups(readings).collect()}
    assert groups == {("0000", 300, 299), ("9999", 1, 0)}


def test_planning_does_not_grow_with_the_rounds_of_a_graph(spark):
    from shelfwise.operators.components import connected_components

    chain = spark.range(400).select(F.col("id").cast("string").alias("a"), (F.col("id") + 1).cast("string").alias("b"))
    roots = connected_components(chain)
    # The estimated size in bytes; its digits double if each round hands its estimate on.
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 63
    assert (roots.count(), roots.select("root").distinct().count()) == (401, 1)


def test_approximate_quantiles_report_every_measure(spark):
    ledger = spark.createDataFrame([(i, 2 * i, None) for i in range(1, 102)], "stock int, supply int, sales int")
    got = {r.measure: (r.p05, r.p50, r.p95) for r in APPROX.approx_ledger_quantiles(ledger).collect()}
    assert got == {"stock": (6, 51, 96), "supply": (12, 102, 192), "sales": (None, None, None)}
    empty = APPROX.approx_ledger_quantiles(ledger.limit(0)).collect()
    assert sorted((r.measure, r.p50) for r in empty) == [("sales", None), ("stock", None), ("supply", None)]


def test_every_section_has_its_own_snapshot(spark):
    header = ["sku_id", "product", "qty"]
    names = ["остатки_утро_01.01.2024_с007", "остатки_вечер_01.01.2024_с007 (2)", "остатки_вечер_01.01.2024_с08", "остатки_вечер_01.01.2024"]
    files = workbooks(spark, [(n, f"raw/stocks/{name}.xlsx", header) for n, name in enumerate(names)])
    lines = sheet_rows(spark, [(0, 1, ["a", "A", "9"]), (0, 2, ["b", "B", "1"]), (1, 1, ["a", "A", "5"]), (2, 1, ["a", "A", "5"]), (3, 1, ["a", "A", "2"])])
    got = {tuple(r) for r in reports.section_stock(readings.stock_lines(files, lines)).drop("date").collect()}
    assert got == {("007", 2, 6.0), ("08", 1, 5.0), (None, 1, 2.0)}
