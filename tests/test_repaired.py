"""The repaired ledger and the sections' shrinkage on hand-computed rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import ledger as L
from shelfwise.operators import readings as R
from shelfwise.operators import repaired as FIX
from tests.builders import day, sheet_rows, workbooks

FILES = [
    (1, "raw/stocks/остатки_вечер_02.01.2024_с000017.xlsx", ["sku_id", "product", "qty"]),
    (2, "raw/stocks/остатки_вечер_03.01.2024_с000017.xlsx", ["sku_id", "product", "qty"]),
    (3, "raw/stocks/остатки_вечер_05.01.2024_с000018.xlsx", ["sku_id", "product", "qty"]),
    (4, "raw/supplies/поставки_02.01.2024_с000017.xlsx", ["sku_id", "count"]),
    (5, "raw/supplies/поставки_04.01.2024_с000017.xlsx", ["sku_id", "count"]),
    (6, "raw/supplies/поставки_06.01.2024_с000017.xlsx", ["sku_id", "count"]),
]
STOCK = [
    (1, 1, ["a", "A", "10"]), (2, 1, ["a", "A", "n/a"]), (3, 1, ["a", "A", "7,5"]),
    (1, 2, ["b", "B", "4"]), (2, 2, ["b", "B", "3"]), (2, 3, ["b", "B", "-9"]),
]
SUPPLY = [(4, 1, ["a", "100"]), (5, 1, ["a", "2"]), (5, 2, ["a", "1,5"]), (5, 3, ["a", "б/н"]), (6, 1, ["a", "9"]), (6, 2, ["c", "1"])]


def chain(spark, stock=STOCK, supply=SUPPLY):
    files = workbooks(spark, FILES)
    stock_rows, supply_rows = sheet_rows(spark, stock), sheet_rows(spark, supply)
    readings = FIX.counted_readings(files, stock_rows)
    matched = FIX.meet_next_count(FIX.counted_snapshot(readings), FIX.counted_supply(files, supply_rows), "supply")
    plain = L.sales_ledger(L.daily_snapshot(R.readings_from_lines(readings)), R.daily_supply(files, supply_rows))
    return readings, matched, FIX.with_ledger_sales(FIX.repaired_ledger(matched), plain)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_hand_computed_ledger(spark):
    _, matched, ledger = chain(spark)
    # The unreadable counts of day 3 are skipped, where the plain ledger takes -9 for 'b' and 0 for 'a';
    # the deliveries of day 4 wait for the count of day 5.
    assert rows(ledger, "sku_id", "date", "stock", "supply", "prev_stock", "sales", "ledger_sales") == sorted(
        [
            ("a", day(2), 10.0, 100.0, None, 0.0, 0.0),
            ("a", day(5), 7.5, 3.5, 10.0, 6.0, 0.0),
            ("b", day(2), 4.0, 0.0, None, 0.0, 0.0),
            ("b", day(3), 3.0, 0.0, 4.0, 1.0, 13.0),
        ],
        key=repr,
    )
    assert rows(FIX.left_out_deliveries(matched), "date", "sku_id", "supply") == [(day(6), "a", 9.0), (day(6), "c", 1.0)]


def test_unreadable_lines_change_only_the_plain_sales(spark):
    columns = ["date", "sku_id", "time_of_day", "product", "stock", "supply", "prev_stock", "sales"]
    before = rows(chain(spark)[2], *columns)
    more = [(2, 9, ["a", "A", "1e3"]), (3, 9, ["b", "B", ""]), (1, 9, ["d", "D", None]), (2, 8, ["b", "Z", "1.5.1"])]
    assert rows(chain(spark, STOCK + more, SUPPLY + [(6, 9, ["b", "-2"]), (4, 9, ["b", "."])])[2], *columns) == before


def test_shrinkage_covers_the_days_between_counts(spark):
    readings, _, ledger = chain(spark)
    units = [(day(2), "a", 50.0), (day(3), "a", 1.0), (day(5), "a", 2.0), (day(6), "a", 70.0), (day(3), "b", 5.0), (day(3), "x", 1.0)]
    recorded = spark.createDataFrame(units, "date DATE, sku_id STRING, units DOUBLE")
    found = FIX.section_shrinkage(ledger, recorded, FIX.sku_sections(readings))
    # 'a' was counted in two sections and so has none; units up to its first count and after its last are not compared.
    assert rows(found, *found.columns) == [("000017", day(3), 1, 1.0, 5.0, -4.0), (None, day(5), 1, 6.0, 3.0, 3.0)]
    assert found.agg(F.sum("skus")).first()[0] == ledger.where("prev_stock IS NOT NULL").count()


def test_empty_tables(spark):
    readings, matched, ledger = chain(spark, [], [])
    recorded = spark.createDataFrame([(day(2), "a", 5.0)], "date DATE, sku_id STRING, units DOUBLE")
    assert ledger.count() == FIX.left_out_deliveries(matched).count() == 0
    assert FIX.section_shrinkage(ledger, recorded, FIX.sku_sections(readings)).count() == 0
