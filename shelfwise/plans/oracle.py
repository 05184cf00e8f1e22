"""Independent SQL statements of what the jobs compute, for cross-checking.

Each constant is a complete DuckDB query over the tables ``workbooks``,
``stock_rows``, ``supply_rows`` and ``sales_feed`` (registered as views
under those names).  They restate the job semantics in plain SQL, with
windows where the Spark jobs use aggregates, so that a test can compare
the two engines row for row.  They are test aids, not part of the jobs.
"""

from __future__ import annotations

# Unicode White_Space characters, as in shelfwise.functions.text.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"^[+-]?([0-9]+|[0-9]*\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _qty(expr: str) -> str:
    t = _trim(expr)
    return f"(CASE WHEN regexp_matches({t}, '{_NUM}') THEN CAST({t} AS DOUBLE) ELSE 0.0 END)"


INVENTORY_CTES = f"""
WITH cand AS (
  SELECT file_id, path, header,
         CASE WHEN starts_with(path, 'raw/stocks/') THEN 'stock'
              WHEN starts_with(path, 'raw/supplies/') THEN 'supply' END AS kind
  FROM workbooks
),
named AS (
  SELECT *, CASE kind WHEN 'stock' THEN substr(path, 12) ELSE substr(path, 14) END AS name
  FROM cand WHERE kind IS NOT NULL
),
files0 AS (
  SELECT file_id, path, kind, name, header,
         CAST(try_strptime(regexp_extract(name, '([0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}})', 1), '%d.%m.%Y') AS DATE) AS file_date,
         CASE WHEN kind = 'stock' THEN
           CASE WHEN strpos(lower(name), 'утро') > 0 THEN 'morning'
                WHEN strpos(lower(name), 'вечер') > 0 THEN 'evening'
                ELSE 'unknown' END END AS time_of_day,
         list_transform(header, lambda h: lower({_trim('h')})) AS hn
  FROM named
  WHERE strpos(name, '/') = 0 AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
    AND ends_with(name, '.xlsx')
),
files1 AS (
  SELECT *,
         CASE WHEN header IS NULL THEN NULL
              ELSE list_sort(list_filter(
                     CASE kind WHEN 'stock' THEN ['sku_id', 'product', 'qty'] ELSE ['sku_id', 'count'] END,
                     lambda x: NOT list_contains(hn, x))) END AS missing
  FROM files0
),
files AS (
  SELECT *, CASE WHEN header IS NULL THEN 'unreadable'
                 WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'used' END AS status
  FROM files1
),
stock_lines AS (
  SELECT r.file_id, r.row_no, f.path, f.file_date, f.time_of_day,
         r.cells[list_position(f.hn, 'sku_id')] AS raw_sku_id,
         r.cells[list_position(f.hn, 'product')] AS raw_product,
         r.cells[list_position(f.hn, 'qty')] AS raw_qty
  FROM stock_rows r JOIN files f ON r.file_id = f.file_id
  WHERE f.kind = 'stock' AND f.status = 'used'
),
stock_clean AS (
  SELECT file_date AS date, time_of_day, nullif({_trim('raw_sku_id')}, '') AS sku_id,
         {_trim('raw_product')} AS product, {_qty('raw_qty')} AS stock, path, row_no, file_id
  FROM stock_lines
),
readings_pos AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, time_of_day, sku_id, product, stock
                                 ORDER BY path, row_no, file_id) AS rn
    FROM stock_clean WHERE date IS NOT NULL AND sku_id IS NOT NULL) WHERE rn = 1
),
readings AS (SELECT date, time_of_day, sku_id, product, stock FROM readings_pos),
supply_lines AS (
  SELECT r.file_id, r.row_no, f.file_date AS date,
         nullif({_trim("r.cells[list_position(f.hn, 'sku_id')]")}, '') AS sku_id,
         {_qty("r.cells[list_position(f.hn, 'count')]")} AS supply
  FROM supply_rows r JOIN files f ON r.file_id = f.file_id
  WHERE f.kind = 'supply' AND f.status = 'used'
),
supply_once AS (
  SELECT date, sku_id, file_id, row_no, max(supply) AS supply FROM supply_lines
  WHERE date IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL
),
daily_supply AS (SELECT date, sku_id, sum(supply) AS supply FROM supply_once GROUP BY date, sku_id),
snapshot AS (
  SELECT date, sku_id, time_of_day, product, stock FROM (
    SELECT *, row_number() OVER (
             PARTITION BY date, sku_id
             ORDER BY CASE time_of_day WHEN 'evening' THEN 2 WHEN 'morning' THEN 1 ELSE 0 END DESC,
                      path DESC, row_no DESC, file_id DESC) AS pick
    FROM readings_pos) WHERE pick = 1
),
ledger0 AS (
  SELECT s.date, s.sku_id, s.time_of_day, s.product, s.stock, coalesce(d.supply, 0.0) AS supply,
         lag(s.stock) OVER (PARTITION BY s.sku_id ORDER BY s.date) AS prev_stock
  FROM snapshot s LEFT JOIN daily_supply d ON s.date = d.date AND s.sku_id = d.sku_id
),
ledger AS (
  SELECT date, sku_id, time_of_day, product, stock, supply, prev_stock,
         CASE WHEN prev_stock IS NULL THEN 0.0 ELSE greatest(0.0, prev_stock - stock + supply) END AS sales
  FROM ledger0
),
features AS (
  SELECT * FROM (
    SELECT *, lag(sales, 1) OVER (PARTITION BY sku_id ORDER BY date) AS lag_1,
              lag(sales, 2) OVER (PARTITION BY sku_id ORDER BY date) AS lag_2
    FROM ledger) WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL
),
ndays AS (SELECT count(DISTINCT date) AS d, max(date) AS last_date FROM ledger),
product_sales AS (SELECT sku_id, product, sum(sales) AS sales FROM ledger GROUP BY sku_id, product),
velocity AS (
  SELECT sku_id, product, sales,
         CASE WHEN sales = 0 THEN 'no_sales' WHEN sales < 5 THEN 'slow'
              WHEN sales < 20 THEN 'medium' ELSE 'fast' END AS category
  FROM product_sales
),
latest AS (
  SELECT sku_id, date, product, stock FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) AS rn FROM ledger) WHERE rn = 1
),
latest_date_rows AS (SELECT * FROM ledger WHERE date = (SELECT last_date FROM ndays)),
latest_recs0 AS (
  SELECT l.sku_id, l.product, l.stock, p.sales, p.sales / (SELECT d FROM ndays) AS sales_per_day
  FROM latest_date_rows l JOIN product_sales p ON l.sku_id = p.sku_id
),
latest_recs1 AS (SELECT *, stock / (sales_per_day + 0.0001) AS days_of_stock FROM latest_recs0),
latest_recs AS (
  SELECT sku_id, product, stock, sales, sales_per_day, days_of_stock,
         CASE WHEN days_of_stock > 30 THEN 'no_order' WHEN days_of_stock > 10 THEN 'reduce_order'
              WHEN days_of_stock > 5 THEN 'normal_order' ELSE 'increase_order' END AS decision,
         greatest(0.0, sales_per_day * 7 - stock) AS recommended_order
  FROM latest_recs1
),
risk AS (
  SELECT l.sku_id, l.product, l.stock, v.sales, v.category
  FROM latest_date_rows l LEFT JOIN velocity v
    ON l.sku_id = v.sku_id AND l.product IS NOT DISTINCT FROM v.product
  WHERE v.category IN ('no_sales', 'slow') AND l.stock >= 10
),
stand_in AS (
  SELECT sku_id, avg((lag_1 + lag_2) / 2) AS predicted_sales FROM features GROUP BY sku_id
)
"""


def _baseline(rate_keys: str) -> str:
    return f"""
, rates AS (
  SELECT sku_id, sum(sales) / (SELECT d FROM ndays) AS sales_per_day FROM ledger GROUP BY {rate_keys}
),
base0 AS (
  SELECT l.sku_id, l.product, l.stock, coalesce(r.sales_per_day, 0.0) AS sales_per_day
  FROM latest l LEFT JOIN rates r ON l.sku_id = r.sku_id
),
base1 AS (
  SELECT *, CASE WHEN sales_per_day > 0 THEN stock / sales_per_day
                 ELSE CAST('Infinity' AS DOUBLE) END AS days_of_stock FROM base0
),
baseline AS (
  SELECT sku_id, product, stock, sales_per_day, days_of_stock,
         CASE WHEN days_of_stock > 30 THEN 'no_order' WHEN days_of_stock > 10 THEN 'reduce_order'
              WHEN days_of_stock > 5 THEN 'normal_order' ELSE 'increase_order' END AS decision,
         greatest(0.0, sales_per_day * 7 - stock) AS recommended_order
  FROM base1
)
"""


_BASELINE_BY_PRODUCT = _baseline("sku_id, product")
_BASELINE_BY_SKU = _baseline("sku_id")

_OVERSTOCK_RECS = """
, over0 AS (
  SELECT r.sku_id, r.product, r.stock, r.sales, r.category, p.sales / (SELECT d FROM ndays) AS sales_per_day
  FROM risk r LEFT JOIN product_sales p ON r.sku_id = p.sku_id
),
over1 AS (SELECT *, stock / (sales_per_day + 0.0001) AS days_of_stock FROM over0),
overstock_recs AS (
  SELECT sku_id, product, stock, sales, category, sales_per_day, days_of_stock,
         CASE WHEN days_of_stock > 30 THEN 'no_order' WHEN days_of_stock > 10 THEN 'reduce_order'
              WHEN days_of_stock > 5 THEN 'normal_order' ELSE 'increase_order' END AS decision,
         greatest(0.0, sales_per_day * 7 - stock) AS recommended_order
  FROM over1
)
"""

_COMPARISON = """
, comparison0 AS (
  SELECT l.*, s.predicted_sales,
         CASE WHEN s.predicted_sales IS NULL THEN 0.0
              ELSE greatest(0.0, s.predicted_sales * 7 - l.stock) END AS ml_recommended_order
  FROM latest_recs l LEFT JOIN stand_in s ON l.sku_id = s.sku_id
),
comparison AS (
  SELECT sku_id, product, stock, sales_per_day, predicted_sales, recommended_order,
         ml_recommended_order, recommended_order - ml_recommended_order AS difference
  FROM comparison0
)
"""


def _describe(source: str, group_expr: str, value: str) -> str:
    return f"""
SELECT {group_expr} AS g, count({value}) AS count, avg({value}) AS mean,
       CASE WHEN count({value}) >= 2 THEN stddev_samp({value}) END AS std,
       min({value}) AS min, quantile_cont({value}, 0.25) AS p25,
       quantile_cont({value}, 0.5) AS p50, quantile_cont({value}, 0.75) AS p75,
       max({value}) AS max
FROM {source} GROUP BY ALL
"""


CLEAN_STOCK_READINGS_SQL = INVENTORY_CTES + "SELECT date, time_of_day, sku_id, product, stock FROM readings"
DAILY_SUPPLY_SQL = INVENTORY_CTES + "SELECT date, sku_id, supply FROM daily_supply"
DAILY_SNAPSHOT_SQL = INVENTORY_CTES + "SELECT date, sku_id, time_of_day, product, stock FROM snapshot"
SALES_LEDGER_SQL = INVENTORY_CTES + "SELECT * FROM ledger"
WORKBOOK_VALIDATION_REPORT_SQL = (
    INVENTORY_CTES + "SELECT file_id, path, kind, file_date, time_of_day, status, missing FROM files"
)
STOCK_ROW_QUARANTINE_SQL = INVENTORY_CTES + f"""
SELECT DISTINCT file_id, row_no, reason, raw_sku, raw_qty FROM (
  SELECT file_id, row_no, 'no_date' AS reason, raw_sku_id AS raw_sku, raw_qty FROM stock_lines WHERE file_date IS NULL
  UNION ALL
  SELECT file_id, row_no, 'no_sku', raw_sku_id, raw_qty FROM stock_lines
   WHERE raw_sku_id IS NULL OR {_trim('raw_sku_id')} = ''
  UNION ALL
  SELECT file_id, row_no, 'bad_qty', raw_sku_id, raw_qty FROM stock_lines
   WHERE raw_qty IS NULL OR NOT regexp_matches({_trim('raw_qty')}, '{_NUM}'))
"""
LAG_FEATURES_SQL = INVENTORY_CTES + "SELECT * FROM features"
BASELINE_RECOMMENDATIONS_SQL = INVENTORY_CTES + _BASELINE_BY_PRODUCT + "SELECT * FROM baseline"
BASELINE_RECOMMENDATIONS_BY_SKU_SQL = INVENTORY_CTES + _BASELINE_BY_SKU + "SELECT * FROM baseline"
LATEST_STOCK_SQL = INVENTORY_CTES + "SELECT sku_id, date, product, stock FROM latest"
VELOCITY_CLASSES_SQL = INVENTORY_CTES + "SELECT * FROM velocity"
VELOCITY_COUNTS_SQL = INVENTORY_CTES + "SELECT category, count(*) AS products FROM velocity GROUP BY category"
TOP_SELLERS_SQL = INVENTORY_CTES + """
SELECT sku_id, product, sales FROM velocity
ORDER BY sales DESC, sku_id ASC NULLS FIRST, product ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 20
"""
ZERO_SALES_PRODUCTS_SQL = INVENTORY_CTES + "SELECT sku_id, product, sales FROM velocity WHERE sales = 0"
LATEST_DATE_RECOMMENDATIONS_SQL = INVENTORY_CTES + "SELECT * FROM latest_recs"
TOP_DEMAND_SQL = INVENTORY_CTES + """
SELECT * FROM latest_recs
ORDER BY sales_per_day DESC, sku_id ASC NULLS FIRST, product ASC NULLS FIRST, stock ASC NULLS FIRST,
         sales ASC NULLS FIRST, days_of_stock ASC NULLS FIRST, decision ASC NULLS FIRST,
         recommended_order ASC NULLS FIRST
LIMIT 30
"""
DECISION_COUNTS_SQL = INVENTORY_CTES + "SELECT decision, count(*) AS rows FROM latest_recs GROUP BY decision"
ORDER_STATS_BY_DECISION_SQL = (
    INVENTORY_CTES
    + "SELECT g AS decision, count, mean, std, min, p25, p50, p75, max FROM ("
    + _describe("latest_recs", "decision", "recommended_order")
    + ")"
)
OVERSTOCK_RISK_SQL = INVENTORY_CTES + "SELECT * FROM risk"
TOP_OVERSTOCK_BY_STOCK_SQL = INVENTORY_CTES + """
SELECT * FROM risk
ORDER BY stock DESC, sku_id ASC NULLS FIRST, product ASC NULLS FIRST, sales ASC NULLS FIRST,
         category ASC NULLS FIRST
LIMIT 30
"""
OVERSTOCK_RECOMMENDATIONS_SQL = INVENTORY_CTES + _OVERSTOCK_RECS + "SELECT * FROM overstock_recs"
TOP_OVERSTOCK_BY_COVER_SQL = INVENTORY_CTES + _OVERSTOCK_RECS + """
SELECT * FROM overstock_recs
ORDER BY days_of_stock DESC, sku_id ASC NULLS FIRST, product ASC NULLS FIRST, stock ASC NULLS FIRST,
         sales ASC NULLS FIRST, category ASC NULLS FIRST, sales_per_day ASC NULLS FIRST,
         decision ASC NULLS FIRST, recommended_order ASC NULLS FIRST
LIMIT 30
"""
MEAN_FORECAST_SQL = INVENTORY_CTES + "SELECT sku_id, predicted_sales FROM stand_in"
ML_RECOMMENDATIONS_SQL = INVENTORY_CTES + _BASELINE_BY_PRODUCT + """
SELECT b.*, s.predicted_sales,
       CASE WHEN s.predicted_sales IS NULL THEN 0.0
            ELSE greatest(0.0, s.predicted_sales * 7 - b.stock) END AS ml_recommended_order,
       b.recommended_order - (CASE WHEN s.predicted_sales IS NULL THEN 0.0
            ELSE greatest(0.0, s.predicted_sales * 7 - b.stock) END) AS difference
FROM baseline b LEFT JOIN stand_in s ON b.sku_id = s.sku_id
"""
ORDER_COMPARISON_SQL = INVENTORY_CTES + _COMPARISON + "SELECT * FROM comparison"
TOP_ORDER_DIFFERENCE_SQL = INVENTORY_CTES + _COMPARISON + """
SELECT * FROM comparison
ORDER BY difference DESC, sku_id ASC NULLS FIRST, product ASC NULLS FIRST, stock ASC NULLS FIRST,
         sales_per_day ASC NULLS FIRST, predicted_sales ASC NULLS FIRST,
         recommended_order ASC NULLS FIRST, ml_recommended_order ASC NULLS FIRST
LIMIT 20
"""
NOTEBOOK_RECOMMENDATIONS_EXPORT_SQL = INVENTORY_CTES + """
SELECT l.*, s.predicted_sales,
       CASE WHEN s.predicted_sales IS NULL THEN 0.0
            ELSE greatest(0.0, s.predicted_sales * 7 - l.stock) END AS ml_recommended_order
FROM latest_recs l LEFT JOIN stand_in s ON l.sku_id = s.sku_id
"""
LEDGER_PROFILE_SQL = INVENTORY_CTES + """
SELECT count(*) AS rows, CAST(8 AS INTEGER) AS columns, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS dates, count(DISTINCT sku_id) AS skus, count(DISTINCT product) AS products,
       count(*) FILTER (WHERE sales = 0) AS zero_sales_rows
FROM ledger
"""
LEDGER_DESCRIBE_SQL = INVENTORY_CTES + """
, long AS (
  SELECT 'stock' AS measure, stock AS value FROM ledger
  UNION ALL SELECT 'supply', supply FROM ledger
  UNION ALL SELECT 'prev_stock', prev_stock FROM ledger
  UNION ALL SELECT 'sales', sales FROM ledger
)
SELECT g AS measure, count, mean, std, min, p25, p50, p75, max FROM (
""" + _describe("long", "measure", "value") + ")"
LOST_SUPPLY_SQL = INVENTORY_CTES + """
SELECT d.date, d.sku_id, d.supply FROM daily_supply d
WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.date = d.date AND s.sku_id = d.sku_id)
"""
CLIPPED_SALES_SQL = INVENTORY_CTES + """
SELECT date, sku_id, prev_stock, stock, supply, prev_stock - stock + supply AS change FROM ledger
WHERE prev_stock IS NOT NULL AND prev_stock - stock + supply < 0
"""
SKU_RENAMES_SQL = INVENTORY_CTES + """
SELECT n.sku_id, n.names, l.product AS latest_name FROM (
  SELECT sku_id, list_sort(list(DISTINCT product)) AS names FROM ledger
  WHERE product IS NOT NULL GROUP BY sku_id HAVING count(DISTINCT product) >= 2) n
JOIN latest l ON n.sku_id = l.sku_id
"""
CONFLICTING_READINGS_SQL = INVENTORY_CTES + """
SELECT date, time_of_day, sku_id, count(DISTINCT stock) AS readings, min(stock) AS min_stock,
       max(stock) AS max_stock
FROM readings GROUP BY date, time_of_day, sku_id HAVING count(DISTINCT stock) >= 2
"""
DUPLICATE_WORKBOOKS_SQL = """
WITH lines AS (
  SELECT DISTINCT file_id, row_no, cells FROM (
    SELECT file_id, row_no, cells FROM stock_rows UNION ALL SELECT file_id, row_no, cells FROM supply_rows)
),
content AS (
  SELECT w.path, w.header, list(l.cells ORDER BY l.row_no) AS body, count(*) AS rows
  FROM workbooks w JOIN lines l ON w.file_id = l.file_id
  WHERE w.header IS NOT NULL GROUP BY w.file_id, w.path, w.header
)
SELECT list_sort(list(path))[1] AS first_path, list_sort(list(path)) AS paths, count(*) AS files,
       any_value(rows) AS rows
FROM content GROUP BY header, body HAVING count(*) >= 2
"""
LATE_WORKBOOKS_SQL = INVENTORY_CTES + """
SELECT f.file_id, f.path, f.kind, f.file_date, w.modified_at,
       CAST(date_diff('day', f.file_date, CAST(w.modified_at AS DATE)) AS INTEGER) AS days_late
FROM files f JOIN workbooks w ON f.file_id = w.file_id
WHERE f.status = 'used' AND f.file_date IS NOT NULL
  AND date_diff('day', f.file_date, CAST(w.modified_at AS DATE)) >= 1
"""
SNAPSHOT_GAPS_SQL = INVENTORY_CTES + """
SELECT date, sku_id, prev_date, CAST(date - prev_date AS INTEGER) AS gap_days, sales FROM (
  SELECT *, lag(date) OVER (PARTITION BY sku_id ORDER BY date) AS prev_date FROM ledger)
WHERE prev_date IS NOT NULL AND date - prev_date >= 2
"""
STOCKOUT_DAYS_SQL = INVENTORY_CTES + """
SELECT sku_id, count(*) AS days, count(*) FILTER (WHERE stock <= 0) AS stockout_days,
       (count(*) FILTER (WHERE stock <= 0)) / count(*) AS stockout_share
FROM ledger GROUP BY sku_id
"""
LEDGER_RECONCILIATION_SQL = INVENTORY_CTES + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date) AS rn,
            row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) AS rn_desc
  FROM ledger
),
per_sku AS (
  SELECT sku_id, count(*) AS rows,
         max(CASE WHEN rn = 1 THEN stock END) AS first_stock,
         max(CASE WHEN rn_desc = 1 THEN stock END) AS last_stock,
         coalesce(sum(CASE WHEN rn > 1 THEN supply END), 0.0) AS later_supply,
         sum(sales) AS total_sales
  FROM ordered GROUP BY sku_id
)
SELECT *, first_stock + later_supply - total_sales - last_stock AS unexplained FROM per_sku
"""
DAILY_TOTALS_SQL = INVENTORY_CTES + """
SELECT date, count(*) AS skus, sum(stock) AS total_stock, sum(supply) AS total_supply,
       sum(sales) AS total_sales,
       count(*) FILTER (WHERE time_of_day = 'evening') AS evening,
       count(*) FILTER (WHERE time_of_day = 'morning') AS morning,
       count(*) FILTER (WHERE time_of_day = 'unknown') AS unknown
FROM ledger GROUP BY date
"""
_RECORDED = """
WITH entries AS (
  SELECT DISTINCT sku_id, sold_on, units, channel, recorded_at FROM sales_feed
),
cleaned AS (
  SELECT sold_on AS date, nullif(""" + _trim("sku_id") + """, '') AS sku_id,
         coalesce(units, 0.0) AS units, channel FROM entries
),
recorded AS (
  SELECT date, sku_id, sum(units) AS units,
         coalesce(sum(units) FILTER (WHERE channel = 'store'), 0.0) AS store_units,
         coalesce(sum(units) FILTER (WHERE channel = 'online'), 0.0) AS online_units,
         count(*) AS entries
  FROM cleaned WHERE sku_id IS NOT NULL GROUP BY date, sku_id
)
"""
_COUNTED = r"^([0-9]+[.,]?[0-9]*|[.,][0-9]+)$"


def _counted(expr: str) -> str:
    t = _trim(expr)
    return f"(CASE WHEN regexp_matches({t}, '{_COUNTED}') THEN CAST(replace({t}, ',', '.') AS DOUBLE) END)"


_REPAIRED = INVENTORY_CTES + f"""
, counted_lines AS (
  SELECT file_date AS date, time_of_day, nullif({_trim('raw_sku_id')}, '') AS sku_id, {_trim('raw_product')} AS product,
         {_counted('raw_qty')} AS stock, path, row_no, file_id
  FROM stock_lines
),
counted_readings AS (
  SELECT date, time_of_day, sku_id, product, stock, min((path, row_no, file_id)) AS pos FROM counted_lines
  WHERE date IS NOT NULL AND sku_id IS NOT NULL AND stock IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT date, sku_id, time_of_day, product, stock FROM counted_readings
  QUALIFY row_number() OVER (PARTITION BY date, sku_id ORDER BY
    CASE time_of_day WHEN 'evening' THEN 2 WHEN 'morning' THEN 1 ELSE 0 END DESC, pos DESC) = 1
),
counted_supply AS (
  SELECT date, sku_id, sum(supply) AS supply FROM (
    SELECT DISTINCT f.file_date AS date, nullif({_trim("r.cells[list_position(f.hn, 'sku_id')]")}, '') AS sku_id,
           r.file_id, r.row_no, {_counted("r.cells[list_position(f.hn, 'count')]")} AS supply
    FROM supply_rows r JOIN files f ON r.file_id = f.file_id WHERE f.kind = 'supply' AND f.status = 'used')
  WHERE date IS NOT NULL AND sku_id IS NOT NULL AND supply IS NOT NULL GROUP BY date, sku_id
),
arrived AS (
  SELECT c.date, c.sku_id, sum(s.supply) AS supply
  FROM counted_supply s ASOF JOIN counts c ON s.sku_id = c.sku_id AND s.date <= c.date GROUP BY ALL
),
repaired AS (
  SELECT c.*, coalesce(a.supply, 0.0) AS supply, lag(c.stock) OVER (PARTITION BY c.sku_id ORDER BY c.date) AS prev_stock,
         CASE WHEN prev_stock IS NULL THEN 0.0 ELSE greatest(0.0, prev_stock - stock + coalesce(a.supply, 0.0)) END AS sales
  FROM counts c LEFT JOIN arrived a ON c.date = a.date AND c.sku_id = a.sku_id
)
"""
REPAIRED_LEDGER_SQL = _REPAIRED + """
SELECT r.*, l.sales AS ledger_sales FROM repaired r LEFT JOIN ledger l ON r.date = l.date AND r.sku_id = l.sku_id
"""
LOST_DEMAND_SQL = _REPAIRED + """
, spans AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY sku_id ORDER BY date), 0) AS days,
         coalesce(prev_stock = 0 AND supply = 0, false) AS shut FROM repaired
),
per_sku AS (
  SELECT sku_id, arg_max(stock, date) AS stock, CAST(coalesce(sum(days) FILTER (WHERE NOT shut), 0) AS BIGINT) AS open_days,
         CAST(coalesce(sum(days) FILTER (WHERE shut), 0) AS BIGINT) AS empty_days, sum(sales) AS sold FROM spans GROUP BY sku_id
),
rates AS (SELECT *, CASE WHEN open_days > 0 THEN sold / open_days ELSE 0.0 END AS rate FROM per_sku)
SELECT sku_id, stock, open_days, empty_days, rate AS sales_per_open_day, rate * empty_days AS lost_units,
       CASE WHEN rate * 7 - stock < 0.000001 THEN 0.0 ELSE rate * 7 - stock END AS recommended_order FROM rates
"""
PERPETUAL_INVENTORY_SQL = _REPAIRED + _RECORDED.replace("WITH entries", ", entries", 1) + """
, days AS (
  SELECT date, sku_id FROM counts UNION SELECT date, sku_id FROM counted_supply UNION SELECT date, sku_id FROM recorded
),
booked AS (
  SELECT d.date, d.sku_id, c.stock AS counted_stock, coalesce(s.supply, 0.0) AS supply, coalesce(r.units, 0.0) AS units
  FROM days d LEFT JOIN counts c USING (date, sku_id) LEFT JOIN counted_supply s USING (date, sku_id) LEFT JOIN recorded r USING (date, sku_id)
),
since AS (
  SELECT b.date, b.sku_id, p.date AS from_date, p.stock AS from_stock FROM booked b ASOF JOIN counts p ON b.sku_id = p.sku_id AND b.date > p.date
),
moved AS (
  SELECT s.date, s.sku_id, any_value(s.from_stock) + sum(b.supply - b.units) AS expected
  FROM since s JOIN booked b ON b.sku_id = s.sku_id AND b.date > s.from_date AND b.date <= s.date GROUP BY s.date, s.sku_id
),
final AS (
  SELECT b.*, CASE WHEN abs(m.expected) < 0.000001 THEN 0.0 ELSE m.expected END AS expected_stock
  FROM booked b LEFT JOIN moved m USING (date, sku_id)
)
SELECT *, CASE WHEN abs(counted_stock - expected_stock) < 0.000001 THEN 0.0 ELSE counted_stock - expected_stock END AS deviation,
       coalesce(counted_stock, expected_stock) AS book_stock FROM final
"""
SKU_MASTER_SQL = INVENTORY_CTES + """
, sources AS (
  SELECT sku_id AS t, date, 1 AS c, 0 AS d, 0 AS s FROM readings
  UNION ALL SELECT sku_id, date, 0, 1, 0 FROM supply_once
  UNION ALL SELECT nullif(""" + _trim("sku_id") + """, ''), sold_on, 0, 0, 1 FROM sales_feed
),
names AS (
  SELECT regexp_replace(sku_id, '\\.0$', '') AS sku_id, product FROM readings_pos WHERE product IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(sku_id, '\\.0$', '') ORDER BY date DESC,
    CASE time_of_day WHEN 'evening' THEN 2 WHEN 'morning' THEN 1 ELSE 0 END DESC, path DESC, row_no DESC, file_id DESC) = 1
),
master AS (
  SELECT regexp_replace(t, '\\.0$', '') AS sku_id, count(DISTINCT t) AS spellings, min(date) AS first_date, max(date) AS last_date,
         max(c) = 1 AS counted, max(d) = 1 AS delivered, max(s) = 1 AS sold
  FROM sources WHERE t IS NOT NULL GROUP BY 1
)
SELECT m.sku_id, n.product, spellings, first_date, last_date, counted, delivered, sold
FROM master m LEFT JOIN names n ON m.sku_id = n.sku_id WHERE m.sku_id <> ''
"""
SECTION_SHRINKAGE_SQL = _REPAIRED + _RECORDED.replace("WITH entries", ", entries", 1) + """
, sections AS (
  SELECT nullif(""" + _trim("raw_sku_id") + """, '') AS sku_id, min(s) AS least, max(s) AS most
  FROM (SELECT raw_sku_id, nullif(regexp_extract(path, '_с([0-9]+)', 1), '') AS s FROM stock_lines WHERE file_date IS NOT NULL)
  GROUP BY 1
),
taken AS (
  SELECT c.sku_id, c.date, sum(r.units) AS units
  FROM recorded r ASOF JOIN counts c ON r.sku_id = c.sku_id AND r.date <= c.date GROUP BY ALL
)
SELECT CASE WHEN least = most THEN least END AS section, r.date, count(*) AS skus, sum(r.sales) AS inferred_sales,
       sum(coalesce(t.units, 0.0)) AS recorded_units, sum(r.sales) - sum(coalesce(t.units, 0.0)) AS difference
FROM repaired r JOIN sections s ON r.sku_id = s.sku_id LEFT JOIN taken t ON r.sku_id = t.sku_id AND r.date = t.date
WHERE r.prev_stock IS NOT NULL GROUP BY ALL
"""
RECORDED_SALES_DAILY_SQL = _RECORDED + "SELECT * FROM recorded"
SALES_RECONCILIATION_SQL = INVENTORY_CTES + """
, entries AS (SELECT DISTINCT sku_id, sold_on, units, channel, recorded_at FROM sales_feed),
cleaned AS (
  SELECT sold_on AS date, nullif(""" + _trim("sku_id") + """, '') AS sku_id, coalesce(units, 0.0) AS units
  FROM entries
),
recorded AS (SELECT date, sku_id, sum(units) AS units FROM cleaned WHERE sku_id IS NOT NULL GROUP BY date, sku_id)
SELECT coalesce(l.date, r.date) AS date, coalesce(l.sku_id, r.sku_id) AS sku_id,
       l.sales AS inferred_sales, r.units AS recorded_units, l.sales - r.units AS difference
FROM ledger l FULL OUTER JOIN recorded r ON l.date = r.date AND l.sku_id = r.sku_id
"""
PRODUCT_IDENTITY_GROUPS_SQL = INVENTORY_CTES.replace("WITH cand AS", "WITH RECURSIVE cand AS", 1) + """
, edges AS (SELECT DISTINCT sku_id, product FROM readings WHERE product IS NOT NULL),
skus AS (SELECT DISTINCT sku_id FROM readings),
reach(sku_id, label) AS (
  SELECT sku_id, sku_id FROM skus
  UNION
  SELECT e2.sku_id, r.label FROM reach r
  JOIN edges e1 ON e1.sku_id = r.sku_id JOIN edges e2 ON e2.product = e1.product
),
labels AS (SELECT sku_id, min(label) AS group_id FROM reach GROUP BY sku_id),
grp AS (
  SELECT group_id, count(*) AS group_skus FROM labels GROUP BY group_id
),
grp_names AS (
  SELECT l.group_id, count(DISTINCT e.product) AS group_names
  FROM labels l JOIN edges e ON e.sku_id = l.sku_id GROUP BY l.group_id
)
SELECT l.sku_id, l.group_id, g.group_skus, coalesce(n.group_names, 0) AS group_names
FROM labels l JOIN grp g USING (group_id) LEFT JOIN grp_names n USING (group_id)
"""
DISTINCT_SKUS_PER_DAY_SQL = INVENTORY_CTES + """
SELECT date, count(DISTINCT sku_id) AS skus FROM readings GROUP BY date
"""
HOLDOUT_SPLIT_SQL = INVENTORY_CTES + """
SELECT sku_id, date,
       row_number() OVER (ORDER BY sku_id, date) > count(*) OVER () - ceil(0.2 * count(*) OVER ())
         AS is_test
FROM features
"""
RAW_STOCK_LINES_SQL = INVENTORY_CTES + """
SELECT path, row_no, file_date AS date, time_of_day, raw_sku_id AS sku_id, raw_product AS product,
       raw_qty AS stock
FROM stock_lines
"""
RAW_SUPPLY_LINES_SQL = INVENTORY_CTES + """
SELECT f.path, r.row_no, f.file_date AS date,
       r.cells[list_position(f.hn, 'sku_id')] AS sku_id, r.cells[list_position(f.hn, 'count')] AS supply
FROM supply_rows r JOIN files f ON r.file_id = f.file_id
WHERE f.kind = 'supply' AND f.status = 'used'
"""
