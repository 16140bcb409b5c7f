"""Reference SQL (DuckDB dialect) of the reports on orders, products and customers, used to test the Spark jobs."""

from __future__ import annotations

from .reference_sql import (_BASE, _INTERNATIONAL_REPAIR_INNER, _MARKETPLACE_REPAIR_SELECT, _TOKENS, _code, _number, _present, _strip,
                            _ym)

_KNOWN = f"CASE WHEN sku NOT IN ('', {_TOKENS}) THEN sku END"
_ORDER_LINES = f"""
WITH o AS (SELECT order_id, line_id, promotion_ids, status, sale_date, {_KNOWN} AS sku, quantity AS q, revenue_local AS r
           FROM ({_MARKETPLACE_REPAIR_SELECT}, order_id, line_id, promotion_ids FROM marketplace_orders))"""

ORDER_FACT_SQL = _ORDER_LINES + """,
d AS (SELECT DISTINCT order_id, line_id, status = 'CANCELLED' AS c, sale_date, sku, q, r FROM o),
t AS (SELECT order_id, MIN(sale_date) AS order_date, COUNT(*) AS lines, COUNT(DISTINCT sku) AS products,
             SUM(q) AS gq, COALESCE(SUM(q) FILTER (c), 0) AS cq, COALESCE(SUM(r), 0) AS gr, COALESCE(SUM(r) FILTER (c), 0) AS cr,
             BOOL_AND(c) AS is_cancelled
      FROM d GROUP BY order_id)
SELECT order_id, order_date, lines, products, CAST(gq AS BIGINT) AS gross_quantity, CAST(cq AS BIGINT) AS cancelled_quantity,
       CAST(gq - cq AS BIGINT) AS net_quantity, CAST(gr AS DOUBLE) AS gross_revenue, CAST(cr AS DOUBLE) AS cancelled_revenue,
       CAST(gr - cr AS DOUBLE) AS net_revenue, is_cancelled
FROM t"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _ORDER_LINES + """,
b AS (SELECT DISTINCT order_id, sku FROM o WHERE sku IS NOT NULL AND status <> 'CANCELLED'),
s AS (SELECT sku, COUNT(*) AS n FROM b GROUP BY sku),
p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, COUNT(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT sku_a, sku_b, p.n AS orders_together, a.n AS orders_a, c.n AS orders_b,
       p.n * (SELECT COUNT(DISTINCT order_id) FROM b) / (a.n * c.n)::DOUBLE AS lift
FROM p JOIN s a ON a.sku = sku_a JOIN s c ON c.sku = sku_b"""

PROMOTION_PERFORMANCE_SQL = _ORDER_LINES + f""",
f AS (SELECT *, row_number() OVER () AS id FROM o WHERE sale_date IS NOT NULL AND sku IS NOT NULL),
c AS (SELECT DISTINCT id, {_strip('code')} AS promotion FROM (SELECT id, unnest(string_split(promotion_ids, ',')) AS code FROM f)),
k AS (SELECT * FROM c WHERE promotion NOT IN ('', {_TOKENS}))
SELECT promotion, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, COUNT(*) FILTER (status = 'CANCELLED') AS cancelled_lines,
       CAST(COALESCE(SUM(q) FILTER (status <> 'CANCELLED'), 0) AS BIGINT) AS net_quantity,
       CAST(COALESCE(SUM(r) FILTER (status <> 'CANCELLED'), 0) AS DOUBLE) AS net_revenue
FROM f LEFT JOIN k USING (id) GROUP BY promotion"""


def _value(column: str) -> str:
    cell = _strip(column)
    return f"CASE WHEN {cell} NOT IN ('', {_TOKENS}) THEN {cell} END"


def _latest(source: str, sku: str, row: str, column: str) -> str:
    """Per SKU, the value of the last row that has one."""
    return f"""(SELECT sku, arg_max(v, n) AS v FROM (SELECT {_code(sku)} AS sku, {_value(column)} AS v, {row} AS n FROM {source})
                WHERE v IS NOT NULL GROUP BY sku)"""


_SOURCES = {"p": ("sku_prices", "sku", "price_row"), "s": ("stock_report", "sku_code", "row_no"), "m": ("marketplace_orders", "sku", "line_id")}
_CELLS = {"style": {"p": "style_id", "s": "design_no", "m": "style"}, "category": {"p": "category", "s": "category", "m": "category"},
          "size": {"s": "size", "m": "size"}}
_MASTER = f""",
known AS (SELECT sku, bool_or(w = 'f') AS sold, bool_or(w = 's') AS in_stock_report, bool_or(w = 'p') AS on_price_sheet
          FROM (SELECT sku, 'f' AS w FROM fact UNION ALL SELECT {_code('sku_code')}, 's' FROM stock_report
                UNION ALL SELECT {_code('sku')}, 'p' FROM sku_prices)
          WHERE sku NOT IN ('', {_TOKENS}) GROUP BY sku),
master AS (SELECT k.sku, """ + ", ".join(
    f"{'lower' if a == 'category' else 'upper'}(COALESCE({', '.join(f'{a}_{t}.v' for t in cells)})) AS {a}" for a, cells in _CELLS.items()) + """,
    sold, in_stock_report, on_price_sheet FROM known k """ + " ".join(
    f"LEFT JOIN {_latest(*_SOURCES[t], column)} {a}_{t} ON {a}_{t}.sku = k.sku" for a, cells in _CELLS.items() for t, column in cells.items()) + ")"

PRODUCT_MASTER_SQL = _BASE + _MASTER + "SELECT * FROM master"

CATEGORY_SALES_CUBE_SQL = _BASE + _MASTER + f"""
SELECT CASE grouping(year_month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'total' END AS level,
       year_month, category, CAST(SUM(nq) AS BIGINT) AS net_quantity, CAST(SUM(nr) AS DOUBLE) AS net_revenue, COUNT(DISTINCT sku) AS products
FROM (SELECT {_ym('sale_date')} AS year_month, COALESCE(category, 'UNKNOWN') AS category, f.sku, nq, nr FROM f LEFT JOIN master USING (sku))
GROUP BY GROUPING SETS ((year_month, category), (year_month), (category), ()) HAVING COUNT(*) > 0"""

STOCK_MOVEMENT_SQL = _BASE + f""",
r AS (SELECT sku_code, stock, report_date FROM stock_report UNION ALL SELECT sku_code, stock, report_date FROM stock_history),
b AS (SELECT {_code('sku_code')} AS sku, report_date AS d, SUM({_number('stock', False)}) AS stock FROM r GROUP BY ALL),
p AS (SELECT d AS from_date, lead(d) OVER (ORDER BY d) AS to_date FROM (SELECT DISTINCT report_date AS d FROM r))
SELECT x.sku, from_date, to_date, x.stock AS opening_stock, y.stock AS closing_stock, CAST(COALESCE(SUM(f.nq), 0) AS BIGINT) AS net_sold,
       MAX(y.stock - x.stock) + COALESCE(SUM(f.nq), 0) AS unexplained
FROM b x JOIN p ON x.d = from_date JOIN b y ON y.sku = x.sku AND y.d = to_date
LEFT JOIN f ON f.sku = x.sku AND f.sale_date > from_date AND f.sale_date <= to_date
WHERE x.stock IS NOT NULL AND y.stock IS NOT NULL AND x.sku NOT IN ('', {_TOKENS})
GROUP BY x.sku, from_date, to_date, x.stock, y.stock"""

IMPLAUSIBLE_PRICES_SQL = f"""
WITH l AS (
    SELECT 'marketplace' AS feed, line_id, sale_date, sku, quantity, revenue_local
    FROM ({_MARKETPLACE_REPAIR_SELECT}, line_id FROM marketplace_orders)
    UNION SELECT 'international', line_id, sale_date, upper({_strip('sku_raw')}), COALESCE(q, 0), rev
    FROM ({_INTERNATIONAL_REPAIR_INNER}, line_id FROM international_orders)),
u AS (SELECT feed, line_id, sku, quantity, CAST(revenue_local AS DOUBLE) AS revenue_local, CAST(revenue_local AS DOUBLE) / quantity AS unit_price
      FROM l WHERE sale_date IS NOT NULL AND sku NOT IN ('', {_TOKENS}) AND quantity > 0 AND revenue_local > 0),
t AS (SELECT sku, median(unit_price) AS typical_price FROM u GROUP BY sku HAVING COUNT(*) > 1)
SELECT feed, line_id, sku, quantity, revenue_local, unit_price, typical_price
FROM u JOIN t USING (sku) WHERE unit_price > 5 * typical_price OR 5 * unit_price < typical_price"""

WHOLESALE_SEGMENTS_SQL = f"""
WITH l AS (SELECT *, upper({_strip(f"COALESCE({_present('customer')}, CASE WHEN regexp_matches({_present('date')}, '\\p{{L}}') THEN date END)")}) AS buyer
           FROM ({_INTERNATIONAL_REPAIR_INNER}, customer, date FROM international_orders)),
c AS (SELECT buyer AS customer, MAX(sale_date) AS last_sale_date, COUNT(DISTINCT sale_date) AS purchase_days, SUM(rev) AS revenue
      FROM l WHERE sale_date IS NOT NULL AND sku_raw IS NOT NULL AND rev IS NOT NULL AND buyer <> '' GROUP BY buyer)
SELECT customer, last_sale_date, purchase_days, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sale_date) - 1) // COUNT(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // COUNT(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INT) AS monetary_score
FROM c"""
