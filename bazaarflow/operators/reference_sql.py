"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the Spark jobs.

Each constant is one SELECT over the raw tables, registered as views under
their own names (``marketplace_orders``, ``international_orders``,
``sku_prices``, ``stock_report``, ``expense_sheet``, ``logistics_rates``).
The statements restate the parsing and aggregation rules independently
of the Spark code: a plain-SQL specification to compare results against.
Shared rules (what counts as missing, how dates and numbers are read) are
written once as SQL fragments and spliced into the statements.
"""

from __future__ import annotations

from ..functions.text import MISSING_TOKENS

# --- rule fragments ---------------------------------------------------------------

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMERAL = r"[+-]?[0-9]+(\.[0-9]+)?"
_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"


def _present(c: str) -> str:
    """The cell, or NULL when it is a missing-value token."""
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _code(c: str) -> str:
    return f"upper({_strip(_present(c))})"


def _numeral(c: str, commas: bool) -> str:
    x = f"replace({_present(c)}, ',', '')" if commas else _present(c)
    return f"(CASE WHEN regexp_full_match({x}, '{_NUMERAL}') THEN {x} END)"


def _truncated(c: str, commas: bool) -> str:
    return f"TRY_CAST(regexp_extract({_numeral(c, commas)}, '^[+-]?[0-9]+') AS BIGINT)"


def _quantity(c: str, commas: bool = True) -> str:
    return f"COALESCE({_truncated(c, commas)}, 0)"


def _money(c: str, commas: bool = True) -> str:
    return f"TRY_CAST({_numeral(c, commas)} AS DECIMAL(18,2))"


def _number(c: str, commas: bool = True) -> str:
    return f"TRY_CAST({_numeral(c, commas)} AS DOUBLE)"


def _short_date(c: str) -> str:
    d = _present(c)
    return (
        f"(CASE WHEN regexp_full_match({d}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({d}, '%m-%d-%y') AS DATE) END)"
    )


def _feed_date(c: str) -> str:
    d = _present(c)
    return (
        "(CASE "
        f"WHEN regexp_full_match({d}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') THEN CAST(try_strptime({d}, '%m-%d-%y') AS DATE) "
        f"WHEN regexp_full_match({d}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN CAST(try_strptime({d}, '%m-%d-%Y') AS DATE) "
        f"WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({d}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        "END)"
    )


def _ym(d: str) -> str:
    return f"strftime({d}, '%Y-%m')"


# --- staging and fact ---------------------------------------------------------------------

_MARKETPLACE_REPAIR_SELECT = f"""
SELECT {_feed_date('date')} AS sale_date, {_code('sku')} AS sku, {_quantity('qty')} AS quantity,
       {_money('amount')} AS revenue_local, COALESCE({_code('currency')}, 'UNKNOWN') AS currency,
       COALESCE({_code('status')}, 'UNKNOWN') AS status, 'amazon' AS channel"""

_MARKETPLACE_BASIC_SELECT = f"""
SELECT {_feed_date('date')} AS sale_date, {_code('sku')} AS sku, {_quantity('qty')} AS quantity,
       {_money('amount')} AS revenue_local, {_code('currency')} AS currency,
       {_strip(_present('status'))} AS status, 'amazon' AS channel"""

_INTERNATIONAL_REPAIR_INNER = f"""
SELECT COALESCE({_short_date('date')}, {_short_date('months')}) AS sale_date,
       COALESCE({_present('sku')}, {_present('style')}) AS sku_raw,
       COALESCE({_truncated('pcs', False)}, {_truncated('size', False)}) AS q,
       COALESCE({_money('gross_amt', False)}, {_money('rate', False)}) AS rev"""

_INTERNATIONAL_BASIC_SELECT = f"""
SELECT {_feed_date('date')} AS sale_date, {_code('sku')} AS sku, {_quantity('pcs')} AS quantity,
       {_money('gross_amt')} AS revenue_local, 'UNKNOWN' AS currency, 'UNKNOWN' AS status, 'international' AS channel"""


def _international_repair_from(source: str) -> str:
    return f"""
SELECT sale_date, upper({_strip('sku_raw')}) AS sku, COALESCE(q, 0) AS quantity, rev AS revenue_local,
       'UNKNOWN' AS currency, 'UNKNOWN' AS status, 'international' AS channel
FROM ({_INTERNATIONAL_REPAIR_INNER} FROM {source})
WHERE sale_date IS NOT NULL AND sku_raw IS NOT NULL AND rev IS NOT NULL"""


def _fact_from(staged: str) -> str:
    return f"""
SELECT sale_date, sku,
       SUM(quantity) AS gq, COALESCE(SUM(revenue_local), 0) AS gr,
       SUM(CASE WHEN status = 'CANCELLED' THEN quantity ELSE 0 END) AS cq,
       COALESCE(SUM(CASE WHEN status = 'CANCELLED' THEN revenue_local END), 0) AS cr
FROM (SELECT sale_date, CASE WHEN sku IN ('', {_TOKENS}) THEN NULL ELSE sku END AS sku, quantity, revenue_local, status
      FROM {staged})
WHERE sale_date IS NOT NULL AND sku IS NOT NULL
GROUP BY sale_date, sku"""


_FACT_OUT = """
SELECT sale_date, sku, CAST(gq AS BIGINT) AS gross_quantity, CAST(gr AS DOUBLE) AS gross_revenue_local,
       CAST(cq AS BIGINT) AS cancelled_quantity, CAST(cr AS DOUBLE) AS cancelled_revenue_local,
       CAST(gq - cq AS BIGINT) AS net_quantity, CAST(gr - cr AS DOUBLE) AS net_revenue_local
FROM fact"""

# Staged lines of both repaired feeds, and the exact fact (money as DECIMAL) over them.
_BASE = f"""
WITH stg_m AS ({_MARKETPLACE_REPAIR_SELECT} FROM marketplace_orders),
stg_i AS ({_international_repair_from('international_orders')}),
staged AS (SELECT * FROM stg_m UNION ALL SELECT * FROM stg_i),
fact AS ({_fact_from('staged')}),
f AS (SELECT sale_date, sku, gq - cq AS nq, gr - cr AS nr, gq, gr, cq, cr FROM fact),
dim_date AS (SELECT DISTINCT sale_date FROM fact),
bounds AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM dim_date),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM bounds WHERE lo IS NOT NULL),
daily AS (SELECT sale_date, SUM(nq) AS nq, SUM(nr) AS nr FROM f GROUP BY sale_date),
cal_daily AS (SELECT s.sale_date, COALESCE(d.nq, 0) AS nq, COALESCE(d.nr, 0) AS nr
              FROM spine s LEFT JOIN daily d ON s.sale_date = d.sale_date),
sku_rev AS (SELECT sku, SUM(nr) AS rev FROM f GROUP BY sku),
monthly AS (SELECT {_ym('sale_date')} AS year_month, SUM(nr) AS rev FROM f GROUP BY 1)
"""

STAGE_MARKETPLACE_REPAIR_SQL = f"""
SELECT sale_date, sku, quantity, CAST(revenue_local AS DOUBLE) AS revenue_local, currency, status, channel
FROM ({_MARKETPLACE_REPAIR_SELECT} FROM marketplace_orders)"""

STAGE_MARKETPLACE_BASIC_SQL = f"""
SELECT sale_date, sku, quantity, CAST(revenue_local AS DOUBLE) AS revenue_local, currency, status, channel
FROM ({_MARKETPLACE_BASIC_SELECT} FROM marketplace_orders)"""

STAGE_INTERNATIONAL_REPAIR_SQL = f"""
SELECT sale_date, sku, quantity, CAST(revenue_local AS DOUBLE) AS revenue_local, currency, status, channel
FROM ({_international_repair_from('international_orders')})"""

STAGE_INTERNATIONAL_BASIC_SQL = f"""
SELECT sale_date, sku, quantity, CAST(revenue_local AS DOUBLE) AS revenue_local, currency, status, channel
FROM ({_INTERNATIONAL_BASIC_SELECT} FROM international_orders)"""

_MARKETPLACE_TEXT_COLUMNS = (
    "order_id", "date", "status", "fulfilment", "sales_channel", "ship_service_level", "style", "sku", "category",
    "size", "qty", "currency", "amount", "ship_city", "ship_state", "ship_postal_code", "ship_country",
    "promotion_ids", "b2b",
)
SCAN_MARKETPLACE_FEED_SQL = (
    "SELECT line_id, "
    + ", ".join(f"{_present(c)} AS {c}" for c in _MARKETPLACE_TEXT_COLUMNS)
    + ", ingested_at, source_file FROM marketplace_orders"
)

SALES_FACT_SQL = _BASE + _FACT_OUT

SALES_FACT_BASIC_SQL = f"""
WITH staged AS ({_MARKETPLACE_BASIC_SELECT} FROM marketplace_orders
                UNION ALL {_INTERNATIONAL_BASIC_SELECT} FROM international_orders),
fact AS ({_fact_from('staged')})
{_FACT_OUT}"""

SALES_FACT_DEDUPLICATED_SQL = f"""
WITH m AS (SELECT * FROM marketplace_orders QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
i AS (SELECT * FROM international_orders QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
staged AS ({_MARKETPLACE_REPAIR_SELECT} FROM m UNION ALL SELECT * FROM ({_international_repair_from('i')})),
fact AS ({_fact_from('staged')})
{_FACT_OUT}"""

# --- dimensions and calendar ----------------------------------------------------------------


def _base_attrs(d: str) -> str:
    return (
        f"CAST(year({d}) AS INTEGER) AS year, CAST(month({d}) AS INTEGER) AS month, "
        f"CAST(isodow({d}) - 1 AS INTEGER) AS weekday, isodow({d}) >= 6 AS is_weekend"
    )


def _extended_attrs(d: str) -> str:
    return (
        f"CAST(day({d}) AS INTEGER) AS day, {_ym(d)} AS year_month, CAST(quarter({d}) AS INTEGER) AS quarter, "
        f"'Q' || CAST(quarter({d}) AS VARCHAR) AS quarter_label, CAST(isoyear({d}) AS INTEGER) AS iso_year, "
        f"CAST(week({d}) AS INTEGER) AS iso_week, CAST(isodow({d}) AS INTEGER) AS iso_dow, "
        f"strftime({d}, '%a') AS dow_name, day({d}) = 1 AS is_month_start, {d} = last_day({d}) AS is_month_end"
    )


_NULL_EXTENDED = (
    "CAST(NULL AS INTEGER) AS day, CAST(NULL AS VARCHAR) AS year_month, CAST(NULL AS INTEGER) AS quarter, "
    "CAST(NULL AS VARCHAR) AS quarter_label, CAST(NULL AS INTEGER) AS iso_year, CAST(NULL AS INTEGER) AS iso_week, "
    "CAST(NULL AS INTEGER) AS iso_dow, CAST(NULL AS VARCHAR) AS dow_name, CAST(NULL AS BOOLEAN) AS is_month_start, "
    "CAST(NULL AS BOOLEAN) AS is_month_end"
)

DIM_DATE_SQL = _BASE + f"SELECT sale_date, {_base_attrs('sale_date')} FROM dim_date"
DIM_PRODUCT_SQL = _BASE + "SELECT DISTINCT sku FROM fact"
DATE_BOUNDS_SQL = _BASE + "SELECT lo AS min_date, hi AS max_date FROM bounds"
DATE_SPINE_SQL = _BASE + "SELECT sale_date FROM spine"
MISSING_DATES_SQL = _BASE + (
    "SELECT sale_date AS missing_date FROM spine WHERE sale_date NOT IN (SELECT sale_date FROM dim_date) "
    "ORDER BY 1"
)
CALENDAR_GAP_FILL_SQL = _BASE + (
    f"SELECT sale_date, {_base_attrs('sale_date')} FROM dim_date UNION ALL "
    "SELECT sale_date, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS BOOLEAN) "
    "FROM spine WHERE sale_date NOT IN (SELECT sale_date FROM dim_date)"
)
CALENDAR_ADD_COLUMNS_SQL = _BASE + f"SELECT sale_date, {_base_attrs('sale_date')}, {_NULL_EXTENDED} FROM dim_date"
CALENDAR_ENRICH_SQL = _BASE + (
    f"SELECT sale_date, {_base_attrs('sale_date')}, {_extended_attrs('sale_date')} FROM dim_date"
)
EXTEND_CALENDAR_SQL = _BASE + f"SELECT sale_date, {_base_attrs('sale_date')}, {_extended_attrs('sale_date')} FROM spine"
CHECK_WEEKDAY_SQL = _BASE + (
    "SELECT sale_date, weekday, computed_weekday FROM (SELECT sale_date, CAST(isodow(sale_date) - 1 AS INTEGER) "
    "AS weekday, CAST(isodow(sale_date) - 1 AS INTEGER) AS computed_weekday FROM dim_date) "
    "WHERE weekday <> computed_weekday"
)

# --- KPIs ---------------------------------------------------------------------------------------

KPI_DAILY_SQL = _BASE + (
    "SELECT sale_date, CAST(nq AS BIGINT) AS total_net_quantity, CAST(nr AS DOUBLE) AS total_net_revenue "
    "FROM daily ORDER BY sale_date"
)
SKU_REVENUE_SQL = _BASE + "SELECT sku, CAST(rev AS DOUBLE) AS total_net_revenue FROM sku_rev"


def _cancel_select(names: tuple[str, str, str, str], infinite: bool) -> str:
    gq, cq, cr, gr = names

    def rate(n: str, d: str) -> str:
        n, d = f"CAST({n} AS DOUBLE)", f"CAST({d} AS DOUBLE)"
        if infinite:
            return f"CASE WHEN {d} <> 0 THEN {n} / {d} WHEN {n} = 0 THEN 0.0 ELSE sign({n}) * CAST('inf' AS DOUBLE) END"
        return f"CASE WHEN {d} <> 0 THEN {n} / {d} END"

    return (
        f"SELECT sku, CAST(SUM(gq) AS BIGINT) AS {gq}, CAST(SUM(cq) AS BIGINT) AS {cq}, CAST(SUM(cr) AS DOUBLE) AS {cr}, "
        f"CAST(SUM(gr) AS DOUBLE) AS {gr}, {rate('SUM(cq)', 'SUM(gq)')} AS cancel_rate_qty, "
        f"{rate('SUM(cr)', 'SUM(gr)')} AS cancel_rate_revenue FROM f GROUP BY sku"
    )


KPI_CANCEL_RATE_SQL = _BASE + _cancel_select(
    ("gross_quantity", "cancelled_quantity", "cancelled_revenue_local", "gross_revenue_local"), True
) + " ORDER BY sku"
KPI_CANCEL_RATE_NULLABLE_SQL = _BASE + _cancel_select(
    ("gross_qty", "cancelled_qty", "cancelled_rev", "gross_rev"), False
) + " ORDER BY cancel_rate_revenue DESC NULLS FIRST"
KPI_MONTHLY_SQL = _BASE + "SELECT year_month, CAST(rev AS DOUBLE) AS total_net_revenue FROM monthly ORDER BY 1"
KPI_MONTHLY_STAR_SQL = _BASE + (
    "SELECT CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month, "
    "CAST(SUM(nr) AS DOUBLE) AS total_net_revenue FROM f JOIN dim_date d ON f.sale_date = d.sale_date "
    "GROUP BY 1, 2 ORDER BY 1, 2"
)
KPI_TOP_PRODUCTS_SQL = _BASE + (
    "SELECT sku, CAST(rev AS DOUBLE) AS total_revenue_local FROM sku_rev ORDER BY rev DESC, sku LIMIT 10"
)
KPI_TOP_PRODUCTS_RANKED_SQL = _BASE + (
    "SELECT sku, CAST(rev AS DOUBLE) AS total_net_revenue, CAST(rnk AS INTEGER) AS rnk FROM "
    "(SELECT sku, rev, dense_rank() OVER (ORDER BY rev DESC) AS rnk FROM sku_rev) WHERE rnk <= 10 "
    "ORDER BY rnk, rev DESC, sku"
)
KPI_DAILY_ZERO_FILLED_SQL = _BASE + (
    "SELECT sale_date, CAST(nq AS BIGINT) AS total_net_quantity, CAST(nr AS DOUBLE) AS total_net_revenue "
    "FROM cal_daily ORDER BY sale_date"
)
DAILY_REVENUE_BY_WEEKDAY_SQL = _BASE + (
    "SELECT sale_date, CAST(isodow(sale_date) AS INTEGER) AS iso_dow, strftime(sale_date, '%a') AS dow_name, "
    "CAST(nr AS DOUBLE) AS daily_revenue FROM cal_daily ORDER BY sale_date"
)
KPI_WEEKDAY_SQL = _BASE + (
    "SELECT CAST(isodow(sale_date) AS INTEGER) AS iso_dow, strftime(sale_date, '%a') AS dow_name, "
    "CAST(SUM(nr) AS DOUBLE) / COUNT(*) AS avg_daily_revenue, CAST(SUM(nr) AS DOUBLE) AS total_revenue, "
    "CAST(COUNT(*) AS BIGINT) AS num_days FROM cal_daily GROUP BY 1, 2 ORDER BY 1"
)
KPI_QUARTERLY_SQL = _BASE + (
    "SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter, "
    "'Q' || CAST(quarter(sale_date) AS VARCHAR) AS quarter_label, CAST(SUM(nq) AS BIGINT) AS total_net_quantity, "
    "CAST(SUM(nr) AS DOUBLE) AS total_net_revenue, CAST(COUNT(*) AS BIGINT) AS days_with_sales "
    "FROM daily GROUP BY 1, 2, 3 ORDER BY 1, 2"
)
KPI_ISO_WEEK_SQL = _BASE + (
    "SELECT CAST(isoyear(sale_date) AS INTEGER) AS iso_year, CAST(week(sale_date) AS INTEGER) AS iso_week, "
    "MIN(CAST(sale_date - (isodow(sale_date) - 1) * INTERVAL 1 DAY AS DATE)) AS week_start, "
    "CAST(SUM(nq) AS BIGINT) AS total_net_quantity, CAST(SUM(nr) AS DOUBLE) AS total_net_revenue "
    "FROM daily GROUP BY 1, 2 ORDER BY 1, 2"
)
ROLLING_7DAY_REVENUE_SQL = _BASE + (
    "SELECT sale_date, CAST(nr AS DOUBLE) AS daily_net_revenue, CAST(SUM(nr) OVER (ORDER BY sale_date "
    "RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_7day_net_revenue "
    "FROM cal_daily ORDER BY sale_date"
)
MONTH_OVER_MONTH_GROWTH_SQL = _BASE + (
    "SELECT c.year_month, CAST(c.rev AS DOUBLE) AS total_net_revenue, CAST(p.rev AS DOUBLE) AS prev_net_revenue, "
    "CASE WHEN p.rev <> 0 THEN 100.0 * (CAST(c.rev AS DOUBLE) - CAST(p.rev AS DOUBLE)) / CAST(p.rev AS DOUBLE) END "
    "AS growth_pct FROM monthly c LEFT JOIN monthly p ON p.year_month = "
    "strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') ORDER BY 1"
)
TOP_PRODUCTS_PER_MONTH_SQL = _BASE + (
    f"SELECT year_month, sku, CAST(rev AS DOUBLE) AS month_net_revenue, CAST(rnk AS INTEGER) AS rnk FROM "
    f"(SELECT year_month, sku, rev, dense_rank() OVER (PARTITION BY year_month ORDER BY rev DESC) AS rnk FROM "
    f"(SELECT {_ym('sale_date')} AS year_month, sku, SUM(nr) AS rev FROM f GROUP BY 1, 2)) WHERE rnk <= 10"
)
SKU_FIRST_LAST_SALE_SQL = _BASE + (
    "SELECT sku, MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date, "
    "CAST(COUNT(*) AS BIGINT) AS days_with_sales, CAST(SUM(nq) AS BIGINT) AS total_net_quantity FROM f GROUP BY sku"
)
FACT_PREVIEW_SQL = _BASE + _FACT_OUT + " ORDER BY sale_date, sku LIMIT 5"


def _channel_lines() -> str:
    return (
        f"SELECT channel, sale_date, CASE WHEN sku IN ('', {_TOKENS}) THEN NULL ELSE sku END AS sku, quantity, "
        "revenue_local, status = 'CANCELLED' AS c FROM staged"
    )


KPI_DAILY_BY_CHANNEL_SQL = _BASE + (
    "SELECT sale_date, channel, CAST(SUM(quantity) - SUM(CASE WHEN c THEN quantity ELSE 0 END) AS BIGINT) AS net_quantity, "
    "CAST(COALESCE(SUM(revenue_local), 0) - COALESCE(SUM(CASE WHEN c THEN revenue_local END), 0) AS DOUBLE) AS net_revenue "
    f"FROM ({_channel_lines()}) WHERE sale_date IS NOT NULL AND sku IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"
)
CHANNEL_MONTHLY_REVENUE_SQL = _BASE + (
    f"SELECT {_ym('sale_date')} AS year_month, channel, CAST(COUNT(*) AS BIGINT) AS lines, "
    "CAST(COALESCE(SUM(revenue_local), 0) - COALESCE(SUM(CASE WHEN c THEN revenue_local END), 0) AS DOUBLE) AS net_revenue, "
    "CAST(COUNT(*) FILTER (WHERE c) AS BIGINT) AS cancelled_lines "
    f"FROM ({_channel_lines()}) WHERE sale_date IS NOT NULL AND sku IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"
)

# --- checks ------------------------------------------------------------------------------------------

RECONCILE_GROSS_QUANTITY_SQL = _BASE + (
    "SELECT CAST(s AS BIGINT) AS staging_total, CAST(t AS BIGINT) AS fact_total, s = t AS is_match FROM "
    "(SELECT (SELECT COALESCE(SUM(quantity), 0) FROM staged) AS s, (SELECT COALESCE(SUM(gq), 0) FROM fact) AS t)"
)
RECONCILE_CANCELLED_QUANTITY_SQL = _BASE + (
    "SELECT CAST(s AS BIGINT) AS staging_total, CAST(t AS BIGINT) AS fact_total, s = t AS is_match FROM "
    "(SELECT (SELECT COALESCE(SUM(quantity), 0) FROM staged WHERE status = 'CANCELLED') AS s, "
    "(SELECT COALESCE(SUM(cq), 0) FROM fact) AS t)"
)
CHECK_KEY_UNIQUE_SQL = _BASE + (
    "SELECT 'sales_fact' AS table_name, COALESCE(MAX(n) > 1, false) AS has_duplicates FROM "
    "(SELECT COUNT(*) AS n FROM fact GROUP BY sale_date, sku) "
    "UNION ALL SELECT 'dim_date', COALESCE(MAX(n) > 1, false) FROM (SELECT COUNT(*) AS n FROM dim_date GROUP BY sale_date) "
    "UNION ALL SELECT 'dim_product', COALESCE(MAX(n) > 1, false) FROM (SELECT COUNT(*) AS n FROM sku_rev GROUP BY sku)"
)
_NOT_NULL = {
    "sales_fact": ("sale_date", "sku", "gross_quantity", "gross_revenue_local", "cancelled_quantity",
                   "cancelled_revenue_local", "net_quantity", "net_revenue_local"),
    "dim_date": ("sale_date", "year", "month", "weekday", "is_weekend"),
    "dim_product": ("sku",),
}
_NOT_NULL_SOURCES = {
    "sales_fact": f"({_FACT_OUT})",
    "dim_date": f"(SELECT sale_date, {_base_attrs('sale_date')} FROM dim_date)",
    "dim_product": "(SELECT DISTINCT sku FROM fact)",
}
CHECK_NOT_NULL_SQL = _BASE + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
    f"FROM {_NOT_NULL_SOURCES[t]}"
    for t, cols in _NOT_NULL.items()
    for c in cols
)
RECONCILE_REVENUE_TOTALS_SQL = _BASE + (
    "SELECT kpi, CAST(total AS DOUBLE) AS total_net_revenue, total = (SELECT SUM(nr) FROM f) AS matches_fact FROM ("
    "SELECT 'kpi_daily' AS kpi, (SELECT SUM(nr) FROM daily) AS total "
    "UNION ALL SELECT 'kpi_monthly', (SELECT SUM(rev) FROM monthly) "
    "UNION ALL SELECT 'kpi_monthly_star', (SELECT SUM(nr) FROM f) "
    "UNION ALL SELECT 'kpi_daily_zero_filled', (SELECT SUM(nr) FROM cal_daily) "
    "UNION ALL SELECT 'kpi_weekday', (SELECT SUM(nr) FROM cal_daily) "
    "UNION ALL SELECT 'sku_revenue', (SELECT SUM(rev) FROM sku_rev))"
)
TABLE_ROW_COUNTS_SQL = _BASE + (
    "SELECT 'marketplace_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM marketplace_orders "
    "UNION ALL SELECT 'international_orders', COUNT(*) FROM international_orders "
    "UNION ALL SELECT 'stg_marketplace', COUNT(*) FROM stg_m "
    "UNION ALL SELECT 'stg_international', COUNT(*) FROM stg_i "
    "UNION ALL SELECT 'sales_fact', COUNT(*) FROM fact "
    "UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date "
    "UNION ALL SELECT 'dim_product', COUNT(DISTINCT sku) FROM fact"
)

_FEED_COLUMNS = {
    "marketplace_orders": ("line_id", *_MARKETPLACE_TEXT_COLUMNS, "ingested_at", "source_file"),
    "international_orders": ("line_id", "date", "months", "customer", "style", "sku", "size", "pcs", "rate",
                             "gross_amt", "ingested_at", "source_file"),
}
_NON_TEXT = {"line_id", "ingested_at"}
RAW_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    + ("CAST(0 AS BIGINT)" if c in _NON_TEXT else f"CAST(COUNT(*) FILTER (WHERE {c} IN ({_TOKENS})) AS BIGINT)")
    + " AS token_count, "
    + (
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT)"
        if c in _NON_TEXT
        else f"CAST(COUNT(*) FILTER (WHERE {_missing(c)}) AS BIGINT)"
    )
    + f" AS missing_count FROM {t}"
    for t, cols in _FEED_COLUMNS.items()
    for c in cols
)
STATUS_BREAKDOWN_SQL = (
    f"SELECT status AS raw_status, CAST(COUNT(*) AS BIGINT) AS lines, COALESCE({_code('status')}, 'UNKNOWN') AS repair_status, "
    f"{_strip(_present('status'))} AS basic_status, "
    f"COALESCE(COALESCE({_code('status')}, 'UNKNOWN') = 'CANCELLED', false) AS cancelled_repair, "
    f"COALESCE({_strip(_present('status'))} = 'CANCELLED', false) AS cancelled_basic "
    "FROM marketplace_orders GROUP BY status"
)

# --- products and side sheets ---------------------------------------------------------------------------

_REFERENCE_SKUS = (
    f"SELECT {_code('sku_code')} AS sku FROM stock_report UNION SELECT {_code('sku')} FROM sku_prices"
)
UNKNOWN_SKUS_SQL = _BASE + (
    "SELECT sku, CAST(SUM(nq) AS BIGINT) AS total_net_quantity, CAST(SUM(nr) AS DOUBLE) AS total_net_revenue, "
    f"CAST(COUNT(*) AS BIGINT) AS lines_days FROM f WHERE sku NOT IN (SELECT sku FROM ({_REFERENCE_SKUS}) "
    "WHERE sku IS NOT NULL) GROUP BY sku"
)
SKU_STOCK_COVER_SQL = _BASE + (
    f"SELECT COALESCE(s.sku, q.sku) AS sku, s.sku IS NOT NULL AS in_stock_report, q.sku IS NOT NULL AS sold, "
    "s.stock_on_hand, CAST(COALESCE(q.n, 0) AS BIGINT) AS net_quantity_sold FROM "
    f"(SELECT {_code('sku_code')} AS sku, SUM({_number('stock', False)}) AS stock_on_hand FROM stock_report "
    f"WHERE {_code('sku_code')} IS NOT NULL GROUP BY 1) s "
    "FULL OUTER JOIN (SELECT sku, SUM(nq) AS n FROM f GROUP BY sku) q ON s.sku = q.sku"
)


def _sheet_price(sheet: str, alias: str) -> str:
    return (
        f"(SELECT sku, {_number('mrp_text')} AS {alias} FROM (SELECT {_code('sku')} AS sku, "
        f"arg_max(mrp, price_row) AS mrp_text FROM sku_prices WHERE sheet = '{sheet}' AND {_code('sku')} IS NOT NULL "
        "GROUP BY 1))"
    )


REALIZED_PRICE_VS_MRP_SQL = _BASE + (
    "SELECT q.sku, CAST(q.n AS BIGINT) AS net_quantity, CAST(q.r AS DOUBLE) AS net_revenue, "
    "CAST(q.r AS DOUBLE) / q.n AS realized_unit_price, p.list_mrp, "
    "CASE WHEN p.list_mrp <> 0 THEN (CAST(q.r AS DOUBLE) / q.n) / p.list_mrp END AS price_ratio FROM "
    "(SELECT sku, SUM(nq) AS n, SUM(nr) AS r FROM f GROUP BY sku HAVING SUM(nq) > 0) q "
    f"LEFT JOIN {_sheet_price('2024-05', 'list_mrp')} p ON q.sku = p.sku"
)
PRICE_SHEET_CHANGES_SQL = (
    "SELECT a.sku, a.mrp_2023_03, b.mrp_2024_05, CASE WHEN a.mrp_2023_03 <> 0 THEN "
    "100.0 * (b.mrp_2024_05 - a.mrp_2023_03) / a.mrp_2023_03 END AS change_pct "
    f"FROM {_sheet_price('2023-03', 'mrp_2023_03')} a JOIN {_sheet_price('2024-05', 'mrp_2024_05')} b ON a.sku = b.sku "
    "WHERE a.mrp_2023_03 IS NOT NULL AND b.mrp_2024_05 IS NOT NULL AND a.mrp_2023_03 <> b.mrp_2024_05"
)


def _amount(c: str) -> str:
    return f"TRY_CAST({_numeral(c, True)} AS DECIMAL(38,2))"


EXPENSE_TOTALS_SQL = (
    "SELECT CAST(r AS DOUBLE) AS total_received, CAST(e AS DOUBLE) AS total_expense, CAST(r - e AS DOUBLE) AS balance, "
    "CAST(sr AS DOUBLE) AS stated_received, CAST(se AS DOUBLE) AS stated_expense, r = sr AS received_match, "
    "e = se AS expense_match FROM (SELECT "
    f"COALESCE(SUM(COALESCE({_amount('received_amount')}, 0)) FILTER (WHERE received_on IS DISTINCT FROM 'Particular' "
    "AND received_on IS DISTINCT FROM 'Total'), 0) AS r, "
    f"COALESCE(SUM(COALESCE({_amount('expense_amount')}, 0)) FILTER (WHERE received_on IS DISTINCT FROM 'Particular' "
    "AND received_on IS DISTINCT FROM 'Total'), 0) AS e, "
    f"arg_max({_amount('received_amount')}, row_no) FILTER (WHERE received_on = 'Total') AS sr, "
    f"arg_max({_amount('expense_amount')}, row_no) FILTER (WHERE received_on = 'Total') AS se "
    "FROM expense_sheet)"
)


def _rate_price(c: str) -> str:
    found = f"regexp_extract(replace({c}, ',', ''), '([0-9]+(\\.[0-9]+)?)', 1)"
    return f"(CASE WHEN NOT {_missing(c)} AND {found} <> '' THEN CAST({found} AS DOUBLE) END)"


def _rate_unit(c: str) -> str:
    return (
        f"(CASE WHEN {_rate_price(c)} IS NULL THEN NULL WHEN contains({c}, '%') THEN 'percent' "
        f"WHEN contains(lower({c}), 'per day') THEN 'per_day' ELSE 'per_unit' END)"
    )


LOGISTICS_RATE_CARD_SQL = (
    f"SELECT row_no, chart, heads, {_rate_price('provider_a')} AS price_a, {_rate_unit('provider_a')} AS unit_a, "
    f"{_rate_price('provider_b')} AS price_b, {_rate_unit('provider_b')} AS unit_b FROM logistics_rates "
    "WHERE heads IS DISTINCT FROM 'Heads' ORDER BY row_no"
)

SOURCE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    f"CAST((SELECT COUNT(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_cols, "
    f"(SELECT list(column_name) FROM (DESCRIBE {t})) AS columns FROM {t}"
    for t in ("marketplace_orders", "international_orders", "sku_prices", "stock_report", "expense_sheet",
              "logistics_rates")
)


def late_arrivals_sql(max_delay_days: int) -> str:
    """Late-arrivals report for a given allowed delay."""
    return f"""
WITH lines AS (
  SELECT 'marketplace' AS feed, {_feed_date('date')} AS sale_date, ingested_at FROM marketplace_orders
  UNION ALL
  SELECT 'international', sale_date, ingested_at FROM ({_INTERNATIONAL_REPAIR_INNER}, ingested_at FROM international_orders)
  WHERE sale_date IS NOT NULL AND sku_raw IS NOT NULL AND rev IS NOT NULL
), d AS (
  SELECT feed, sale_date, DATE '1970-01-01' + CAST(floor(epoch(ingested_at) / 86400) AS INTEGER) AS arrival_date
  FROM lines
)
SELECT feed, arrival_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE sale_date IS NOT NULL AND arrival_date - sale_date > {max_delay_days}) AS BIGINT) AS late_lines,
       MIN(sale_date) FILTER (WHERE sale_date IS NOT NULL AND arrival_date - sale_date > {max_delay_days}) AS oldest_late_sale_date
FROM d GROUP BY 1, 2 ORDER BY 1, 2"""


LATE_ARRIVALS_14_DAYS_SQL = late_arrivals_sql(14)

QUARANTINE_BAD_LINES_SQL = f"""
SELECT feed, line_id, reasons FROM (
  SELECT 'marketplace' AS feed, line_id, list_sort(list_filter([
      CASE WHEN {_missing('date')} THEN 'missing_date' END,
      CASE WHEN NOT {_missing('date')} AND {_feed_date('date')} IS NULL THEN 'bad_date' END,
      CASE WHEN {_missing('sku')} THEN 'missing_sku' END,
      CASE WHEN NOT {_missing('qty')} AND {_numeral('qty', True)} IS NULL THEN 'bad_quantity' END,
      CASE WHEN NOT {_missing('amount')} AND {_numeral('amount', True)} IS NULL THEN 'bad_amount' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM marketplace_orders
  UNION ALL
  SELECT 'international', line_id, CASE WHEN date = 'DATE' AND sku = 'SKU' THEN ['header_row'] ELSE list_sort(list_filter([
      CASE WHEN sale_date IS NULL THEN 'bad_date' END,
      CASE WHEN sku_raw IS NULL THEN 'missing_sku' END,
      CASE WHEN rev IS NULL THEN 'missing_revenue' END
  ], lambda x: x IS NOT NULL)) END FROM ({_INTERNATIONAL_REPAIR_INNER}, line_id, date, sku FROM international_orders)
) WHERE len(reasons) > 0"""

# --- publishing, incremental and streaming results --------------------------------------------------------

KPI_FILE_COUNTS_SQL = _BASE + (
    "SELECT 'daily' AS kpi, CAST(COUNT(*) AS BIGINT) AS row_count FROM daily "
    "UNION ALL SELECT 'top10_products', LEAST(10, COUNT(*)) FROM sku_rev "
    "UNION ALL SELECT 'cancel_rate', COUNT(*) FROM sku_rev "
    "UNION ALL SELECT 'monthly_trend', COUNT(*) FROM monthly"
)
MART_LOAD_COUNTS_SQL = _BASE + (
    "SELECT table_name, n AS source_rows, n AS target_rows, true AS is_match FROM ("
    "SELECT 'sales_fact' AS table_name, CAST(COUNT(*) AS BIGINT) AS n FROM fact "
    "UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date "
    "UNION ALL SELECT 'dim_product', COUNT(*) FROM sku_rev)"
)
REFRESH_OUTPUT_COUNTS_SQL = _BASE + (
    "SELECT 'stg_marketplace' AS output, CAST(COUNT(*) AS BIGINT) AS row_count FROM stg_m "
    "UNION ALL SELECT 'stg_international', COUNT(*) FROM stg_i "
    "UNION ALL SELECT 'sales_fact', COUNT(*) FROM fact "
    "UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date "
    "UNION ALL SELECT 'dim_product', COUNT(*) FROM sku_rev "
    "UNION ALL SELECT 'kpi_daily', COUNT(*) FROM daily "
    "UNION ALL SELECT 'kpi_top10_products', LEAST(10, COUNT(*)) FROM sku_rev "
    "UNION ALL SELECT 'kpi_cancel_rate', COUNT(*) FROM sku_rev "
    "UNION ALL SELECT 'kpi_monthly_trend', COUNT(*) FROM monthly "
    "UNION ALL SELECT 'dim_date_dense', COUNT(*) FROM spine"
)
MARKETPLACE_DAILY_SQL = f"""
WITH staged AS ({_MARKETPLACE_REPAIR_SELECT} FROM marketplace_orders),
fact AS ({_fact_from('staged')})
SELECT sale_date, CAST(SUM(gq - cq) AS BIGINT) AS total_net_quantity, CAST(SUM(gr - cr) AS DOUBLE) AS total_net_revenue
FROM fact GROUP BY sale_date"""

# --- marketplace attribute reports ---------------------------------------------------------------


def _marketplace_lines_with(attrs: str) -> str:
    return (
        f"SELECT * FROM ({_MARKETPLACE_REPAIR_SELECT}, {attrs} FROM marketplace_orders) "
        f"WHERE sale_date IS NOT NULL AND sku IS NOT NULL AND sku NOT IN ('', {_TOKENS})"
    )


_NET_MEASURES = (
    "CAST(COUNT(*) AS BIGINT) AS lines, "
    "CAST(SUM(quantity) - SUM(CASE WHEN status = 'CANCELLED' THEN quantity ELSE 0 END) AS BIGINT) AS net_quantity, "
    "CAST(COALESCE(SUM(revenue_local), 0) - COALESCE(SUM(CASE WHEN status = 'CANCELLED' THEN revenue_local END), 0) "
    "AS DOUBLE) AS net_revenue"
)

REGIONAL_REVENUE_SQL = (
    f"SELECT {_ym('sale_date')} AS year_month, ship_state, {_NET_MEASURES}, "
    "CAST(COUNT(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled_lines "
    "FROM ("
    + _marketplace_lines_with(f"COALESCE({_code('ship_state')}, 'UNKNOWN') AS ship_state")
    + ") GROUP BY 1, 2"
)
FULFILMENT_MIX_SQL = (
    f"SELECT fulfilment, ship_service_level, {_NET_MEASURES}, "
    "COUNT(*) FILTER (WHERE status = 'CANCELLED') / COUNT(*) AS cancelled_share "
    "FROM ("
    + _marketplace_lines_with(
        f"COALESCE({_code('fulfilment')}, 'UNKNOWN') AS fulfilment, "
        f"COALESCE({_code('ship_service_level')}, 'UNKNOWN') AS ship_service_level"
    )
    + ") GROUP BY 1, 2"
)
B2B_MONTHLY_SHARE_SQL = (
    f"SELECT {_ym('sale_date')} AS year_month, CAST(COUNT(*) FILTER (WHERE b2b) AS BIGINT) AS b2b_lines, "
    "CAST(COALESCE(SUM(CASE WHEN status <> 'CANCELLED' THEN revenue_local END) FILTER (WHERE b2b), 0) AS DOUBLE) "
    "AS b2b_net_revenue, "
    "CAST(COALESCE(SUM(CASE WHEN status <> 'CANCELLED' THEN revenue_local END), 0) AS DOUBLE) AS total_net_revenue, "
    "CASE WHEN COALESCE(SUM(CASE WHEN status <> 'CANCELLED' THEN revenue_local END), 0) <> 0 THEN "
    "CAST(COALESCE(SUM(CASE WHEN status <> 'CANCELLED' THEN revenue_local END) FILTER (WHERE b2b), 0) AS DOUBLE) / "
    "CAST(SUM(CASE WHEN status <> 'CANCELLED' THEN revenue_local END) AS DOUBLE) END AS b2b_share "
    "FROM ("
    + _marketplace_lines_with(
        f"CASE WHEN {_code('b2b')} = 'TRUE' THEN true WHEN {_code('b2b')} = 'FALSE' THEN false END AS b2b"
    )
    + ") GROUP BY 1"
)
RETURNS_BY_SKU_SQL = (
    "SELECT sku, CAST(SUM(quantity) AS BIGINT) AS gross_quantity, "
    "CAST(COALESCE(SUM(revenue_local), 0) AS DOUBLE) AS gross_revenue, "
    "CAST(COUNT(*) FILTER (WHERE r) AS BIGINT) AS returned_lines, "
    "CAST(COALESCE(SUM(quantity) FILTER (WHERE r), 0) AS BIGINT) AS returned_quantity, "
    "CAST(COALESCE(SUM(revenue_local) FILTER (WHERE r), 0) AS DOUBLE) AS returned_revenue, "
    "CASE WHEN COALESCE(SUM(revenue_local), 0) <> 0 THEN "
    "CAST(COALESCE(SUM(revenue_local) FILTER (WHERE r), 0) AS DOUBLE) / CAST(SUM(revenue_local) AS DOUBLE) END "
    "AS returned_revenue_share FROM ("
    + _marketplace_lines_with(
        f"COALESCE({_code('status')}, 'UNKNOWN') IN ('SHIPPED - RETURNED TO SELLER', "
        "'SHIPPED - RETURNING TO SELLER', 'SHIPPED - REJECTED BY BUYER') AS r"
    )
    + ") GROUP BY sku"
)
STOCK_DAYS_OF_COVER_SQL = _BASE + (
    "SELECT s.sku, s.report_date, s.stock_on_hand, CAST(COALESCE(SUM(f.nq) FILTER (WHERE f.sale_date < s.report_date "
    "AND f.sale_date >= s.report_date - INTERVAL 30 DAY), 0) AS BIGINT) AS net_units_window, "
    "CAST(COALESCE(SUM(f.nq) FILTER (WHERE f.sale_date < s.report_date AND f.sale_date >= s.report_date - INTERVAL 30 DAY), 0) "
    "AS DOUBLE) / 30.0 AS avg_daily_net_units, "
    "CASE WHEN COALESCE(SUM(f.nq) FILTER (WHERE f.sale_date < s.report_date AND f.sale_date >= s.report_date - INTERVAL 30 DAY), 0) > 0 "
    "THEN s.stock_on_hand / (CAST(SUM(f.nq) FILTER (WHERE f.sale_date < s.report_date AND f.sale_date >= s.report_date "
    "- INTERVAL 30 DAY) AS DOUBLE) / 30.0) END AS days_of_cover "
    f"FROM (SELECT {_code('sku_code')} AS sku, report_date, SUM({_number('stock', False)}) AS stock_on_hand "
    f"FROM stock_report WHERE {_code('sku_code')} IS NOT NULL GROUP BY 1, 2) s "
    "LEFT JOIN f ON f.sku = s.sku GROUP BY s.sku, s.report_date, s.stock_on_hand"
)
