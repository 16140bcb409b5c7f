"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the raw tables from ``base_dir`` (``<base_dir>/<name>.parquet``)
and returns a DataFrame; jobs that publish files or keep state write below
the shared folder named by ``spark.checkpoint.dir``.  Most jobs are one
lazy plan: the raw scans, staging, the fact aggregate and the final
report run as a single Spark job.  Where a job reads the fact (or the
date dimension) in several branches, it is checkpointed once so the raw
feeds are parsed only once.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions as dims
from ..operators import feed_reports, kpi, ledgers, marketplace_reports, products, quality
from ..operators.fact import aggregate_measures, build_sales_fact, deduplicate_lines, line_values
from ..operators.staging import (
    BASIC,
    REPAIR,
    quarantine_bad_lines as _quarantine,
    stage_international,
    stage_marketplace,
    staging_table,
    union_channels,
)
from ..session import job_folder
from ..sources import feeds
from ..sources.warehouse import MART_KEYS, MART_NOT_NULL
from ..streaming.marketplace_daily import published_daily, start_marketplace_daily
from . import incremental, publish
from .storage import content_stamp, is_complete, names_in, path_exists, read_stored, replace_stored

# Default allowed delay between sale and arrival for the late-arrivals report.
DEFAULT_MAX_DELAY_DAYS = 14


# --- inputs -----------------------------------------------------------------


def _raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return feeds.read_table(spark, base_dir, name)


def _staged(spark: SparkSession, base_dir: str, rules: str = REPAIR) -> DataFrame:
    return union_channels(
        stage_marketplace(_raw(spark, base_dir, feeds.MARKETPLACE), rules),
        stage_international(_raw(spark, base_dir, feeds.INTERNATIONAL), rules),
    )


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_sales_fact(_staged(spark, base_dir, REPAIR))


def _sales_by(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    """The fact's measures summed per date or per SKU.

    The staged lines are grouped by that key at once, so no rows are shuffled
    by date and SKU first.
    """
    return aggregate_measures(line_values(_staged(spark, base_dir)), (key,))


def _daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measures per date, stored once for reports that read them in several branches."""
    return _reused(spark, _sales_by(spark, base_dir, "sale_date"))


def _dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.build_dim_date(_sales_by(spark, base_dir, "sale_date"))


def _reused(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a result that several branches of one plan read.

    Catalyst prunes each branch differently (the calendar needs only the
    dates, a KPI needs the measures), so the branches would otherwise
    re-read and re-parse the raw feeds once each.  The result is written
    once as Parquet in the shared folder and read back: one job, it
    survives executor loss, cuts the lineage, and later scans still prune
    columns.
    """
    path = f"{job_folder(spark, 'reuse')}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _shared_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return _reused(spark, _fact(spark, base_dir))


def _shared_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _reused(spark, _dim_date(spark, base_dir))


def _calendar(fact: DataFrame) -> DataFrame:
    return dims.extend_calendar(dims.build_dim_date(fact))


def source_id(base_dir: str) -> str:
    """A short name for a folder of tables, for places that every run finds again."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]


def table_folder(spark: SparkSession, base_dir: str, table: str) -> str:
    """Where the jobs store a table built from ``base_dir``: the same place in every run."""
    return f"{job_folder(spark, 'tables', source_id(base_dir))}/{table}"


def stored_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A table as the last complete run stored it."""
    return read_stored(spark, table_folder(spark, base_dir, table))


def _stored(df: DataFrame, base_dir: str, table: str) -> DataFrame:
    return replace_stored(df, table_folder(df.sparkSession, base_dir, table))


# --- staging ------------------------------------------------------------------


def scan_marketplace_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace feed as text, missing-value tokens as NULL."""
    return feeds.scan_marketplace_feed(_raw(spark, base_dir, feeds.MARKETPLACE))


def stage_marketplace_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace feed staged with the repair rules. Stored, replacing the previous table."""
    return _stored(staging_table(stage_marketplace(_raw(spark, base_dir, feeds.MARKETPLACE), REPAIR)), base_dir, "stg_marketplace")


def stage_csv_exports(spark: SparkSession, folder: str, line_breaks: bool = True) -> DataFrame:
    """Both sales feeds staged with the repair rules from the CSV exports in ``folder``.

    The exports are named after the tables plus ``.csv`` and keep the reports'
    own headers.  Each feed's staging table is stored, replacing the previous one.
    Without ``line_breaks`` in cells, large files are split among many tasks.
    """
    marketplace = feeds.read_sales_export(spark, f"{folder}/{feeds.MARKETPLACE}.csv", line_breaks)
    international = feeds.read_sales_export(spark, f"{folder}/{feeds.INTERNATIONAL}.csv", line_breaks)
    return union_channels(
        _stored(staging_table(stage_marketplace(marketplace, REPAIR)), folder, "stg_marketplace"),
        _stored(staging_table(stage_international(international, REPAIR)), folder, "stg_international"),
    )


def profile_csv_folder(spark: SparkSession, folder: str, line_breaks: bool = True) -> DataFrame:
    """Rows, columns and column names, as written, of every CSV export in a folder, whole files or folders of parts.

    Only exports with line breaks in their cells are read by one task per file.
    """
    names = [n for n in names_in(spark, folder) if n.lower().endswith(".csv")]
    paths = {n: f"{folder}/{n}" for n in names}
    exports = {n: feeds.read_csv_feed(spark, p, line_breaks and feeds.may_have_line_breaks(spark, p)) for n, p in paths.items()}
    if not exports:
        return spark.createDataFrame([], "file string, n_rows bigint, n_cols int, columns array<string>")
    headers = {n: feeds.csv_header(spark, p) for n, p in paths.items()}
    return feeds.source_profile(exports, headers).withColumnRenamed("source", "file").orderBy("file")


def stage_marketplace_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace feed staged with the basic rules (status case kept). Stored, replacing the previous table."""
    return _stored(staging_table(stage_marketplace(_raw(spark, base_dir, feeds.MARKETPLACE), BASIC)), base_dir, "stg_marketplace_basic")


def stage_international_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wholesale export staged with field-by-field repair of shifted rows. Stored, replacing the previous table."""
    return _stored(staging_table(stage_international(_raw(spark, base_dir, feeds.INTERNATIONAL), REPAIR)), base_dir, "stg_international")


def stage_international_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wholesale export staged by direct column mapping. Stored, replacing the previous table."""
    return _stored(staging_table(stage_international(_raw(spark, base_dir, feeds.INTERNATIONAL), BASIC)), base_dir, "stg_international_basic")


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines staging cannot fully use, with reasons. Stored, replacing the previous table."""
    return _stored(_quarantine(_raw(spark, base_dir, feeds.MARKETPLACE), _raw(spark, base_dir, feeds.INTERNATIONAL)), base_dir, "quarantined_lines")


# --- fact and dimensions -------------------------------------------------------


def build_sales_fact_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-by-SKU fact from both repaired feeds. Stored with its three reports, replacing the previous tables.

    The reports compare the stored fact's gross and cancelled units with the
    staged lines and tell whether any key occurs twice.
    """
    fact = _stored(_fact(spark, base_dir), base_dir, "sales_fact")
    staged = _staged(spark, base_dir)
    _stored(quality.reconcile_gross_quantity(staged, fact), base_dir, "sales_fact_gross_quantity")
    _stored(quality.reconcile_cancelled_quantity(staged, fact), base_dir, "sales_fact_cancelled_quantity")
    _stored(quality.check_key_unique({"sales_fact": (fact, MART_KEYS["sales_fact"])}), base_dir, "sales_fact_keys")
    return fact


def build_sales_fact_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-by-SKU fact from both basically staged feeds. Stored, replacing the previous table."""
    return _stored(build_sales_fact(_staged(spark, base_dir, BASIC)), base_dir, "sales_fact_basic")


def sales_fact_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact counting each exported line once: re-delivered copies collapse within their feed."""
    m = deduplicate_lines(stage_marketplace(_raw(spark, base_dir, feeds.MARKETPLACE), REPAIR, keep=("line_id",)))
    i = deduplicate_lines(stage_international(_raw(spark, base_dir, feeds.INTERNATIONAL), REPAIR, keep=("line_id",)))
    return build_sales_fact(union_channels(m.drop("line_id"), i.drop("line_id")))


def build_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension: distinct fact dates with year, month, weekday (Monday 0) and weekend flag; gaps kept. Stored, replacing the previous table."""
    return _stored(_dim_date(spark, base_dir), base_dir, "dim_date")


def build_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension: every distinct SKU of the fact. Stored, replacing the previous table."""
    return _stored(dims.build_dim_product(_sales_by(spark, base_dir, "sku")), base_dir, "dim_product")


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date of the date dimension."""
    return dims.date_bounds(_dim_date(spark, base_dir))


def date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day from the first to the last date of the date dimension."""
    return dims.date_spine(_dim_date(spark, base_dir))


def missing_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days inside the calendar's span without sales, oldest first."""
    return dims.missing_dates(_shared_dim_date(spark, base_dir))


def calendar_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension plus the missing days, whose attributes are left empty."""
    return dims.calendar_gap_fill(_shared_dim_date(spark, base_dir))


def calendar_add_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension with the ten extended attribute columns added, typed and empty."""
    return dims.calendar_add_columns(_dim_date(spark, base_dir))


def calendar_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension with the ten extended attributes computed; gaps kept."""
    return dims.calendar_enrich(_dim_date(spark, base_dir))


def extend_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense calendar: every day of the span with all fourteen attributes. Stored, replacing the previous table."""
    return _stored(dims.extend_calendar(_shared_dim_date(spark, base_dir)), base_dir, "dim_date_dense")


# --- KPIs -----------------------------------------------------------------------


def kpi_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net units and revenue per date with sales, in date order."""
    return kpi.kpi_daily(_sales_by(spark, base_dir, "sale_date"))


def sku_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue per SKU over the whole history."""
    return kpi.sku_revenue(_sales_by(spark, base_dir, "sku"))


def kpi_cancel_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-SKU cancellation rates where a zero denominator gives 0 or infinity, by SKU."""
    return kpi.kpi_cancel_rate(_sales_by(spark, base_dir, "sku"))


def kpi_cancel_rate_nullable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-SKU cancellation rates where a zero denominator gives NULL, highest revenue rate first."""
    return kpi.kpi_cancel_rate_nullable(_sales_by(spark, base_dir, "sku"))


def kpi_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net revenue trend, oldest first."""
    return kpi.kpi_monthly(_sales_by(spark, base_dir, "sale_date"))


def kpi_monthly_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net revenue through the date dimension, by year and month."""
    daily = _daily_sales(spark, base_dir)
    return kpi.kpi_monthly_star(daily, dims.build_dim_date(daily))


def kpi_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten SKUs with the highest net revenue, ties broken by SKU."""
    return kpi.kpi_top_products(_sales_by(spark, base_dir, "sku"))


def kpi_top_products_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs in the top ten distinct net-revenue levels, ties kept, with their dense rank."""
    return kpi.kpi_top_products_ranked(_sales_by(spark, base_dir, "sku"))


def kpi_daily_zero_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net units and revenue for every calendar day, zero on days without sales."""
    daily = _daily_sales(spark, base_dir)
    return kpi.kpi_daily_zero_filled(daily, _calendar(daily))


def daily_revenue_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled daily net revenue with ISO weekday number and name."""
    daily = _daily_sales(spark, base_dir)
    return kpi.daily_revenue_by_weekday(daily, _calendar(daily))


def kpi_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, total and number of calendar days per weekday, Monday first."""
    daily = _daily_sales(spark, base_dir)
    return kpi.kpi_weekday(kpi.daily_revenue_by_weekday(daily, _calendar(daily)))


def kpi_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net units and revenue per calendar quarter, with the days that had sales."""
    return kpi.kpi_quarterly(_sales_by(spark, base_dir, "sale_date"))


def kpi_iso_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net units and revenue per ISO-8601 week, with the week's Monday."""
    return kpi.kpi_iso_week(_sales_by(spark, base_dir, "sale_date"))


def rolling_7day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net revenue and its trailing seven-day sum for every calendar day."""
    daily = _daily_sales(spark, base_dir)
    return kpi.rolling_7day_revenue(daily, _calendar(daily))


def month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net revenue beside the previous calendar month's and the growth in percent."""
    return kpi.month_over_month_growth(_sales_by(spark, base_dir, "sale_date"))


def top_products_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, SKUs in the top ten distinct net-revenue levels, ties kept."""
    return kpi.top_products_per_month(_fact(spark, base_dir))


def sku_first_last_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last sale date, selling days and net units per SKU."""
    return kpi.sku_first_last_sale(_fact(spark, base_dir))


def approx_distinct_skus_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct SKUs sold per month (within a few percent)."""
    return kpi.approx_distinct_skus_per_month(_fact(spark, base_dir))


def fact_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n fact rows by sale date and SKU."""
    return kpi.fact_preview(_fact(spark, base_dir), n)


def kpi_daily_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net units and revenue per sales channel."""
    return kpi.kpi_daily_by_channel(_staged(spark, base_dir, REPAIR))


def channel_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly lines, net revenue and cancelled lines per sales channel."""
    return kpi.channel_monthly_revenue(_staged(spark, base_dir, REPAIR))


def regional_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace net revenue per month and delivery state."""
    return marketplace_reports.regional_revenue(_raw(spark, base_dir, feeds.MARKETPLACE))


def fulfilment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace lines, net revenue and cancelled share per fulfilment type and service level."""
    return marketplace_reports.fulfilment_mix(_raw(spark, base_dir, feeds.MARKETPLACE))


def b2b_monthly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly share of marketplace net revenue from business buyers."""
    return marketplace_reports.b2b_monthly_share(_raw(spark, base_dir, feeds.MARKETPLACE))


def returns_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per SKU: marketplace units and revenue returned or rejected, beside gross units and revenue."""
    return marketplace_reports.returns_by_sku(_raw(spark, base_dir, feeds.MARKETPLACE))


# --- checks ---------------------------------------------------------------------


def _last_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact as stored, built first if no run has done so yet."""
    try:
        return stored_table(spark, base_dir, "sales_fact")
    except FileNotFoundError:
        return _stored(_fact(spark, base_dir), base_dir, "sales_fact")


def reconcile_gross_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """All staged units against the stored fact's gross units."""
    return quality.reconcile_gross_quantity(_staged(spark, base_dir), _last_fact(spark, base_dir))


def reconcile_cancelled_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged cancelled units against the stored fact's cancelled units."""
    return quality.reconcile_cancelled_quantity(_staged(spark, base_dir), _last_fact(spark, base_dir))


def _mart_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    fact = _shared_fact(spark, base_dir)
    return {"sales_fact": fact, "dim_date": dims.build_dim_date(fact), "dim_product": dims.build_dim_product(fact)}


def check_key_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether any declared key occurs twice in the fact and both dimensions."""
    t = _mart_tables(spark, base_dir)
    return quality.check_key_unique({n: (df, MART_KEYS[n]) for n, df in t.items()})


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of every NOT NULL column of the fact and both dimensions."""
    t = _mart_tables(spark, base_dir)
    return quality.check_not_null({n: (df, MART_NOT_NULL[n]) for n, df in t.items()})


def check_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar rows whose stored weekday disagrees with their date."""
    return dims.check_weekday(_dim_date(spark, base_dir))


def reconcile_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each revenue KPI's total against the fact's net revenue, to the cent."""
    fact = _shared_fact(spark, base_dir)
    dim_date = dims.build_dim_date(fact)
    calendar = dims.extend_calendar(dim_date)
    return quality.reconcile_revenue_totals(
        fact,
        {
            "kpi_daily": (kpi.kpi_daily(fact), "total_net_revenue"),
            "kpi_monthly": (kpi.kpi_monthly(fact), "total_net_revenue"),
            "kpi_monthly_star": (kpi.kpi_monthly_star(fact, dim_date), "total_net_revenue"),
            "kpi_daily_zero_filled": (kpi.kpi_daily_zero_filled(fact, calendar), "total_net_revenue"),
            "kpi_weekday": (kpi.kpi_weekday(kpi.daily_revenue_by_weekday(fact, calendar)), "total_revenue"),
            "sku_revenue": (kpi.sku_revenue(fact), "total_net_revenue"),
        },
    )


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of both feeds, both staging tables, the fact and both dimensions."""
    m = _raw(spark, base_dir, feeds.MARKETPLACE)
    i = _raw(spark, base_dir, feeds.INTERNATIONAL)
    stg_m = stage_marketplace(m, REPAIR)
    stg_i = stage_international(i, REPAIR)
    fact = _reused(spark, build_sales_fact(union_channels(stg_m, stg_i)))
    return quality.row_counts(
        {
            "marketplace_orders": m,
            "international_orders": i,
            "stg_marketplace": stg_m,
            "stg_international": stg_i,
            "sales_fact": fact,
            "dim_date": dims.build_dim_date(fact),
            "dim_product": dims.build_dim_product(fact),
        }
    )


def raw_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """True NULLs and missing-value tokens per column of both raw feeds."""
    return feeds.raw_null_profile(
        {n: _raw(spark, base_dir, n) for n in (feeds.MARKETPLACE, feeds.INTERNATIONAL)}
    )


def source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, column count and column names of every raw source."""
    return feeds.source_profile({n: _raw(spark, base_dir, n) for n in feeds.RAW_SOURCES})


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw marketplace status spelling with its count and both normalisations."""
    return feed_reports.status_breakdown(_raw(spark, base_dir, feeds.MARKETPLACE))


def late_arrivals_report(spark: SparkSession, base_dir: str, max_delay_days: int = DEFAULT_MAX_DELAY_DAYS) -> DataFrame:
    """Per feed and arrival day: lines, lines later than the allowed delay, oldest late sale date."""
    return feed_reports.late_arrivals_report(
        _raw(spark, base_dir, feeds.MARKETPLACE), _raw(spark, base_dir, feeds.INTERNATIONAL), max_delay_days
    )


# --- products and side sheets ----------------------------------------------------


def unknown_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold SKUs absent from the stock report and every price sheet."""
    return products.unknown_skus(
        _fact(spark, base_dir), _raw(spark, base_dir, feeds.STOCK_REPORT), _raw(spark, base_dir, feeds.SKU_PRICES)
    )


def sku_stock_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock on hand beside net units sold for every stocked or sold SKU."""
    return products.sku_stock_cover(_sales_by(spark, base_dir, "sku"), _raw(spark, base_dir, feeds.STOCK_REPORT))


def stock_days_of_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of cover per stocked SKU from the stock snapshot and the 30 days of net sales before it."""
    return products.stock_days_of_cover(_fact(spark, base_dir), _raw(spark, base_dir, feeds.STOCK_REPORT))


def realized_price_vs_mrp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realised net unit price of each SKU against its latest list price."""
    return products.realized_price_vs_mrp(_sales_by(spark, base_dir, "sku"), _raw(spark, base_dir, feeds.SKU_PRICES))


def sku_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue of each SKU less the cost of the units sold, at the cost sheet's transfer prices."""
    return products.sku_margin(_sales_by(spark, base_dir, "sku"), _raw(spark, base_dir, feeds.SKU_PRICES))


def price_sheet_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs whose list price changed between the two price sheets."""
    return products.price_sheet_changes(_raw(spark, base_dir, feeds.SKU_PRICES))


def expense_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Petty-cash totals checked against the totals stated on the sheet."""
    return ledgers.expense_totals(_raw(spark, base_dir, feeds.EXPENSE_SHEET))


def logistics_rate_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """The providers' rate charts as numbers with their units, one row per charge."""
    return ledgers.logistics_rate_card(_raw(spark, base_dir, feeds.LOGISTICS_RATES))


# --- publishing, incremental and streaming jobs -------------------------------------


def _kpi_folder(spark: SparkSession, base_dir: str) -> str:
    return job_folder(spark, "kpi_files", source_id(base_dir))


def _mart_folder(spark: SparkSession) -> str:
    """The one place of the mart's files: a new session without a metastore finds them there."""
    return job_folder(spark, "mart", "tables")


def build_kpi_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the four KPI CSV outputs, replacing those of earlier runs; rows written per KPI."""
    return publish.build_kpi_files(_shared_fact(spark, base_dir), _kpi_folder(spark, base_dir))


def load_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the fact and dimensions and replace the contents of the three mart tables."""
    fact = _shared_fact(spark, base_dir)
    return publish.load_mart(fact, dims.build_dim_date(fact), dims.build_dim_product(fact), location=_mart_folder(spark))


def refresh_sales_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh of staging, fact, dimensions, KPI files, mart and calendar; rows per output.

    A run that was stopped goes on where it was, unless the feeds have changed
    since.  Each run has a folder of its own, whose report is written last.
    """
    runs = job_folder(spark, "refresh", source_id(base_dir))
    stamp = content_stamp(spark, [feeds.table_path(base_dir, n) for n in (feeds.MARKETPLACE, feeds.INTERNATIONAL)])
    last = names_in(spark, runs)[-1] if path_exists(spark, runs) else ""
    stopped = last.endswith(stamp) and not is_complete(spark, f"{runs}/{last}/report")
    out = f"{runs}/{last if stopped else f'{time.time_ns():020d}-{stamp}'}"
    report = publish.refresh_sales_mart(
        spark, _raw(spark, base_dir, feeds.MARKETPLACE), _raw(spark, base_dir, feeds.INTERNATIONAL), out,
        kpi_dir=_kpi_folder(spark, base_dir), mart_dir=_mart_folder(spark))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.schema(report.schema).parquet(f"{out}/report")


def incremental_fact_upsert(spark: SparkSession, base_dir: str, batches: int = 3) -> DataFrame:
    """Merge lines that arrived since the last run into the stored fact, in arrival-ordered batches; return that fact.

    The batch cut-offs are arrival-time quantiles, so each merge takes a
    comparable share of lines and later batches carry late lines into old
    months.
    """
    state = job_folder(spark, "incremental_fact", source_id(base_dir))
    m = _raw(spark, base_dir, feeds.MARKETPLACE)
    i = _raw(spark, base_dir, feeds.INTERNATIONAL)
    arrivals = m.select("ingested_at").unionByName(i.select("ingested_at"))
    probs = [k / batches for k in range(1, batches)]
    cuts = arrivals.agg(
        F.percentile_approx(F.unix_micros("ingested_at"), probs).alias("q"), F.max("ingested_at").alias("hi")
    ).first()
    for micros in cuts.q or []:
        cut = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t")).first().t
        incremental.merge_new_lines(spark, m, i, state, up_to=cut)
    incremental.merge_new_lines(spark, m, i, state, up_to=cuts.hi)
    return incremental.stored_fact(spark, state)


def stream_marketplace_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily marketplace stream from its saved progress until caught up; return the published table."""
    out = job_folder(spark, "stream_marketplace_daily", source_id(base_dir))
    query = start_marketplace_daily(
        spark, feeds.table_path(base_dir, feeds.MARKETPLACE), f"{out}/checkpoint", f"{out}/daily"
    )
    query.awaitTermination()
    return published_daily(spark, f"{out}/daily")
