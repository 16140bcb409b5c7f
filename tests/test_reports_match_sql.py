"""Every job with a SQL statement of its result matches it, on the smallest table set and on the odd one."""

from __future__ import annotations

import os

import pytest

from bazaarflow.operators import reference_sql as sql
from bazaarflow.plans import jobs

from helpers import assert_same_rows, duck_over

CASES = {
    "scan_marketplace_feed": sql.SCAN_MARKETPLACE_FEED_SQL,
    "stage_marketplace_repair": sql.STAGE_MARKETPLACE_REPAIR_SQL,
    "stage_marketplace_basic": sql.STAGE_MARKETPLACE_BASIC_SQL,
    "stage_international_repair": sql.STAGE_INTERNATIONAL_REPAIR_SQL,
    "stage_international_basic": sql.STAGE_INTERNATIONAL_BASIC_SQL,
    "quarantine_bad_lines": sql.QUARANTINE_BAD_LINES_SQL,
    "build_sales_fact_repair": sql.SALES_FACT_SQL,
    "build_sales_fact_basic": sql.SALES_FACT_BASIC_SQL,
    "sales_fact_deduplicated": sql.SALES_FACT_DEDUPLICATED_SQL,
    "build_dim_date": sql.DIM_DATE_SQL,
    "build_dim_product": sql.DIM_PRODUCT_SQL,
    "date_bounds": sql.DATE_BOUNDS_SQL,
    "missing_dates": sql.MISSING_DATES_SQL,
    "calendar_gap_fill": sql.CALENDAR_GAP_FILL_SQL,
    "calendar_add_columns": sql.CALENDAR_ADD_COLUMNS_SQL,
    "extend_calendar": sql.EXTEND_CALENDAR_SQL,
    "kpi_daily": sql.KPI_DAILY_SQL,
    "kpi_cancel_rate": sql.KPI_CANCEL_RATE_SQL,
    "kpi_cancel_rate_nullable": sql.KPI_CANCEL_RATE_NULLABLE_SQL,
    "kpi_monthly_star": sql.KPI_MONTHLY_STAR_SQL,
    "kpi_top_products": sql.KPI_TOP_PRODUCTS_SQL,
    "kpi_top_products_ranked": sql.KPI_TOP_PRODUCTS_RANKED_SQL,
    "kpi_weekday": sql.KPI_WEEKDAY_SQL,
    "kpi_iso_week": sql.KPI_ISO_WEEK_SQL,
    "rolling_7day_revenue": sql.ROLLING_7DAY_REVENUE_SQL,
    "month_over_month_growth": sql.MONTH_OVER_MONTH_GROWTH_SQL,
    "top_products_per_month": sql.TOP_PRODUCTS_PER_MONTH_SQL,
    "kpi_daily_by_channel": sql.KPI_DAILY_BY_CHANNEL_SQL,
    "channel_monthly_revenue": sql.CHANNEL_MONTHLY_REVENUE_SQL,
    "regional_revenue": sql.REGIONAL_REVENUE_SQL,
    "fulfilment_mix": sql.FULFILMENT_MIX_SQL,
    "b2b_monthly_share": sql.B2B_MONTHLY_SHARE_SQL,
    "returns_by_sku": sql.RETURNS_BY_SKU_SQL,
    "reconcile_gross_quantity": sql.RECONCILE_GROSS_QUANTITY_SQL,
    "reconcile_revenue_totals": sql.RECONCILE_REVENUE_TOTALS_SQL,
    "check_not_null": sql.CHECK_NOT_NULL_SQL,
    "table_row_counts": sql.TABLE_ROW_COUNTS_SQL,
    "raw_null_profile": sql.RAW_NULL_PROFILE_SQL,
    "source_profile": sql.SOURCE_PROFILE_SQL,
    "status_breakdown": sql.STATUS_BREAKDOWN_SQL,
    "late_arrivals_report": sql.LATE_ARRIVALS_14_DAYS_SQL,
    "unknown_skus": sql.UNKNOWN_SKUS_SQL,
    "sku_stock_cover": sql.SKU_STOCK_COVER_SQL,
    "stock_days_of_cover": sql.STOCK_DAYS_OF_COVER_SQL,
    "realized_price_vs_mrp": sql.REALIZED_PRICE_VS_MRP_SQL,
    "price_sheet_changes": sql.PRICE_SHEET_CHANGES_SQL,
    "expense_totals": sql.EXPENSE_TOTALS_SQL,
    "logistics_rate_card": sql.LOGISTICS_RATE_CARD_SQL,
}


def _folders(root: str) -> list[str]:
    return [f for f in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(f)]


@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, data_root, job):
    for folder in _folders(data_root):
        assert_same_rows(getattr(jobs, job)(spark, folder), duck_over(folder), CASES[job])
