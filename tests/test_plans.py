"""Physical plans: no Python in the hot path, pruned scans, partial aggregation, bounded top-n."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bazaarflow.plans import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


@pytest.mark.parametrize("job", ["build_sales_fact_repair", "kpi_daily", "quarantine_bad_lines", "kpi_cancel_rate",
                                 "sales_fact_deduplicated", "late_arrivals_report", "logistics_rate_card"])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(getattr(jobs, job)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_scan_reads_only_needed_columns_and_aggregates_map_side(spark, small_dir):
    plan = _plan(jobs.sku_revenue(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "marketplace_orders" in line]
    assert scans and all("ship_city" not in s and "promotion_ids" not in s for s in scans)
    assert "partial_sum" in plan


def test_top_products_is_a_bounded_top_n(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.kpi_top_products(spark, small_dir))
    ranked = _plan(jobs.kpi_top_products_ranked(spark, small_dir))
    assert "WindowGroupLimit" in ranked


@pytest.mark.parametrize("job", ["kpi_daily", "sku_revenue", "kpi_cancel_rate", "kpi_monthly", "kpi_top_products", "date_bounds",
                                 "sku_margin"])
def test_reports_group_staged_lines_by_their_own_key(spark, small_dir, job):
    plan = _plan(getattr(jobs, job)(spark, small_dir))
    assert not re.search(r"hashpartitioning\(sale_date#\d+, sku#", plan)


def test_repeated_lines_are_found_without_sorting(spark, small_dir):
    assert "SortAggregate" not in _plan(jobs.sales_fact_deduplicated(spark, small_dir))
