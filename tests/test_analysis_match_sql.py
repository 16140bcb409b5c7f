"""Reports on orders, products and customers against their SQL, on the smallest table set and on the odd one."""

from __future__ import annotations

import os

import pytest

from bazaarflow.operators import analysis_sql as sql
from bazaarflow.plans import analysis

from helpers import assert_same_rows, duck_over

CASES = {
    "build_order_fact": sql.ORDER_FACT_SQL,
    "products_bought_together": sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "promotion_performance": sql.PROMOTION_PERFORMANCE_SQL,
    "build_product_master": sql.PRODUCT_MASTER_SQL,
    "category_sales_cube": sql.CATEGORY_SALES_CUBE_SQL,
    "reconcile_stock_movement": sql.STOCK_MOVEMENT_SQL,
    "find_implausible_prices": sql.IMPLAUSIBLE_PRICES_SQL,
    "segment_wholesale_customers": sql.WHOLESALE_SEGMENTS_SQL,
}


@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, data_root, job):
    for folder in (os.path.join(data_root, name) for name in ("sf0.001", "odd")):
        if os.path.isdir(folder):
            assert_same_rows(getattr(analysis, job)(spark, folder), duck_over(folder), CASES[job])
