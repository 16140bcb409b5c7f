"""The fact, dimensions and KPIs on hand-made staged lines (values invented for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from bazaarflow.operators import dimensions as dims
from bazaarflow.operators import kpi
from bazaarflow.operators.fact import build_sales_fact, deduplicate_lines
from bazaarflow.operators.staging import REPAIR, stage_marketplace, union_channels

STAGED = ("sale_date date, sku string, quantity long, revenue_local decimal(18,2), currency string, status string, "
          "channel string")
d = dt.date


def _staged(spark, rows):
    return spark.createDataFrame(rows, STAGED)


def test_fact_sums_gross_cancelled_net(spark):
    from decimal import Decimal as D
    rows = [
        (d(2022, 4, 30), "AB-1", 2, D("1200.50"), "INR", "SHIPPED", "amazon"),
        (d(2022, 4, 30), "AB-1", 1, D("600.00"), "INR", "CANCELLED", "amazon"),
        (d(2022, 5, 2), "CD-2", 0, None, "UNKNOWN", "UNKNOWN", "amazon"),
        (None, "EF-3", 2, D("10.00"), "INR", "SHIPPED", "amazon"),
        (d(1995, 6, 5), None, 1000, None, "INR", "SHIPPED", "amazon"),
        (d(2022, 5, 2), "NA", 5, D("5.00"), "INR", "SHIPPED", "amazon"),
        (d(2022, 5, 2), "", 5, D("5.00"), "INR", "SHIPPED", "amazon"),
        (d(2022, 4, 30), "AB-1", 3, D("0.10"), "UNKNOWN", "UNKNOWN", "international"),
    ]
    fact = build_sales_fact(_staged(spark, rows))
    got = sorted(tuple(r) for r in fact.collect())
    assert got == [
        (d(2022, 4, 30), "AB-1", 6, 1800.60, 1, 600.0, 5, 1200.60),
        (d(2022, 5, 2), "CD-2", 0, 0.0, 0, 0.0, 0, 0.0),
    ]


def test_basic_status_case_is_not_a_cancellation(spark):
    raw = spark.createDataFrame(
        [("04-30-22", "ab-1", "1", "600", "INR", "Cancelled"), ("04-30-22", "ab-1", "2", "10", "INR", " CANCELLED")],
        "date string, sku string, qty string, amount string, currency string, status string",
    )
    basic = build_sales_fact(stage_marketplace(raw, "basic")).first()
    repair = build_sales_fact(stage_marketplace(raw, REPAIR)).first()
    assert (basic.cancelled_quantity, repair.cancelled_quantity) == (2, 3)


def test_deduplicated_lines_count_once_per_feed(spark):
    raw = spark.createDataFrame(
        [(1, "04-30-22", "ab-1", "1", "10"), (1, "04-30-22", "ab-1", "1", "10"), (2, "04-30-22", "ab-1", "2", "20")],
        "line_id long, date string, sku string, qty string, amount string",
    ).selectExpr("*", "'INR' AS currency", "'Shipped' AS status")
    staged = stage_marketplace(raw, REPAIR, keep=("line_id",))
    full = build_sales_fact(staged.drop("line_id")).first()
    once = build_sales_fact(deduplicate_lines(staged).drop("line_id")).first()
    assert (full.gross_quantity, once.gross_quantity) == (4, 3)


def _fact_of(spark, sku_revenue):
    from decimal import Decimal as D
    rows = [(d(2024, 1, 1), s, 1, D(str(r)), "INR", "SHIPPED", "amazon") for s, r in sku_revenue]
    return build_sales_fact(_staged(spark, rows))


def test_top_ten_cuts_ties_but_ranked_keeps_them(spark):
    revs = [100, 100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 5]
    fact = _fact_of(spark, [(f"S{i:02d}", r) for i, r in enumerate(revs)])
    top = [r.total_revenue_local for r in kpi.kpi_top_products(fact).collect()]
    ranked = kpi.kpi_top_products_ranked(fact).collect()
    assert len(top) == 10 and top[-1] == 20
    assert len(ranked) == 11 and ranked[-1].total_net_revenue == 10 and ranked[-1].rnk == 10
    assert [r.sku for r in kpi.kpi_top_products(fact).collect()][:2] == ["S00", "S01"]


def test_offsetting_lines_give_infinity_or_null(spark):
    from decimal import Decimal as D
    rows = [
        (d(2024, 1, 1), "Z-1", 2, D("0"), "INR", "CANCELLED", "amazon"),
        (d(2024, 1, 1), "Z-1", -2, D("0"), "INR", "SHIPPED", "amazon"),
        (d(2024, 1, 1), "Y-1", 0, None, "INR", "SHIPPED", "amazon"),
    ]
    fact = build_sales_fact(_staged(spark, rows))
    a = {r.sku: r for r in kpi.kpi_cancel_rate(fact).collect()}
    b = {r.sku: r for r in kpi.kpi_cancel_rate_nullable(fact).collect()}
    assert math.isinf(a["Z-1"].cancel_rate_qty) and a["Z-1"].cancel_rate_qty > 0
    assert a["Y-1"].cancel_rate_qty == 0.0 and a["Y-1"].cancel_rate_revenue == 0.0
    assert b["Z-1"].cancel_rate_qty is None and b["Y-1"].cancel_rate_revenue is None


def test_calendar_attributes(spark):
    days = [d(2021, 12, 31), d(2022, 1, 1), d(2021, 1, 3), d(2024, 2, 29), d(2024, 12, 30)]
    dim = dims.build_dim_date(spark.createDataFrame([(x,) for x in days], "sale_date date"))
    got = {r.sale_date: r for r in dims.calendar_enrich(dim).collect()}
    expect = {
        d(2021, 12, 31): (4, False, "Q4", 2021, 52, 5, "Fri", False, True),
        d(2022, 1, 1): (5, True, "Q1", 2021, 52, 6, "Sat", True, False),
        d(2021, 1, 3): (6, True, "Q1", 2020, 53, 7, "Sun", False, False),
        d(2024, 2, 29): (3, False, "Q1", 2024, 9, 4, "Thu", False, True),
        d(2024, 12, 30): (0, False, "Q4", 2025, 1, 1, "Mon", False, False),
    }
    for day, e in expect.items():
        r = got[day]
        assert (r.weekday, r.is_weekend, r.quarter_label, r.iso_year, r.iso_week, r.iso_dow, r.dow_name,
                r.is_month_start, r.is_month_end) == e


def test_calendar_fill_is_dense_and_idempotent(spark):
    dim = dims.build_dim_date(spark.createDataFrame([(d(2022, 4, 30),), (d(2022, 5, 2),)], "sale_date date"))
    assert [r.missing_date for r in dims.missing_dates(dim).collect()] == [d(2022, 5, 1)]
    filled = dims.calendar_gap_fill(dim)
    assert filled.count() == 3 and dims.calendar_gap_fill(filled).count() == 3
    dense = dims.extend_calendar(dim)
    again = dims.extend_calendar(dense)
    assert sorted(tuple(r) for r in dense.collect()) == sorted(tuple(r) for r in again.collect())
    assert all(v is not None for r in dense.collect() for v in r)


def test_empty_inputs_keep_schemas(spark):
    empty = spark.createDataFrame([], STAGED)
    fact = build_sales_fact(empty)
    dim = dims.build_dim_date(fact)
    assert fact.count() == 0 and dims.date_spine(dim).count() == 0 and dims.extend_calendar(dim).count() == 0
    assert dims.date_bounds(dim).first() == (None, None)
    assert kpi.kpi_daily(fact).columns == ["sale_date", "total_net_quantity", "total_net_revenue"]


def test_revenue_totals_agree_and_zero_fill(spark):
    from decimal import Decimal as D
    rows = [(d(2022, 4, 30), "A", 1, D("10.10"), "INR", "SHIPPED", "amazon"),
            (d(2022, 5, 2), "B", 2, D("0.20"), "INR", "SHIPPED", "amazon"),
            (d(2022, 5, 2), "B", 1, D("0.05"), "INR", "CANCELLED", "amazon")]
    fact = build_sales_fact(union_channels(_staged(spark, rows[:1]), _staged(spark, rows[1:])))
    cal = dims.extend_calendar(dims.build_dim_date(fact))
    zero = {r.sale_date: r.total_net_revenue for r in kpi.kpi_daily_zero_filled(fact, cal).collect()}
    assert zero == {d(2022, 4, 30): 10.10, d(2022, 5, 1): 0.0, d(2022, 5, 2): 0.20}
    week = kpi.kpi_weekday(kpi.daily_revenue_by_weekday(fact, cal)).collect()
    assert sum(r.num_days for r in week) == 3
    assert round(sum(r.total_revenue for r in week), 2) == 10.30
    roll = [r.rolling_7day_net_revenue for r in kpi.rolling_7day_revenue(fact, cal).orderBy("sale_date").collect()]
    assert [round(x, 2) for x in roll] == [10.10, 10.10, 10.30]


def test_approx_distinct_skus_within_five_percent(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from bazaarflow.functions.calendar import year_month
    from bazaarflow.plans import jobs

    folder = os.path.join(data_root, "sf0.01")
    fact = jobs.build_sales_fact_repair(spark, folder)
    exact = {r[0]: r[1] for r in fact.groupBy(year_month("sale_date")).agg(F.countDistinct("sku")).collect()}
    approx = {r.year_month: r.approx_distinct_skus for r in kpi.approx_distinct_skus_per_month(fact).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
