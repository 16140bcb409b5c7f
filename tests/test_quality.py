"""Each check reports planted damage and stays quiet on a correct build (rows invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from bazaarflow.operators import dimensions as dims
from bazaarflow.operators import quality
from bazaarflow.operators.fact import build_sales_fact

STAGED = ("sale_date date, sku string, quantity long, revenue_local decimal(18,2), currency string, status string, "
          "channel string")
d = dt.date

ROWS = [
    (d(2022, 4, 30), "AB-1", 2, D("10.00"), "INR", "SHIPPED", "amazon"),
    (d(2022, 4, 30), "AB-1", 1, D("5.00"), "INR", "CANCELLED", "amazon"),
    (d(2022, 5, 2), "CD-2", 4, D("8.00"), "INR", "SHIPPED", "amazon"),
    (None, "EF-3", 7, D("1.00"), "INR", "SHIPPED", "amazon"),
]


def _setup(spark):
    staged = spark.createDataFrame(ROWS, STAGED)
    return staged, build_sales_fact(staged)


def test_reconciliations_expose_lost_and_removed_quantity(spark):
    staged, fact = _setup(spark)
    g = quality.reconcile_gross_quantity(staged, fact).first()
    assert (g.staging_total, g.fact_total, g.is_match) == (14, 7, False)
    c = quality.reconcile_cancelled_quantity(staged, fact).first()
    assert (c.staging_total, c.fact_total, c.is_match) == (1, 1, True)
    damaged = fact.where(F.col("cancelled_quantity") == 0)
    assert not quality.reconcile_cancelled_quantity(staged, damaged).first().is_match


def test_weekday_check_finds_shifted_day(spark):
    _, fact = _setup(spark)
    dim = dims.build_dim_date(fact)
    assert dims.check_weekday(dim).count() == 0
    shifted = dim.withColumn("weekday", F.when(F.col("sale_date") == d(2022, 5, 2), 3).otherwise(F.col("weekday")))
    bad = dims.check_weekday(shifted).collect()
    assert [(r.sale_date, r.weekday, r.computed_weekday) for r in bad] == [(d(2022, 5, 2), 3, 0)]
    nulled = dim.withColumn("weekday", F.lit(None).cast("int"))
    assert dims.check_weekday(nulled).count() == 0


def test_revenue_reconciliation_and_row_counts(spark):
    from bazaarflow.operators import kpi

    _, fact = _setup(spark)
    res = quality.reconcile_revenue_totals(
        fact, {"kpi_daily": (kpi.kpi_daily(fact), "total_net_revenue"),
               "broken": (kpi.kpi_daily(fact).limit(1), "total_net_revenue")})
    got = {r.kpi: (r.total_net_revenue, r.matches_fact) for r in res.collect()}
    assert got["kpi_daily"] == (18.0, True) and got["broken"][1] is False
    counts = {r.table_name: r.row_count for r in quality.row_counts({"f": fact, "e": fact.limit(0)}).collect()}
    assert counts == {"f": 2, "e": 0}
