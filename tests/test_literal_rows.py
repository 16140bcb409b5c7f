"""Reports on a few hand-made rows, with every expected row written out."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaarflow.operators import dimensions, kpi, ledgers, quality

FACT = ("sale_date date, sku string, gross_quantity long, gross_revenue_local double, cancelled_quantity long, cancelled_revenue_local double, "
        "net_quantity long, net_revenue_local double")


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def fact(spark):
    """Three days around New Year, a month without sales, and a cancelled sale."""
    rows = [("2023-12-31", "A", 2, 20.10, 0, 0.0), ("2024-01-01", "A", 1, 10.05, 1, 10.05), ("2024-01-01", "B", 3, 30.0, 1, 5.0), ("2024-03-04", "B", 4, 50.0, 0, 0.0)]
    return spark.createDataFrame([(day(d), s, g, r, c, x, g - c, r - x) for d, s, g, r, c, x in rows], FACT)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_daily_and_per_product(fact):
    assert rows(kpi.kpi_daily(fact)) == [(day("2023-12-31"), 2, 20.1), (day("2024-01-01"), 2, 25.0), (day("2024-03-04"), 4, 50.0)]
    assert sorted(rows(kpi.sku_revenue(fact))) == [("A", 20.1), ("B", 75.0)]
    assert sorted(rows(kpi.sku_first_last_sale(fact))) == [("A", day("2023-12-31"), day("2024-01-01"), 2, 2), ("B", day("2024-01-01"), day("2024-03-04"), 2, 6)]


def test_months_and_quarters(fact):
    assert rows(kpi.kpi_monthly(fact)) == [("2023-12", 20.1), ("2024-01", 25.0), ("2024-03", 50.0)]
    star = kpi.kpi_monthly_star(fact, dimensions.build_dim_date(fact))
    assert star.columns == ["year", "month", "total_net_revenue"]
    assert rows(star) == [(2023, 12, 20.1), (2024, 1, 25.0), (2024, 3, 50.0)]
    assert sorted(rows(kpi.kpi_quarterly(fact))) == [(2023, 4, "Q4", 2, 20.1, 1), (2024, 1, "Q1", 6, 75.0, 2)]


def test_growth_needs_the_month_before(fact):
    grown = {r[0]: r[1:] for r in rows(kpi.month_over_month_growth(fact))}
    assert grown["2023-12"] == (20.1, None, None) and grown["2024-03"] == (50.0, None, None)  # no sales in February
    assert grown["2024-01"][:2] == (25.0, 20.1) and grown["2024-01"][2] == pytest.approx(100 * 4.9 / 20.1)


def test_iso_weeks_around_new_year(fact):
    """31 December 2023 is a Sunday, so it closes week 52; the next day opens week 1."""
    assert sorted(rows(kpi.kpi_iso_week(fact))) == [
        (2023, 52, day("2023-12-25"), 2, 20.1), (2024, 1, day("2024-01-01"), 2, 25.0), (2024, 10, day("2024-03-04"), 4, 50.0)]


def test_top_products_per_month(fact):
    assert sorted(rows(kpi.top_products_per_month(fact, 1))) == [("2023-12", "A", 20.1, 1), ("2024-01", "B", 25.0, 1), ("2024-03", "B", 50.0, 1)]


def test_preview_counts_and_columns(fact):
    assert [r[:2] for r in rows(kpi.fact_preview(fact, 3))] == [(day("2023-12-31"), "A"), (day("2024-01-01"), "A"), (day("2024-01-01"), "B")]
    assert sorted(rows(quality.row_counts({"fact": fact, "twice": fact.union(fact)}))) == [("fact", 4), ("twice", 8)]
    added = dimensions.calendar_add_columns(dimensions.build_dim_date(fact))
    assert added.columns[5:] == ["day", "year_month", "quarter", "quarter_label", "iso_year", "iso_week", "iso_dow", "dow_name", "is_month_start", "is_month_end"]
    assert sorted(rows(added))[0] == (day("2023-12-31"), 2023, 12, 6, True, *[None] * 10)


def test_expense_totals(spark):
    """Made-up ledger: an unreadable amount counts as nothing, and amounts are added before they are rounded."""
    sheet = [(0, "Particular", "Amount", "Particular", "Amount"), (1, "06-01-24", "1,000.005", "Bags, large", "200"), (2, "06-02-24", "0.005", "Tape", "ask Mira"),
             (3, None, None, "Ink", "50.5"), (4, "Total", "1000.01", None, "999")]
    table = spark.createDataFrame(sheet, "row_no long, received_on string, received_amount string, expense_item string, expense_amount string")
    assert rows(ledgers.expense_totals(table)) == [(1000.01, 250.5, 749.51, 1000.01, 999.0, True, False)]
