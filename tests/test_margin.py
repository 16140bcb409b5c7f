"""Margin per SKU on hand-made sales and price sheets."""

from __future__ import annotations

from bazaarflow.operators.products import sku_margin


def test_margin_uses_the_last_cost_row_and_stays_null_without_a_cost(spark):
    sales = spark.createDataFrame(
        [("A", 2, 300.0), ("A", 1, 100.0), ("B", 1, 50.0), ("C", 0, 0.0), ("D", 1, 10.0)],
        "sku string, net_quantity long, net_revenue_local double")
    prices = spark.createDataFrame(
        [(1, "2023-03", "A", "90"), (2, "2023-03", " a ", "1,00.0"), (3, "2024-05", "A", "7"), (4, "2023-03", "B", "60"),
         (5, "2023-03", "C", "5"), (6, "2023-03", "D", "Nan")],
        "price_row long, sheet string, sku string, transfer_price string")
    assert sorted(map(tuple, sku_margin(sales, prices).collect())) == [
        ("A", 3, 400.0, 100.0, 300.0, 100.0, 25.0),
        ("B", 1, 50.0, 60.0, 60.0, -10.0, -20.0),
        ("C", 0, 0.0, 5.0, 0.0, 0.0, None),
        ("D", 1, 10.0, None, None, None, None),
    ]
