"""Staging rules on hand-made feed lines (values invented for the tests)."""

from __future__ import annotations

import datetime as dt

from bazaarflow.operators.staging import (
    BASIC,
    REPAIR,
    quarantine_bad_lines,
    stage_international,
    stage_marketplace,
    staging_table,
)

MARKET_SCHEMA = "line_id long, date string, sku string, qty string, amount string, currency string, status string"
INTL_SCHEMA = ("line_id long, date string, months string, style string, sku string, size string, pcs string, "
               "rate string, gross_amt string")

MARKET_ROWS = [
    (1, "04-30-22", " ab-1 ", "2", "1,200.50", "inr", "Shipped"),
    (2, "4-30-22", "AB-1", "1.00", "600", "INR", "Cancelled"),
    (3, "05-02-22", "cd-2", "x", None, None, None),
    (4, "02-30-22", "ef-3", "2.9", "10", "INR", "Shipped"),
    (5, "06-05-95", None, "1,000", "5d", "INR", "Shipped"),
    (6, "TBD", "NA", "many", "INR 499", "#N/A", " CANCELLED"),
]

INTL_ROWS = [
    (1, "06-05-21", "Jun-21", "s1", "s1-l", "L", "2.00", "300", "600"),
    (2, "Some Buyer", "06-06-21", "s2", None, "3", None, "900", None),
    (3, "Some Buyer", "06-07-21", "s3", "s3-m", "2", "450", "900", "7"),
    (4, "06-08-21", "Jun-21", "s4", "s4-s", "S", "2", "600", "1,200"),
    (5, "06-09-21", "Jun-21", "s5", "s5-l", "L", None, "50", "50"),
    (6, "DATE", "Months", "Style", "SKU", "Size", "PCS", "RATE", "GROSS AMT"),
]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_marketplace_repair(spark):
    raw = spark.createDataFrame(MARKET_ROWS, MARKET_SCHEMA)
    got = sorted(_rows(staging_table(stage_marketplace(raw, REPAIR))), key=lambda r: (str(r[0]), str(r[1])))
    d = dt.date
    assert sorted([
        (d(2022, 4, 30), "AB-1", 2, 1200.50, "INR", "SHIPPED", "amazon"),
        (d(2022, 4, 30), "AB-1", 1, 600.0, "INR", "CANCELLED", "amazon"),
        (d(2022, 5, 2), "CD-2", 0, None, "UNKNOWN", "UNKNOWN", "amazon"),
        (None, "EF-3", 2, 10.0, "INR", "SHIPPED", "amazon"),
        (d(1995, 6, 5), None, 1000, None, "INR", "SHIPPED", "amazon"),
        (None, None, 0, None, "UNKNOWN", "CANCELLED", "amazon"),
    ], key=lambda r: (str(r[0]), str(r[1]))) == got


def test_marketplace_basic_keeps_status_case(spark):
    raw = spark.createDataFrame(MARKET_ROWS, MARKET_SCHEMA)
    rows = _rows(staging_table(stage_marketplace(raw, BASIC)).select("currency", "status"))
    assert rows == [("INR", "Shipped"), ("INR", "Cancelled"), (None, None), ("INR", "Shipped"), ("INR", "Shipped"),
                    (None, "CANCELLED")]


def test_international_repair_falls_back_field_by_field(spark):
    raw = spark.createDataFrame(INTL_ROWS, INTL_SCHEMA)
    got = sorted(_rows(staging_table(stage_international(raw, REPAIR)).select("sale_date", "sku", "quantity",
                                                                                "revenue_local")))
    d = dt.date
    assert got == [
        (d(2021, 6, 5), "S1-L", 2, 600.0),
        (d(2021, 6, 6), "S2", 3, 900.0),
        (d(2021, 6, 7), "S3-M", 450, 7.0),
        (d(2021, 6, 8), "S4-S", 2, 600.0),
        (d(2021, 6, 9), "S5-L", 0, 50.0),
    ]


def test_international_basic_maps_directly(spark):
    raw = spark.createDataFrame(INTL_ROWS, INTL_SCHEMA)
    df = staging_table(stage_international(raw, BASIC))
    assert df.count() == len(INTL_ROWS)
    got = {r.sku: (r.sale_date, r.quantity, r.revenue_local) for r in df.collect() if r.sku}
    assert got["S4-S"] == (dt.date(2021, 6, 8), 2, 1200.0)
    assert got["S3-M"] == (None, 450, 7.0)
    assert {r.status for r in df.collect()} == {"UNKNOWN"}


def test_quarantine_reasons(spark):
    m = spark.createDataFrame(MARKET_ROWS, MARKET_SCHEMA)
    i = spark.createDataFrame(INTL_ROWS, INTL_SCHEMA)
    got = {(r.feed, r.line_id): r.reasons for r in quarantine_bad_lines(m, i).collect()}
    assert got[("marketplace", 3)] == ["bad_quantity"]
    assert got[("marketplace", 4)] == ["bad_date"]
    assert got[("marketplace", 5)] == ["bad_amount", "missing_sku"]
    assert got[("marketplace", 6)] == ["bad_amount", "bad_date", "bad_quantity", "missing_sku"]
    assert got[("international", 6)] == ["header_row"]
    assert ("marketplace", 1) not in got and ("international", 2) not in got
