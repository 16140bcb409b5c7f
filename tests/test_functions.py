"""Lenient parsing rules on hand-made cells, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaarflow.functions.dates import FEED_DATE_FORMATS, SHORT_DATE_FORMATS, parse_date, utc_date
from bazaarflow.functions.numbers import parse_money, parse_quantity, ratio_or_infinity, ratio_or_null
from bazaarflow.functions.text import MISSING_TOKENS, clean_code, is_missing, null_if_missing


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr).collect()]


def test_feed_dates(spark):
    cells = ["04-30-22", "4-30-22", "4-30-2022", "2022-04-30", "2022-04-30 13:05:00", "02-30-22", "31-13-23",
             "06-05-95", "12-31-69", "12-31-68", "2022-4-30", "TBD", "NA", None, " 4-30-22", "2022/04/30",
             "2024-02-29", "2023-02-29"]
    got = _one_col(spark, cells, parse_date("c", FEED_DATE_FORMATS))
    d = dt.date
    assert got == [d(2022, 4, 30), d(2022, 4, 30), d(2022, 4, 30), d(2022, 4, 30), d(2022, 4, 30), None, None,
                   d(1995, 6, 5), d(1969, 12, 31), d(2068, 12, 31), None, None, None, None, None, None,
                   d(2024, 2, 29), None]


def test_short_dates_only_month_day_two_digit_year(spark):
    got = _one_col(spark, ["06-05-21", "2021-06-05", "6-5-2021", "Jun-21"], parse_date("c", SHORT_DATE_FORMATS))
    assert got == [dt.date(2021, 6, 5), None, None, None]


def test_quantity_truncates_and_defaults_to_zero(spark):
    cells = ["2", "2.00", "1,200", "2.9", "-2.9", "x", "1 pc", "", "NA", None, "+3", "1e3", ".5", "5.", "-0.4"]
    got = _one_col(spark, cells, parse_quantity("c"))
    assert got == [2, 2, 1200, 2, -2, 0, 0, 0, 0, 0, 3, 0, 0, 0, 0]


def test_quantity_without_comma_removal(spark):
    assert _one_col(spark, ["1,200", "12"], parse_quantity("c", remove_commas=False)) == [0, 12]


def test_money_rounds_to_cents(spark):
    cells = ["1,200.50", "600", "5d", "INR 499", "1.2.3", "NaN", "1.005", "-0.004", None]
    got = _one_col(spark, cells, parse_money("c").cast("string"))
    assert got == ["1200.50", "600.00", None, None, None, None, "1.01", "0.00", None]


def test_missing_tokens_are_exact_and_case_sensitive(spark):
    cells = list(MISSING_TOKENS) + [" NA", "na", "NONE", "Nan", None]
    got = _one_col(spark, cells, is_missing("c"))
    assert got == [True] * len(MISSING_TOKENS) + [False, False, False, False, True]
    assert _one_col(spark, ["NA", "x"], null_if_missing("c")) == [None, "x"]


def test_codes_lose_unicode_outer_space(spark):
    cells = [" ab-1 ", "\tKX1-BK-M", "kx1-bk-m ", "　a b ", "NA", "  ", None]
    assert _one_col(spark, cells, clean_code("c")) == ["AB-1", "KX1-BK-M", "KX1-BK-M", "A B", None, "", None]


def test_ratios(spark):
    df = spark.createDataFrame([(0, 0), (3, 0), (-3, 0), (1, 4)], "n long, d long")
    inf = float("inf")
    assert [r[0] for r in df.select(ratio_or_infinity(F.col("n"), F.col("d"))).collect()] == [0.0, inf, -inf, 0.25]
    assert [r[0] for r in df.select(ratio_or_null(F.col("n"), F.col("d"))).collect()] == [None, None, None, 0.25]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30),)], "t timestamp")
    assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)
