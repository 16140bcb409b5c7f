"""Property checks: parsing rules against plain-Python versions, and invariants of the fact."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from bazaarflow.functions.dates import FEED_DATE_FORMATS, parse_date
from bazaarflow.functions.numbers import parse_money, parse_quantity
from bazaarflow.functions.text import MISSING_TOKENS
from bazaarflow.operators.fact import build_sales_fact

# --- plain-Python statements of the rules ---------------------------------------------------


def _day(y: int, m: int, d: int):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def python_date(s):
    if s is None or s in MISSING_TOKENS:
        return None
    if m := re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{2})", s):
        yy = int(m[3])
        return _day(1900 + yy if yy >= 69 else 2000 + yy, int(m[1]), int(m[2]))
    if m := re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", s):
        return _day(int(m[3]), int(m[1]), int(m[2]))
    if m := re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", s):
        return _day(int(m[1]), int(m[2]), int(m[3]))
    if m := re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", s):
        if int(m[4]) < 24 and int(m[5]) < 60 and int(m[6]) < 60:
            return _day(int(m[1]), int(m[2]), int(m[3]))
    return None


def python_quantity(s):
    if s is None:
        return 0
    s = s.replace(",", "")
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", s):
        return 0
    return int(Decimal(s))


def python_money(s):
    if s is None:
        return None
    s = s.replace(",", "")
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", s):
        return None
    v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


# --- generated cells ------------------------------------------------------------------------------

_digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
date_cells = st.one_of(
    st.builds(lambda a, b, c: f"{a}-{b}-{c}", _digits, _digits, _digits),
    st.builds(lambda a, b, c, t: f"{a}-{b}-{c} {t}", _digits, _digits, _digits,
              st.sampled_from(["00:00:00", "23:59:59", "24:00:00", "1:2:3"])),
    st.sampled_from(list(MISSING_TOKENS) + ["TBD", "2024/13/01", " 4-5-23", "4-5-23 ", None]),
)
number_cells = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,7}(\.[0-9]{1,4})?", fullmatch=True),
    st.from_regex(r"[0-9]{1,3}(,[0-9]{3}){0,2}(\.[0-9]{1,3})?", fullmatch=True),
    st.sampled_from(list(MISSING_TOKENS) + ["5d", "INR 499", "1.2.3", "--", ".5", "5.", " 7", "1e3", None]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_cells, min_size=20, max_size=60))
def test_dates_follow_the_rule(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_date("c", FEED_DATE_FORMATS)).collect()]
    assert got == [python_date(c) for c in cells]


@settings(max_examples=5, deadline=None)
@given(st.lists(number_cells, min_size=20, max_size=60))
def test_numbers_follow_the_rule(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(parse_quantity("c"), parse_money("c")).collect()
    assert [r[0] for r in rows] == [python_quantity(c) for c in cells]
    assert [r[1] for r in rows] == [python_money(c) for c in cells]


# --- invariants of the fact -------------------------------------------------------------------------

STAGED = ("sale_date date, sku string, quantity long, revenue_local decimal(18,2), currency string, status string, "
          "channel string")
line = st.tuples(
    st.one_of(st.none(), st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2023, 1, 10))),
    st.one_of(st.none(), st.sampled_from(["A", "B", "C", "", "NA"])),
    st.integers(min_value=-5, max_value=50),
    st.one_of(st.none(), st.decimals(min_value=-100, max_value=10000, places=2, allow_nan=False)),
    st.just("INR"),
    st.sampled_from(["CANCELLED", "SHIPPED", "UNKNOWN", "Cancelled"]),
    st.sampled_from(["amazon", "international"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(line, min_size=1, max_size=80))
def test_fact_matches_brute_force_and_ignores_partitioning(spark, lines):
    staged = spark.createDataFrame(lines, STAGED)
    fact = build_sales_fact(staged)
    got = sorted(tuple(r) for r in fact.collect())
    again = sorted(tuple(r) for r in build_sales_fact(staged.repartition(7)).collect())
    expect: dict = {}
    for d, sku, q, rev, _, status, _ in lines:
        if d is None or sku is None or sku in ("", "NA"):
            continue
        e = expect.setdefault((d, sku), [0, Decimal(0), 0, Decimal(0)])
        e[0] += q
        e[1] += rev or 0
        if status == "CANCELLED":
            e[2] += q
            e[3] += rev or 0
    want = sorted(
        (d, s, g, float(gr), c, float(cr), g - c, float(gr - cr)) for (d, s), (g, gr, c, cr) in expect.items()
    )
    assert got == want == again
