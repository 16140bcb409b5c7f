"""Side sheets of the business: the petty-cash ledger and the logistics rate charts.

Both are small spreadsheets exported as text; the jobs turn them into
numbers with the same lenient parsing rules as the sales feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.text import is_missing

LEDGER_HEADER = "Particular"
LEDGER_TOTALS = "Total"
CHART_HEADER = "Heads"


def expense_totals(sheet: DataFrame) -> DataFrame:
    """Received and spent totals of the petty-cash sheet, checked against the sheet's stated totals.

    Ledger rows are all rows but the second header and the totals row;
    missing or unreadable amounts count as 0.  Sums are exact decimals.
    """
    received = F.coalesce(parse_decimal("received_amount"), F.lit(0).cast("decimal(38,6)"))
    spent = F.coalesce(parse_decimal("expense_amount"), F.lit(0).cast("decimal(38,6)"))
    is_header = F.col("received_on").eqNullSafe(LEDGER_HEADER)
    is_totals = F.col("received_on").eqNullSafe(LEDGER_TOTALS)
    ledger = ~is_header & ~is_totals
    agg = sheet.agg(
        F.sum(F.when(ledger, received)).alias("r"),
        F.sum(F.when(ledger, spent)).alias("e"),
        F.max_by(parse_decimal("received_amount"), F.when(is_totals, F.col("row_no"))).alias("sr"),
        F.max_by(parse_decimal("expense_amount"), F.when(is_totals, F.col("row_no"))).alias("se"),
    )
    zero = F.lit(0).cast("decimal(38,6)")
    r = F.coalesce("r", zero)
    e = F.coalesce("e", zero)
    return agg.select(
        r.cast("double").alias("total_received"),
        e.cast("double").alias("total_expense"),
        (r - e).cast("double").alias("balance"),
        F.col("sr").cast("double").alias("stated_received"),
        F.col("se").cast("double").alias("stated_expense"),
        (r == F.col("sr")).alias("received_match"),
        (e == F.col("se")).alias("expense_match"),
    )


def _first_numeral(c: str) -> F.Column:
    text = F.translate(F.col(c), ",", "")
    found = F.regexp_extract(text, r"([0-9]+(\.[0-9]+)?)", 1)
    return F.when(~is_missing(c) & (found != ""), found.cast("double"))


def _unit(c: str, price: F.Column) -> F.Column:
    text = F.col(c)
    return F.when(price.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(text.contains("%"), F.lit("percent"))
        .when(F.lower(text).contains("per day"), F.lit("per_day"))
        .otherwise(F.lit("per_unit"))
    )


def logistics_rate_card(rates: DataFrame) -> DataFrame:
    """One numeric row per charge of the providers' rate charts; chart header rows are skipped.

    The price is the first decimal numeral in the text (after removing
    commas); the unit is 'percent', 'per_day' or 'per_unit' from the text.
    """
    a = _first_numeral("provider_a")
    b = _first_numeral("provider_b")
    return (
        rates.where(~F.col("heads").eqNullSafe(CHART_HEADER))
        .select(
            "row_no",
            "chart",
            "heads",
            a.alias("price_a"),
            _unit("provider_a", a).alias("unit_a"),
            b.alias("price_b"),
            _unit("provider_b", b).alias("unit_b"),
        )
    )
