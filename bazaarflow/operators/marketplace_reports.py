"""Marketplace views the date-by-SKU fact cannot give: region, fulfilment and business buyers.

The marketplace report carries order attributes (delivery state, who
fulfils, service level, business-buyer flag) that the fact aggregates
away.  These reports stage the feed with the repair rules, keep the
attribute beside each line, and aggregate with the fact's rules: only
lines with a sale date and SKU count, net is gross minus lines whose
status is exactly ``CANCELLED``, money is summed exactly.  Each is one
partial aggregate and one shuffle on a small key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..functions.numbers import MONEY
from ..functions.text import clean_code
from .fact import keyed_line_measures, line_values
from .staging import REPAIR, UNKNOWN, marketplace_columns


def _lines_with(raw: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    cols = marketplace_columns(REPAIR)
    staged = raw.select(*[c.alias(n) for n, c in cols.items()], *[c.alias(n) for n, c in attributes.items()])
    return line_values(staged, extra=tuple(attributes))


def _net_measures(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return keyed_line_measures(lines, keys).select(
        *keys,
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("gross_quantity") - F.col("cancelled_quantity")).cast("bigint").alias("net_quantity"),
        (F.col("gross_revenue_local") - F.col("cancelled_revenue_local")).alias("net_revenue_exact"),
        F.col("cancelled_lines").cast("bigint").alias("cancelled_lines"),
    )


def regional_revenue(marketplace: DataFrame) -> DataFrame:
    """Per month and delivery state: lines, net units, net revenue and cancelled lines.

    States are compared as normalised codes (trimmed, upper-case); a
    missing state is reported as 'UNKNOWN' so its revenue stays visible.
    """
    lines = _lines_with(marketplace, {"ship_state": F.coalesce(clean_code("ship_state"), F.lit(UNKNOWN))})
    return (
        _net_measures(lines.withColumn("year_month", year_month("sale_date")), ("year_month", "ship_state"))
        .select(
            "year_month",
            "ship_state",
            "lines",
            "net_quantity",
            F.col("net_revenue_exact").cast("double").alias("net_revenue"),
            "cancelled_lines",
        )
    )


def fulfilment_mix(marketplace: DataFrame) -> DataFrame:
    """Per fulfilment type and service level: lines, net units, net revenue and the cancelled share of lines."""
    lines = _lines_with(
        marketplace,
        {
            "fulfilment": F.coalesce(clean_code("fulfilment"), F.lit(UNKNOWN)),
            "ship_service_level": F.coalesce(clean_code("ship_service_level"), F.lit(UNKNOWN)),
        },
    )
    return (
        _net_measures(lines, ("fulfilment", "ship_service_level"))
        .select(
            "fulfilment",
            "ship_service_level",
            "lines",
            "net_quantity",
            F.col("net_revenue_exact").cast("double").alias("net_revenue"),
            (F.col("cancelled_lines") / F.col("lines")).alias("cancelled_share"),
        )
    )


def b2b_flag(c: str) -> Column:
    """The business-buyer flag as BOOLEAN: 'true'/'false' in any case and padding, else NULL."""
    v = clean_code(c)
    return F.when(v == "TRUE", F.lit(True)).when(v == "FALSE", F.lit(False))


def b2b_monthly_share(marketplace: DataFrame) -> DataFrame:
    """Per month: net revenue from business buyers, from all buyers, and the business share.

    Lines whose flag is unreadable count in the total only.
    """
    lines = _lines_with(marketplace, {"b2b": b2b_flag("b2b")})
    kept = F.col("sale_date").isNotNull() & F.col("sku").isNotNull()
    zero = F.lit(0).cast(MONEY)
    net = F.when(kept & ~F.col("is_cancelled"), F.col("revenue_local"))
    b2b = kept & F.coalesce(F.col("b2b"), F.lit(False))
    agg = (
        lines.groupBy(year_month("sale_date").alias("year_month"))
        .agg(
            F.count_if(kept).alias("__kept"),
            F.count_if(b2b).cast("bigint").alias("b2b_lines"),
            F.coalesce(F.sum(F.when(b2b, net)), zero).alias("b2b_exact"),
            F.coalesce(F.sum(net), zero).alias("total_exact"),
        )
        .where(F.col("__kept") > 0)
    )
    return agg.select(
        "year_month",
        "b2b_lines",
        F.col("b2b_exact").cast("double").alias("b2b_net_revenue"),
        F.col("total_exact").cast("double").alias("total_net_revenue"),
        F.try_divide(F.col("b2b_exact").cast("double"), F.col("total_exact").cast("double")).alias("b2b_share"),
    )


# Marketplace statuses of lines that went out and came back (or are on their way back).
RETURN_STATUSES: tuple[str, ...] = (
    "SHIPPED - RETURNED TO SELLER",
    "SHIPPED - RETURNING TO SELLER",
    "SHIPPED - REJECTED BY BUYER",
)


def returns_by_sku(marketplace: DataFrame) -> DataFrame:
    """Per SKU: units and revenue of marketplace lines returned or rejected, beside gross units and revenue.

    The fact counts such lines as sales (only cancellations are netted
    out), so this report shows how much of each SKU's gross came back.
    Statuses are compared after the repair normalisation; only lines with a
    sale date and SKU count, as in the fact.
    """
    lines = _lines_with(marketplace, {"status_code": marketplace_columns(REPAIR)["status"]})
    kept = F.col("sale_date").isNotNull() & F.col("sku").isNotNull()
    returned = kept & F.col("status_code").isin(*RETURN_STATUSES)
    zero = F.lit(0).cast(MONEY)
    agg = (
        lines.groupBy("sku")
        .agg(
            F.count_if(kept).alias("__kept"),
            F.coalesce(F.sum(F.when(kept, F.col("quantity"))), F.lit(0)).cast("bigint").alias("gross_quantity"),
            F.coalesce(F.sum(F.when(kept, F.col("revenue_local"))), zero).alias("gross_exact"),
            F.count_if(returned).cast("bigint").alias("returned_lines"),
            F.coalesce(F.sum(F.when(returned, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_quantity"),
            F.coalesce(F.sum(F.when(returned, F.col("revenue_local"))), zero).alias("returned_exact"),
        )
        .where(F.col("__kept") > 0)
    )
    return agg.select(
        "sku",
        "gross_quantity",
        F.col("gross_exact").cast("double").alias("gross_revenue"),
        "returned_lines",
        "returned_quantity",
        F.col("returned_exact").cast("double").alias("returned_revenue"),
        F.try_divide(F.col("returned_exact").cast("double"), F.col("gross_exact").cast("double")).alias(
            "returned_revenue_share"
        ),
    )
