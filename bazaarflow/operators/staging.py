"""Staging: conform each raw sales feed to one seven-column schema.

Staged line: ``sale_date DATE, sku STRING, quantity BIGINT,
revenue_local, currency STRING, status STRING, channel STRING``.

Two rule sets exist for each feed.  *Repair* is the default: it
upper-cases status (so ``Cancelled `` becomes ``CANCELLED``), fills a
missing currency or status with ``UNKNOWN`` and, for the wholesale export,
rescues shifted rows field by field.  *Basic* maps columns directly and
keeps the status's case, which means a raw ``Cancelled`` is not a
cancellation downstream.

Every rule is a built-in column expression, so a feed is staged in one
narrow projection (plus one filter for the repaired wholesale feed) that
pipelines straight into the scan; nothing shuffles here.

Inside the library ``revenue_local`` stays an exact DECIMAL(18,2) so that
the fact sums cents exactly; :func:`staging_table` casts it to DOUBLE for
publishing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import FEED_DATE_FORMATS, SHORT_DATE_FORMATS, parse_date
from ..functions.numbers import numeral_or_null, parse_money, parse_quantity, truncated_integer
from ..functions.text import clean_code, is_missing, normalise_code, null_if_missing, strip_outer_space

REPAIR = "repair"
BASIC = "basic"

MARKETPLACE_CHANNEL = "amazon"
INTERNATIONAL_CHANNEL = "international"
UNKNOWN = "UNKNOWN"

STAGING_COLUMNS: tuple[str, ...] = ("sale_date", "sku", "quantity", "revenue_local", "currency", "status", "channel")


def _check_rules(rules: str) -> None:
    if rules not in (REPAIR, BASIC):
        raise ValueError(f"rules must be {REPAIR!r} or {BASIC!r}, got {rules!r}")


def marketplace_columns(rules: str = REPAIR) -> dict[str, Column]:
    """Staging expressions over the marketplace report's columns."""
    _check_rules(rules)
    if rules == REPAIR:
        currency = F.coalesce(clean_code("currency"), F.lit(UNKNOWN))
        status = F.coalesce(clean_code("status"), F.lit(UNKNOWN))
    else:
        currency = clean_code("currency")
        status = strip_outer_space(null_if_missing("status"))
    return {
        "sale_date": parse_date("date", FEED_DATE_FORMATS),
        "sku": clean_code("sku"),
        "quantity": parse_quantity("qty", remove_commas=True),
        "revenue_local": parse_money("amount", remove_commas=True),
        "currency": currency,
        "status": status,
        "channel": F.lit(MARKETPLACE_CHANNEL),
    }


def stage_marketplace(raw: DataFrame, rules: str = REPAIR, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage the marketplace feed: one output line per input line, none dropped.

    ``keep`` names raw columns (such as ``line_id`` or ``ingested_at``) to
    carry along after the staging columns.
    """
    cols = marketplace_columns(rules)
    return raw.select(*[c.alias(n) for n, c in cols.items()], *keep)


def _international_repair_parts() -> dict[str, Column]:
    """Field-by-field fallbacks of the repaired wholesale feed, before cleanup.

    About one wholesale line in eleven is shifted one column to the right.
    Each field falls back on its own: the date to ``months``, the SKU to
    ``style``, units to ``size`` and revenue to ``rate``.  Numbers are read
    before commas are removed, so ``1,200.00`` falls back too.
    """
    return {
        "sale_date": F.coalesce(parse_date("date", SHORT_DATE_FORMATS), parse_date("months", SHORT_DATE_FORMATS)),
        "sku_raw": F.coalesce(null_if_missing("sku"), null_if_missing("style")),
        "quantity_raw": F.coalesce(
            truncated_integer(numeral_or_null("pcs", remove_commas=False)),
            truncated_integer(numeral_or_null("size", remove_commas=False)),
        ),
        "revenue_local": F.coalesce(
            parse_money("gross_amt", remove_commas=False), parse_money("rate", remove_commas=False)
        ),
    }


def stage_international(raw: DataFrame, rules: str = REPAIR, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage the wholesale export.

    Repair: rescue shifted rows field by field, then drop lines lacking a
    date, SKU or revenue (repeated header lines vanish this way).  Basic:
    map ``date, sku, pcs, gross_amt`` directly and drop nothing.  Wholesale
    lines have no status, so they are never cancelled.
    """
    _check_rules(rules)
    constant = [
        F.lit(UNKNOWN).alias("currency"),
        F.lit(UNKNOWN).alias("status"),
        F.lit(INTERNATIONAL_CHANNEL).alias("channel"),
    ]
    if rules == BASIC:
        return raw.select(
            parse_date("date", FEED_DATE_FORMATS).alias("sale_date"),
            clean_code("sku").alias("sku"),
            parse_quantity("pcs", remove_commas=True).alias("quantity"),
            parse_money("gross_amt", remove_commas=True).alias("revenue_local"),
            *constant,
            *keep,
        )
    parts = _international_repair_parts()
    return (
        raw.select(*[c.alias(n) for n, c in parts.items()], *keep)
        .where(F.col("sale_date").isNotNull() & F.col("sku_raw").isNotNull() & F.col("revenue_local").isNotNull())
        .select(
            "sale_date",
            normalise_code("sku_raw").alias("sku"),
            F.coalesce(F.col("quantity_raw"), F.lit(0).cast("bigint")).alias("quantity"),
            "revenue_local",
            *constant,
            *keep,
        )
    )


def union_channels(*staged: DataFrame) -> DataFrame:
    """UNION ALL of staged feeds by column name; repeated lines are kept."""
    return reduce(DataFrame.unionByName, staged)


def staging_table(staged: DataFrame) -> DataFrame:
    """Published staging schema: money as DOUBLE (exact to the cent), fixed column order."""
    return staged.select(
        "sale_date",
        "sku",
        "quantity",
        F.col("revenue_local").cast("double").alias("revenue_local"),
        "currency",
        "status",
        "channel",
    )


def quarantine_bad_lines(marketplace: DataFrame, international: DataFrame) -> DataFrame:
    """Feed lines staging cannot use fully, each with a sorted array of reason codes.

    Marketplace: missing_date, bad_date, missing_sku, bad_quantity,
    bad_amount.  Wholesale: header_row for repeated headers, otherwise
    bad_date, missing_sku, missing_revenue as the repair rules see them.
    """

    def reasons(*pairs: tuple[Column, str]) -> Column:
        arr = F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs])
        return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))

    mcols = marketplace_columns(REPAIR)
    m = marketplace.select(
        F.lit("marketplace").alias("feed"),
        "line_id",
        reasons(
            (is_missing("date"), "missing_date"),
            (~is_missing("date") & mcols["sale_date"].isNull(), "bad_date"),
            (is_missing("sku"), "missing_sku"),
            (~is_missing("qty") & numeral_or_null("qty", remove_commas=True).isNull(), "bad_quantity"),
            (~is_missing("amount") & numeral_or_null("amount", remove_commas=True).isNull(), "bad_amount"),
        ).alias("reasons"),
    )
    parts = _international_repair_parts()
    header = F.coalesce((F.col("date") == "DATE") & (F.col("sku") == "SKU"), F.lit(False))
    i = international.select(
        F.lit("international").alias("feed"),
        "line_id",
        F.when(header, F.array(F.lit("header_row")))
        .otherwise(
            reasons(
                (parts["sale_date"].isNull(), "bad_date"),
                (parts["sku_raw"].isNull(), "missing_sku"),
                (parts["revenue_local"].isNull(), "missing_revenue"),
            )
        )
        .alias("reasons"),
    )
    return m.unionByName(i).where(F.size("reasons") > 0)
