"""The date-by-SKU sales fact.

Staged lines of every channel are unioned, lines without a sale date or
SKU are left out, each line is flagged cancelled when its status is
exactly ``CANCELLED``, and four sums per ``(sale_date, sku)`` give gross
and cancelled units and revenue; net is gross minus cancelled.

Plan shape: the union of narrow staged projections feeds a partial
(map-side) hash aggregate, so each task ships at most one row per key it
saw; then one shuffle on ``(sale_date, sku)`` and the final aggregate.  A
SKU that carries a large share of all lines is spread over its sale dates
and collapsed by the partial aggregate before the shuffle, so it does not
pile up in one task.  Money is summed as exact cents and published as
DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import MONEY
from ..functions.text import MISSING_TOKENS

CANCELLED = "CANCELLED"

FACT_KEYS: tuple[str, ...] = ("sale_date", "sku")
FACT_COLUMNS: tuple[str, ...] = (
    "sale_date",
    "sku",
    "gross_quantity",
    "gross_revenue_local",
    "cancelled_quantity",
    "cancelled_revenue_local",
    "net_quantity",
    "net_revenue_local",
)


def line_values(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged lines reduced to what the fact sums, with the cancellation flag; no line dropped.

    A staged SKU that is empty or a missing-value token counts as absent,
    as it would after a round trip through a CSV file.  ``extra`` names
    staged columns (such as ``channel``) to carry through.
    """
    sku = F.col("sku")
    return staged.select(
        *extra,
        "sale_date",
        F.when(~sku.isin("", *MISSING_TOKENS), sku).alias("sku"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("revenue_local").cast(MONEY).alias("revenue_local"),
        F.col("status").eqNullSafe(CANCELLED).alias("is_cancelled"),
    )


def fact_lines(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines that can enter the fact: those with a sale date and a SKU."""
    return line_values(staged, extra).where(F.col("sale_date").isNotNull() & F.col("sku").isNotNull())


def keyed_line_measures(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per key, over the lines that have a sale date and a SKU: line counts and exact sums.

    Returns ``lines, cancelled_lines, gross_quantity, cancelled_quantity,
    gross_revenue_local, cancelled_revenue_local`` (money as DECIMAL, 0 when
    no line has revenue); keys without any such line are dropped.

    Lines without date or SKU are left out inside the aggregate and the
    empty groups are dropped afterwards, instead of filtering the lines
    first: a line filter would be pushed into the scan stage and parse
    every raw date and SKU twice (once to filter, once to aggregate).
    """
    zero_money = F.lit(0).cast(MONEY)
    zero_units = F.lit(0).cast("bigint")
    kept = F.col("sale_date").isNotNull() & F.col("sku").isNotNull()
    cancelled = kept & F.col("is_cancelled")
    return (
        lines.groupBy(*keys)
        .agg(
            F.count_if(kept).alias("lines"),
            F.count_if(cancelled).alias("cancelled_lines"),
            F.coalesce(F.sum(F.when(kept, F.col("quantity"))), zero_units).alias("gross_quantity"),
            F.coalesce(F.sum(F.when(cancelled, F.col("quantity"))), zero_units).alias("cancelled_quantity"),
            F.coalesce(F.sum(F.when(kept, F.col("revenue_local"))), zero_money).alias("gross_revenue_local"),
            F.coalesce(F.sum(F.when(cancelled, F.col("revenue_local"))), zero_money).alias("cancelled_revenue_local"),
        )
        .where(F.col("lines") > 0)
    )


def aggregate_measures(lines: DataFrame, keys: tuple[str, ...] = FACT_KEYS) -> DataFrame:
    """Gross, cancelled and net measures per key, money as DECIMAL; lines without date or SKU left out."""
    return (
        keyed_line_measures(lines, keys)
        .drop("lines", "cancelled_lines")
        .withColumns(
            {
                "net_quantity": F.col("gross_quantity") - F.col("cancelled_quantity"),
                "net_revenue_local": F.col("gross_revenue_local") - F.col("cancelled_revenue_local"),
            }
        )
    )


def publish_fact(measures: DataFrame) -> DataFrame:
    """Fact schema: quantities BIGINT, money DOUBLE (exact cents), fixed column order."""
    return measures.select(
        "sale_date",
        "sku",
        F.col("gross_quantity").cast("bigint").alias("gross_quantity"),
        F.col("gross_revenue_local").cast("double").alias("gross_revenue_local"),
        F.col("cancelled_quantity").cast("bigint").alias("cancelled_quantity"),
        F.col("cancelled_revenue_local").cast("double").alias("cancelled_revenue_local"),
        F.col("net_quantity").cast("bigint").alias("net_quantity"),
        F.col("net_revenue_local").cast("double").alias("net_revenue_local"),
    )


def build_sales_fact(staged: DataFrame) -> DataFrame:
    """Date-by-SKU fact from the union of staged feeds."""
    return publish_fact(aggregate_measures(line_values(staged)))


def deduplicate_lines(staged: DataFrame) -> DataFrame:
    """Keep one staged line per exporter line number within one feed; ``staged`` carries ``line_id``.

    Re-delivered copies are identical rows, so comparing whole rows gives the
    same lines as comparing their numbers, by hash aggregates without sorting.
    """
    return staged.distinct()
