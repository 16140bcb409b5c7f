"""Product reference data beside the sales fact: price sheets and the stock snapshot.

Price sheets and the stock report are sized by the product range, not by
sales, so they are small next to the fact.  Each is first reduced to one
row per normalised SKU (a map-side partial aggregate), then joined with a
per-SKU aggregate of the fact; Spark picks a broadcast join only when the
measured side is under its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import money_sum, parse_double
from ..functions.text import clean_code

PRICE_SHEET_2023 = "2023-03"
PRICE_SHEET_2024 = "2024-05"
LATEST_PRICE_SHEET = PRICE_SHEET_2024


def sheet_prices(prices: DataFrame, sheet: str, price_column: str = "mrp") -> DataFrame:
    """Per normalised SKU on one sheet: the price text of its row with the largest price_row, read as a number."""
    return (
        prices.where(F.col("sheet") == sheet)
        .select(clean_code("sku").alias("sku"), "price_row", F.col(price_column).alias("price_text"))
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.max_by("price_text", "price_row").alias("price_text"))
        .select("sku", parse_double("price_text", remove_commas=True).alias("price"))
    )


def price_sheet_changes(prices: DataFrame) -> DataFrame:
    """SKUs whose list price differs between the 2023-03 and 2024-05 sheets, with the change in percent."""
    old = sheet_prices(prices, PRICE_SHEET_2023).select("sku", F.col("price").alias("mrp_2023_03"))
    new = sheet_prices(prices, PRICE_SHEET_2024).select("sku", F.col("price").alias("mrp_2024_05"))
    return (
        old.join(new, "sku", "inner")
        .where(
            F.col("mrp_2023_03").isNotNull()
            & F.col("mrp_2024_05").isNotNull()
            & (F.col("mrp_2023_03") != F.col("mrp_2024_05"))
        )
        .select(
            "sku",
            "mrp_2023_03",
            "mrp_2024_05",
            F.when(
                F.col("mrp_2023_03") != 0,
                F.lit(100.0) * (F.col("mrp_2024_05") - F.col("mrp_2023_03")) / F.col("mrp_2023_03"),
            ).alias("change_pct"),
        )
    )


def reference_skus(stock: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct normalised SKU codes of the stock report and every price sheet."""
    return (
        stock.select(clean_code("sku_code").alias("sku"))
        .unionByName(prices.select(clean_code("sku").alias("sku")))
        .where(F.col("sku").isNotNull())
        .distinct()
    )


def unknown_skus(fact: DataFrame, stock: DataFrame, prices: DataFrame) -> DataFrame:
    """Sold SKUs that are neither in the stock report nor on any price sheet."""
    per_sku = fact.groupBy("sku").agg(
        F.sum("net_quantity").cast("bigint").alias("total_net_quantity"),
        money_sum("net_revenue_local").cast("double").alias("total_net_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines_days"),
    )
    return per_sku.join(reference_skus(stock, prices), "sku", "left_anti")


def sku_stock_cover(fact: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock on hand beside net units sold, for every SKU that is stocked or sold."""
    stocked = (
        stock.select(clean_code("sku_code").alias("sku"), parse_double("stock", remove_commas=False).alias("stock"))
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("stock").alias("stock_on_hand"))
        .withColumn("in_stock_report", F.lit(True))
    )
    sold = fact.groupBy("sku").agg(F.sum("net_quantity").cast("bigint").alias("net_quantity_sold")).withColumn(
        "sold", F.lit(True)
    )
    return (
        stocked.join(sold, "sku", "full_outer")
        .select(
            "sku",
            F.coalesce("in_stock_report", F.lit(False)).alias("in_stock_report"),
            F.coalesce("sold", F.lit(False)).alias("sold"),
            F.col("stock_on_hand").cast("double").alias("stock_on_hand"),
            F.coalesce("net_quantity_sold", F.lit(0).cast("bigint")).alias("net_quantity_sold"),
        )
    )


def realized_price_vs_mrp(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Realised net unit price of each SKU with positive net units, against its latest list price."""
    per_sku = (
        fact.groupBy("sku")
        .agg(
            F.sum("net_quantity").cast("bigint").alias("net_quantity"),
            money_sum("net_revenue_local").alias("net_revenue_exact"),
        )
        .where(F.col("net_quantity") > 0)
    )
    mrp = sheet_prices(prices, LATEST_PRICE_SHEET).select("sku", F.col("price").alias("list_mrp"))
    unit = F.col("net_revenue_exact").cast("double") / F.col("net_quantity").cast("double")
    return (
        per_sku.join(mrp, "sku", "left")
        .select(
            "sku",
            "net_quantity",
            F.col("net_revenue_exact").cast("double").alias("net_revenue"),
            unit.alias("realized_unit_price"),
            "list_mrp",
            F.when(F.col("list_mrp") != 0, unit / F.col("list_mrp")).alias("price_ratio"),
        )
    )


def sku_margin(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Margin per sold SKU: net revenue less net units at the transfer price of the cost sheet.

    Without a readable transfer price, cost and margin are NULL, never 0.
    ``margin_pct`` is NULL when there is no net revenue.
    """
    per_sku = sales.groupBy("sku").agg(
        F.sum("net_quantity").cast("bigint").alias("net_quantity"),
        money_sum("net_revenue_local").cast("double").alias("net_revenue"),
    )
    costs = sheet_prices(prices, PRICE_SHEET_2023, "transfer_price").withColumnRenamed("price", "unit_cost")
    return (
        per_sku.join(costs, "sku", "left")
        .withColumn("cost", F.col("unit_cost") * F.col("net_quantity"))
        .withColumn("margin", F.col("net_revenue") - F.col("cost"))
        .withColumn("margin_pct", F.when(F.col("net_revenue") != 0, F.lit(100.0) * F.col("margin") / F.col("net_revenue")))
        .select("sku", "net_quantity", "net_revenue", "unit_cost", "cost", "margin", "margin_pct")
    )


COVER_WINDOW_DAYS = 30


def stock_days_of_cover(fact: DataFrame, stock: DataFrame, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Days of cover per stocked SKU: stock on hand over the average daily net units sold before the snapshot.

    For each (SKU, report_date) of the stock report, the average is net
    units over the ``window_days`` days before report_date (the snapshot
    day itself excluded) divided by ``window_days``; days of cover is stock
    on hand over that average, NULL when nothing sold (or net units are not
    positive) or the stock is unreadable.  Only sales since the first window
    began enter the join, and each snapshot meets only the days of its window.
    """
    stocked = (
        stock.select(
            clean_code("sku_code").alias("sku"),
            "report_date",
            parse_double("stock", remove_commas=False).alias("stock"),
        )
        .where(F.col("sku").isNotNull())
        .groupBy("sku", "report_date")
        .agg(F.sum("stock").alias("stock_on_hand"))
    )
    first_day = stocked.agg(F.date_sub(F.min("report_date"), window_days)).scalar()
    sales = fact.where(F.col("sale_date") >= first_day).select(F.col("sku").alias("sold_sku"), "sale_date", "net_quantity")
    in_window = (F.col("sale_date") < F.col("report_date")) & (
        F.col("sale_date") >= F.date_sub(F.col("report_date"), window_days)
    )
    sold = (
        stocked.join(sales, (F.col("sku") == F.col("sold_sku")) & in_window, "left")
        .groupBy("sku", "report_date", "stock_on_hand")
        .agg(F.coalesce(F.sum("net_quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    daily = F.col("units").cast("double") / F.lit(float(window_days))
    return sold.select(
        "sku",
        "report_date",
        F.col("stock_on_hand").cast("double").alias("stock_on_hand"),
        F.col("units").alias("net_units_window"),
        daily.alias("avg_daily_net_units"),
        F.when(F.col("units") > 0, F.col("stock_on_hand") / daily).alias("days_of_cover"),
    )
