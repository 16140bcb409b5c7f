"""The product range over several sources: master data, sales by category, stock movement and odd prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..functions.numbers import parse_double
from ..functions.text import MISSING_TOKENS, clean_code, strip_outer_space
from .fact import aggregate_measures, fact_lines, line_values
from .ranking import Store, exact_medians
from .staging import REPAIR, UNKNOWN, stage_international, stage_marketplace, union_channels


def known_sku(column: str) -> Column:
    """The normalised SKU code, NULL where the fact would count it as absent."""
    code = clean_code(column)
    return F.when(~code.isin("", *MISSING_TOKENS), code)


def _attribute(column: str, change=F.upper) -> Column:
    cell = strip_outer_space(column)
    return change(F.when(~cell.isin("", *MISSING_TOKENS), cell))


_ATTRIBUTES = ("style", "category", "size")
_ORIGINS = ("on_price_sheet", "in_stock_report", "sold")


def build_product_master(prices: DataFrame, stock: DataFrame, marketplace: DataFrame, international: DataFrame) -> DataFrame:
    """One record per product of the price sheets, the stock report or the sales fact.

    Style, category and size are chosen one by one: from the first source that
    has a value, in the order price sheets, stock report, marketplace feed, and
    there from the latest row that has one.
    """
    none = F.lit(None).cast("string")

    def source(rank: int, table: DataFrame, sku: str, row: str, style: Column, category: Column, size: Column, origin: str, there: Column) -> DataFrame:
        """Distinct attribute combinations per SKU with their latest row: far fewer than the lines of a feed."""
        return (
            table.select(known_sku(sku).alias("sku"), F.col(row).alias("row"), style.alias("style"), category.alias("category"),
                         size.alias("size"), there.alias("there"))
            .where("sku is not null")
            .groupBy("sku", *_ATTRIBUTES).agg(F.max("row").alias("row"), F.max("there").alias("there"))
            .select("sku", F.struct(F.lit(-rank), "row").alias("place"), *_ATTRIBUTES,
                    *[(F.col("there") if o == origin else F.lit(False)).alias(o) for o in _ORIGINS])
        )

    dated = stage_marketplace(marketplace, REPAIR, keep=("line_id", *_ATTRIBUTES))
    dated = dated.withColumn("dated", F.col("sale_date").isNotNull())
    wholesale = fact_lines(stage_international(international, REPAIR)).select("sku").distinct()
    rows = [
        source(1, prices, "sku", "price_row", _attribute("style_id"), _attribute("category", F.lower), none, "on_price_sheet", F.lit(True)),
        source(2, stock, "sku_code", "row_no", _attribute("design_no"), _attribute("category", F.lower), _attribute("size"), "in_stock_report", F.lit(True)),
        source(3, dated, "sku", "line_id", _attribute("style"), _attribute("category", F.lower), _attribute("size"), "sold", F.col("dated")),
        wholesale.select("sku", F.struct(F.lit(-4), F.lit(0).cast("bigint").alias("row")).alias("place"), *[none.alias(a) for a in _ATTRIBUTES],
                         *[F.lit(o == "sold").alias(o) for o in _ORIGINS]),
    ]
    chosen = [F.max_by(a, F.when(F.col(a).isNotNull(), F.col("place"))).alias(a) for a in _ATTRIBUTES]
    return (
        reduce(DataFrame.unionByName, rows).groupBy("sku").agg(*chosen, *[F.bool_or(o).alias(o) for o in _ORIGINS])
        .where(F.col("sold") | F.col("in_stock_report") | F.col("on_price_sheet"))  # else seen on undated lines only
        .select("sku", *_ATTRIBUTES, "sold", "in_stock_report", "on_price_sheet")
    )


def category_sales_cube(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Net sales and number of products by month and category, with subtotals and the grand total.

    All four levels come from one pass over sales per month and product.
    """
    monthly = aggregate_measures(line_values(staged).withColumn("year_month", year_month("sale_date")), ("year_month", "sku"))
    sales = monthly.join(master.select("sku", "category"), "sku", "left").select(
        "year_month", F.coalesce("category", F.lit(UNKNOWN)).alias("category"), "sku", "net_quantity", "net_revenue_local")
    month, category = F.col("year_month"), F.col("category")
    level = (F.when((F.grouping(month) == 0) & (F.grouping(category) == 0), "month_category")
             .when(F.grouping(month) == 0, "month").when(F.grouping(category) == 0, "category").otherwise("total"))
    return sales.groupingSets([[month, category], [month], [category], []], month, category).agg(
        level.alias("level"),
        F.sum("net_quantity").cast("bigint").alias("net_quantity"),
        F.sum("net_revenue_local").cast("double").alias("net_revenue"),
        F.count_distinct("sku").alias("products"),
    ).where("products > 0").select("level", "year_month", "category", "net_quantity", "net_revenue", "products")


def reconcile_stock_movement(snapshots: list[DataFrame], staged: DataFrame) -> DataFrame:
    """Stock at both ends of each period between snapshots, net units sold in it, and what they don't explain.

    Above zero, goods were received; below, they were lost.  A product that a
    snapshot doesn't count has no row for the periods that touch it.
    """
    counted = reduce(DataFrame.unionByName, [s.select(
        known_sku("sku_code").alias("sku"), "report_date", parse_double("stock", remove_commas=False).alias("stock")) for s in snapshots])
    # Snapshot dates are as few as the months on record; each day of a period leads to it by equality.
    dates = counted.where("report_date is not null").agg(F.array_sort(F.collect_set("report_date")).alias("d")).where("size(d) > 1")
    periods = dates.select(F.explode(F.arrays_zip(
        F.expr("slice(d, 1, size(d) - 1)").alias("from_date"), F.expr("slice(d, 2, size(d) - 1)").alias("to_date"))).alias("p")).select("p.*")
    days = periods.select("from_date", F.explode(F.sequence(F.date_add("from_date", 1), F.col("to_date"))).alias("sale_date"))

    balances = counted.where("sku is not null and stock is not null").groupBy("sku", "report_date").agg(F.sum("stock").alias("stock"))
    opening = balances.withColumnsRenamed({"report_date": "from_date", "stock": "opening_stock"}).join(periods, "from_date")
    closing = balances.withColumnsRenamed({"report_date": "to_date", "stock": "closing_stock"})
    sold = aggregate_measures(line_values(staged).join(days, "sale_date"), ("sku", "from_date")).select("sku", "from_date", "net_quantity")
    net = F.coalesce("net_quantity", F.lit(0).cast("bigint"))
    return opening.join(closing, ["sku", "to_date"]).join(sold, ["sku", "from_date"], "left").select(
        "sku", "from_date", "to_date", "opening_stock", "closing_stock", net.alias("net_sold"),
        (F.col("closing_stock") - F.col("opening_stock") + net).alias("unexplained"))


def find_implausible_prices(marketplace: DataFrame, international: DataFrame, store: Store, factor: float = 5) -> DataFrame:
    """Sales lines whose unit price is more than ``factor`` times above or below the product's median.

    Lines delivered again count once, within their feed.
    """
    feeds = {"marketplace": stage_marketplace(marketplace, REPAIR, keep=("line_id",)),
             "international": stage_international(international, REPAIR, keep=("line_id",))}
    lines = union_channels(*[fact_lines(s, ("line_id",)).withColumn("feed", F.lit(f)) for f, s in feeds.items()])
    lines = lines.where("quantity > 0 and revenue_local > 0").select("feed", "line_id", "sku", "quantity", "revenue_local").distinct()
    lines = store(lines.withColumn("revenue_local", F.col("revenue_local").cast("double"))
                  .withColumn("unit_price", F.col("revenue_local") / F.col("quantity")))
    typical = exact_medians(lines, "sku", "unit_price", store).where("n > 1").select("sku", F.col("median").alias("typical_price"))
    price, usual = F.col("unit_price"), F.col("typical_price")
    return lines.join(typical, "sku").where((price > factor * usual) | (factor * price < usual)).select(
        "feed", "line_id", "sku", "quantity", "revenue_local", "unit_price", "typical_price")
