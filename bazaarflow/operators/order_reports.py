"""Marketplace orders as wholes: the order fact, products bought together, and promotion codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import MONEY
from ..functions.text import MISSING_TOKENS, strip_outer_space
from .fact import fact_lines, line_values
from .staging import REPAIR, stage_marketplace

#: Products of one order that are paired in one go; larger orders are split into blocks of about this size.
BLOCK_PRODUCTS = 64


def build_order_fact(marketplace: DataFrame) -> DataFrame:
    """One row per order: value, basket size, and whether all of it was cancelled.

    Lines delivered again count once.  Lines without date or SKU count in every
    measure but ``products``.
    """
    lines = line_values(stage_marketplace(marketplace, REPAIR, keep=("order_id", "line_id")), ("order_id", "line_id"))
    cancelled = F.col("is_cancelled")

    def total(measure: str, only_cancelled: bool, type_name: str):
        value = F.when(cancelled, F.col(measure)) if only_cancelled else F.col(measure)
        return F.coalesce(F.sum(value), F.lit(0)).cast(type_name)

    return (
        lines.distinct()  # copies are equal in every column
        .groupBy("order_id")
        .agg(
            F.min("sale_date").alias("order_date"),
            F.count("*").alias("lines"),
            F.count_distinct("sku").alias("products"),
            total("quantity", False, "bigint").alias("gross_quantity"),
            total("quantity", True, "bigint").alias("cancelled_quantity"),
            total("revenue_local", False, "decimal(28,2)").alias("gross"),
            total("revenue_local", True, "decimal(28,2)").alias("cancelled"),
            F.bool_and(cancelled).alias("is_cancelled"),
        )
        .select(
            "order_id", "order_date", "lines", "products", "gross_quantity", "cancelled_quantity",
            (F.col("gross_quantity") - F.col("cancelled_quantity")).alias("net_quantity"),
            F.col("gross").cast("double").alias("gross_revenue"),
            F.col("cancelled").cast("double").alias("cancelled_revenue"),
            (F.col("gross") - F.col("cancelled")).cast("double").alias("net_revenue"),
            "is_cancelled",
        )
    )


def baskets(marketplace: DataFrame) -> DataFrame:
    """(order_id, sku): the distinct products of each order, cancelled lines left out."""
    lines = line_values(stage_marketplace(marketplace, REPAIR, keep=("order_id",)), ("order_id",))
    return lines.where(F.col("sku").isNotNull() & ~F.col("is_cancelled")).select("order_id", "sku").distinct()


def products_bought_together(contents: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders contain together, with their lift.

    ``contents`` holds distinct (order_id, sku) and is read several times, so
    it should be stored.  Products in fewer orders than that can't be in such a
    pair and are dropped before any pair is made.  The products of a very large
    order are dealt into blocks, and each pair of blocks is a task's unit of
    work of its own, so one order never makes one task pair everything.
    """
    n_orders = contents.agg(F.count_distinct("order_id")).scalar()
    frequent = contents.groupBy("sku").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    kept = contents.join(frequent, "sku")
    sizes = kept.groupBy("order_id").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_PRODUCTS)
    dealt = (
        kept.join(sizes, "order_id")
        .select("order_id", "sku", "orders", blocks.alias("blocks"), F.pmod(F.xxhash64("sku"), blocks).alias("block"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
        .select("order_id", "sku", "orders", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    cell = ["order_id", "low", "high"]
    first = dealt.select(*cell, *[F.col(c).alias(f"{c}_a") for c in ("sku", "orders", "block")])
    second = dealt.select(*cell, *[F.col(c).alias(f"{c}_b") for c in ("sku", "orders", "block")])
    # Two products of one block also meet in the cells of that block with others; only their own cell counts.
    own_cell = (F.least("block_a", "block_b") == F.col("low")) & (F.greatest("block_a", "block_b") == F.col("high"))
    together = F.col("orders_together")
    return (
        first.join(second, cell).where((F.col("sku_a") < F.col("sku_b")) & own_cell)
        .groupBy("sku_a", "sku_b", "orders_a", "orders_b").agg(F.count("*").alias("orders_together"))
        .where(together >= min_orders)
        .select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
                (together.cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def promotion_performance(marketplace: DataFrame) -> DataFrame:
    """Lines, orders, net sales and cancellations per promotion code; NULL stands for lines without any.

    A line counts in full for every distinct code on it.  Orders are counted
    apart from the sums: each order's codes become one short list first, so no
    task holds every pair of order and code.
    """
    lines = fact_lines(stage_marketplace(marketplace, REPAIR, keep=("order_id", "promotion_ids")), ("order_id", "promotion_ids"))
    codes = F.array_distinct(F.filter(
        F.transform(F.split("promotion_ids", ","), strip_outer_space), lambda c: ~c.isin("", *MISSING_TOKENS)))
    lines = lines.withColumn("codes", F.when(F.size(codes) > 0, codes).otherwise(F.array(F.lit(None).cast("string"))))
    sold = ~F.col("is_cancelled")
    totals = lines.select("is_cancelled", "quantity", "revenue_local", F.explode("codes").alias("promotion")).groupBy("promotion").agg(
        F.count("*").alias("lines"),
        F.count_if("is_cancelled").alias("cancelled_lines"),
        F.coalesce(F.sum(F.when(sold, F.col("quantity"))), F.lit(0)).cast("bigint").alias("net_quantity"),
        F.coalesce(F.sum(F.when(sold, F.col("revenue_local"))), F.lit(0).cast(MONEY)).cast("double").alias("net_revenue"),
    )
    of_order = lines.groupBy("order_id").agg(F.array_distinct(F.flatten(F.collect_set("codes"))).alias("codes"))
    counted = of_order.where("order_id is not null").select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("orders"))
    return totals.join(counted, F.col("promotion").eqNullSafe(F.col("code")), "left").select(
        "promotion", "lines", F.coalesce("orders", F.lit(0)).alias("orders"), "cancelled_lines", "net_quantity", "net_revenue")
