"""Jobs about orders, products and customers, beside the warehouse jobs; run and called like those in ``jobs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import assortment, customers, demand, order_reports
from ..operators.fact import aggregate_measures, line_values
from ..operators.staging import REPAIR, stage_international, stage_marketplace, union_channels
from ..session import job_folder
from ..sources import feeds
from .jobs import source_id, table_folder
from .storage import read_bucketed, replace_bucketed, replace_stored

#: Files of the order fact; about one per 256 MB of it serves well.
ORDER_BUCKETS = 32


def _raw(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [feeds.read_table(spark, base_dir, n) for n in names]


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    marketplace, international = _raw(spark, base_dir, feeds.MARKETPLACE, feeds.INTERNATIONAL)
    return union_channels(stage_marketplace(marketplace, REPAIR), stage_international(international, REPAIR))


def _written_once(df: DataFrame) -> DataFrame:
    """A result that later steps read more than once, in a folder of this run."""
    path = job_folder(df.sparkSession, "reuse")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _order_table(base_dir: str) -> str:
    return f"order_fact_{source_id(base_dir)}"


def build_order_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per marketplace order. Stored in buckets of order_id, replacing the previous table."""
    fact = order_reports.build_order_fact(*_raw(spark, base_dir, feeds.MARKETPLACE))
    return replace_bucketed(fact, table_folder(spark, base_dir, "order_fact"), _order_table(base_dir), "order_id", ORDER_BUCKETS)


def stored_order_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact as the last complete run stored it, joined by order_id without a shuffle."""
    return read_bucketed(spark, table_folder(spark, base_dir, "order_fact"), _order_table(base_dir), "order_id", ORDER_BUCKETS)


def products_bought_together(spark: SparkSession, base_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products that several marketplace orders contain together, with their lift."""
    contents = _written_once(order_reports.baskets(*_raw(spark, base_dir, feeds.MARKETPLACE)))
    return order_reports.products_bought_together(contents, min_orders)


def promotion_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, orders, net sales and cancellations per promotion code, beside sales without any."""
    return order_reports.promotion_performance(*_raw(spark, base_dir, feeds.MARKETPLACE))


def _product_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return assortment.build_product_master(
        *_raw(spark, base_dir, feeds.SKU_PRICES, feeds.STOCK_REPORT, feeds.MARKETPLACE, feeds.INTERNATIONAL))


def build_product_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Style, category and size of every product, from whichever source has them. Stored, replacing the previous table."""
    return replace_stored(_product_master(spark, base_dir), table_folder(spark, base_dir, "product_master"))


def category_sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net units, net revenue and products sold by month and category, with subtotals and grand total."""
    return assortment.category_sales_cube(_staged(spark, base_dir), _product_master(spark, base_dir))


def reconcile_stock_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock changes between snapshots against net units sold: goods received or lost per product and period."""
    return assortment.reconcile_stock_movement(_raw(spark, base_dir, feeds.STOCK_HISTORY, feeds.STOCK_REPORT), _staged(spark, base_dir))


def find_implausible_prices(spark: SparkSession, base_dir: str, factor: float = 5) -> DataFrame:
    """Sales lines whose unit price is more than ``factor`` times off the product's median."""
    return assortment.find_implausible_prices(*_raw(spark, base_dir, feeds.MARKETPLACE, feeds.INTERNATIONAL), _written_once, factor)


def segment_wholesale_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wholesale customers with scores for recency, frequency and value."""
    return customers.segment_wholesale_customers(*_raw(spark, base_dir, feeds.INTERNATIONAL), _written_once)


def forecast_sku_demand(spark: SparkSession, base_dir: str, horizon: int = demand.HORIZON_WEEKS) -> DataFrame:
    """Expected net units per product for each of the coming weeks."""
    sales = aggregate_measures(line_values(_staged(spark, base_dir))).select("sku", "sale_date", "net_quantity")
    return demand.forecast_sku_demand(_written_once(sales), horizon)
