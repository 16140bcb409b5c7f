"""Wholesale customers rated by how lately, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import null_if_missing, strip_outer_space
from .ranking import Store, with_smaller
from .staging import REPAIR, stage_international

#: Each score and the measure that it rates.
SCORES = {"recency_score": "last_sale_date", "frequency_score": "purchase_days", "monetary_score": "revenue"}
BEST = 5


def wholesale_customers(international: DataFrame) -> DataFrame:
    """(customer, last_sale_date, purchase_days, revenue) over the usable lines of the wholesale export.

    Shifted lines hold the buyer in the date column: text with a letter there is one.
    """
    shifted = null_if_missing("date")
    name = F.coalesce(null_if_missing("customer"), F.when(shifted.rlike(r"\p{L}"), shifted))
    lines = stage_international(international.withColumn("buyer", F.upper(strip_outer_space(name))), REPAIR, keep=("buyer",))
    daily = lines.where(F.col("buyer") != "").groupBy("buyer", "sale_date").agg(F.sum("revenue_local").alias("revenue"))
    return daily.groupBy(F.col("buyer").alias("customer")).agg(
        F.max("sale_date").alias("last_sale_date"), F.count("*").alias("purchase_days"), F.sum("revenue").alias("revenue"))


def segment_wholesale_customers(international: DataFrame, store: Store) -> DataFrame:
    """The customers with three scores from 1 to 5 (best), by the share of customers with a smaller value.

    Equal values share a score.
    """
    customers = store(wholesale_customers(international))
    n = customers.count()
    rated = customers
    for score, measure in SCORES.items():
        values = customers.groupBy(measure).agg(F.count("*").alias("uses"))
        ranks = with_smaller(values, measure, "uses", store).select(
            measure, (F.lit(1) + F.floor(F.lit(BEST) * F.col("smaller") / F.lit(max(n, 1)))).cast("int").alias(score))
        rated = rated.join(ranks, measure)
    return rated.select("customer", "last_sale_date", "purchase_days", F.col("revenue").cast("double").alias("revenue"), *SCORES)
