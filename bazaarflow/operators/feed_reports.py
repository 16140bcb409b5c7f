"""Reports on the raw feeds themselves: status spellings and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from .fact import CANCELLED
from .staging import BASIC, REPAIR, marketplace_columns, stage_international, stage_marketplace


def status_breakdown(marketplace: DataFrame) -> DataFrame:
    """Each distinct raw status (NULL as one group) with its line count and both normalisations.

    The feed is reduced to one row per raw spelling first; the staging
    rules then run on that handful of rows only.
    """
    repair = marketplace_columns(REPAIR)["status"]
    basic = marketplace_columns(BASIC)["status"]
    return (
        marketplace.groupBy("status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .select(
            F.col("status").alias("raw_status"),
            "lines",
            repair.alias("repair_status"),
            basic.alias("basic_status"),
            repair.eqNullSafe(CANCELLED).alias("cancelled_repair"),
            basic.eqNullSafe(CANCELLED).alias("cancelled_basic"),
        )
    )


def late_arrivals_report(marketplace: DataFrame, international: DataFrame, max_delay_days: int) -> DataFrame:
    """Per feed and UTC arrival day: lines, lines later than max_delay_days, oldest late sale date.

    Sale dates follow the repair staging rules; lines the repair rules drop
    are not counted.  Lines without a sale date count in ``lines`` only.
    """
    if max_delay_days < 0:
        raise ValueError("max_delay_days must be non-negative")
    m = stage_marketplace(marketplace, REPAIR, keep=("ingested_at",)).select(
        F.lit("marketplace").alias("feed"), "sale_date", "ingested_at"
    )
    i = stage_international(international, REPAIR, keep=("ingested_at",)).select(
        F.lit("international").alias("feed"), "sale_date", "ingested_at"
    )
    lines = m.unionByName(i).withColumn("arrival_date", utc_date("ingested_at"))
    late = F.col("sale_date").isNotNull() & (F.datediff("arrival_date", "sale_date") > max_delay_days)
    return (
        lines.groupBy("feed", "arrival_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if(late).cast("bigint").alias("late_lines"),
            F.min(F.when(late, F.col("sale_date"))).alias("oldest_late_sale_date"),
        )
    )
