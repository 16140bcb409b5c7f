"""Incremental upkeep of the stored sales fact.

Each batch takes the feed lines that arrived (``ingested_at``) after the
last merged batch, up to a cut-off, aggregates them per
``(sale_date, sku)`` and merges them into the stored fact: affected rows
are summed with the new measures, new keys are inserted.  Late lines
simply land in old months.

Layout below the state folder::

    fact/sale_month=YYYY-MM/   the stored fact, exact money as DECIMAL
    batches/NNNNNNNN/bounds    (low, high] arrival window of the batch
    batches/NNNNNNNN/delta     the batch's lines aggregated per (sale_date, sku)
    batches/NNNNNNNN/merged    new content of the months the batch touches
    log/                       one row per committed batch (append only)

Only months touched by a batch are rewritten (dynamic partition
overwrite), so a batch costs in proportion to the months it touches, not
to the whole history.  The new content is first written under the batch's
own folder, then copied over the affected months, then the batch is
logged.  A batch that stops part-way is finished on the next call from
its written state with its original window, and re-copying the same
months is harmless, so no line is ever counted twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ..functions.calendar import year_month
from ..operators.fact import aggregate_measures, line_values, publish_fact
from ..operators.staging import REPAIR, stage_international, stage_marketplace, union_channels
from .storage import is_complete, path_exists

_STATE_MONEY = "decimal(38,2)"
_MEASURES = (
    "gross_quantity",
    "gross_revenue_local",
    "cancelled_quantity",
    "cancelled_revenue_local",
    "net_quantity",
    "net_revenue_local",
)
_LOG_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("low", TimestampType(), True),
        StructField("high", TimestampType(), False),
    ]
)


_DELTA_SCHEMA = "sale_date date, sku string, " + ", ".join(
    f"{m} {_STATE_MONEY if m.endswith('revenue_local') else 'bigint'}" for m in _MEASURES) + ", sale_month string"


def _state_types(df: DataFrame) -> DataFrame:
    return df.select(
        "sale_date",
        "sku",
        *[
            F.col(m).cast(_STATE_MONEY if m.endswith("revenue_local") else "bigint").alias(m)
            for m in _MEASURES
        ],
        "sale_month",
    )


def _committed(spark: SparkSession, state: str) -> tuple[int, datetime | None]:
    """Last committed batch id and its arrival cut-off (0, None when nothing is merged yet)."""
    log = f"{state}/log"
    if not path_exists(spark, log):
        return 0, None
    row = spark.read.schema(_LOG_SCHEMA).parquet(log).agg(F.max("batch_id").alias("b"), F.max("high").alias("h")).first()
    return (int(row.b), row.h) if row.b is not None else (0, None)


def _batch_dir(state: str, batch_id: int) -> str:
    return f"{state}/batches/{batch_id:08d}"


def stored_fact(spark: SparkSession, state: str) -> DataFrame:
    """The stored fact in the published schema (empty with that schema before the first merge)."""
    path = f"{state}/fact"
    if path_exists(spark, path):
        return publish_fact(spark.read.parquet(path))
    empty = spark.createDataFrame(
        [],
        "sale_date date, sku string, gross_quantity bigint, gross_revenue_local double, cancelled_quantity bigint, "
        "cancelled_revenue_local double, net_quantity bigint, net_revenue_local double",
    )
    return empty


def _staged_arrivals(marketplace: DataFrame, international: DataFrame, low, high) -> DataFrame:
    def window(df: DataFrame) -> DataFrame:
        cond = F.col("ingested_at") <= F.lit(high)
        if low is not None:
            cond = cond & (F.col("ingested_at") > F.lit(low))
        return df.where(cond)

    return union_channels(
        stage_marketplace(window(marketplace), REPAIR),
        stage_international(window(international), REPAIR),
    )


def _run_batch(spark: SparkSession, marketplace: DataFrame, international: DataFrame, state: str,
               batch_id: int, low, high) -> None:
    bdir = _batch_dir(state, batch_id)
    delta_path, merged_path = f"{bdir}/delta", f"{bdir}/merged"
    if not is_complete(spark, merged_path):
        if not is_complete(spark, delta_path):
            # the batch's lines aggregated per (sale_date, sku): the only pass over the raw feeds
            delta = aggregate_measures(line_values(_staged_arrivals(marketplace, international, low, high)))
            _state_types(delta.withColumn("sale_month", year_month("sale_date"))).write.mode("overwrite").parquet(
                delta_path
            )
        delta = spark.read.schema(_DELTA_SCHEMA).parquet(delta_path)
        # months touched by this batch: at most one label per calendar month
        months = [r.sale_month for r in delta.select("sale_month").distinct().collect()]
        if not months:  # no usable line arrived: nothing to merge
            _log_batch(spark, state, batch_id, low, high)
            return
        fact_path = f"{state}/fact"
        if path_exists(spark, fact_path):
            existing = _state_types(spark.read.parquet(fact_path).where(F.col("sale_month").isin(months)))
            combined = existing.unionByName(_state_types(delta))
        else:
            combined = _state_types(delta)
        # Range-partition by month, day and SKU, then sum per key within each
        # range: one shuffle serves both the merge and the write.  Each task
        # writes a contiguous run of keys into one or two month folders, and even
        # a day holding most of the rows is split across tasks.
        merged = (
            combined.repartitionByRange("sale_month", "sale_date", "sku")
            .groupBy("sale_date", "sku", "sale_month")
            .agg(*[F.sum(m).alias(m) for m in _MEASURES])
        )
        _state_types(merged).write.mode("overwrite").partitionBy("sale_month").parquet(merged_path)
    new_content = spark.read.parquet(merged_path)
    (
        _state_types(new_content)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_month")
        .parquet(f"{state}/fact")
    )
    _log_batch(spark, state, batch_id, low, high)


def _log_batch(spark: SparkSession, state: str, batch_id: int, low, high) -> None:
    """Commit a batch: one appended log row, written only after its months are in place."""
    spark.createDataFrame([(batch_id, low, high)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{state}/log"
    )


def merge_new_lines(spark: SparkSession, marketplace: DataFrame, international: DataFrame, state: str,
                    up_to: datetime | None = None) -> int:
    """Merge lines that arrived after the last merged batch, up to ``up_to`` (default: all), into the stored fact.

    Returns the id of the last committed batch.  An interrupted batch is
    finished first, with its original window.
    """
    last_id, last_high = _committed(spark, state)
    pending = _batch_dir(state, last_id + 1)
    if is_complete(spark, f"{pending}/bounds"):
        b = spark.read.parquet(f"{pending}/bounds").first()
        _run_batch(spark, marketplace, international, state, last_id + 1, b.low, b.high)
        last_id, last_high = last_id + 1, b.high
    if up_to is None:
        up_to = (
            marketplace.select("ingested_at")
            .unionByName(international.select("ingested_at"))
            .agg(F.max("ingested_at").alias("m"))
            .first()
            .m
        )
    if up_to is None or (last_high is not None and up_to <= last_high):
        return last_id
    batch_id = last_id + 1
    spark.createDataFrame([(batch_id, last_high, up_to)], _LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{_batch_dir(state, batch_id)}/bounds"
    )
    _run_batch(spark, marketplace, international, state, batch_id, last_high, up_to)
    return batch_id
