"""Continuously maintained daily net units and revenue of the marketplace channel.

Delivered feed files are read as a file stream, staged with the repair
rules and aggregated per sale date in Spark's state store.  There is no
watermark on purpose: a line arriving months late must still update its
day, so no lateness cut-off may drop it.  The state holds one row per
sale date, which grows with the calendar, not with the number of lines,
so keeping all of it is cheap.

Each micro-batch publishes the complete daily table (one row per day) as a
new version: readers always find a whole table, and a replayed batch is
harmless.  Progress lives
in the checkpoint folder, so a restarted query resumes where it stopped
and ends with the same table as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.fact import keyed_line_measures, line_values
from ..operators.staging import REPAIR, stage_marketplace
from ..plans.storage import is_directory, read_stored, replace_stored


def daily_net_from_lines(staged: DataFrame) -> DataFrame:
    """Per sale date: net units and exact net revenue over staged lines (as the fact would sum them)."""
    m = keyed_line_measures(line_values(staged), ("sale_date",))
    return m.select(
        "sale_date",
        (F.col("gross_quantity") - F.col("cancelled_quantity")).alias("total_net_quantity"),
        (F.col("gross_revenue_local") - F.col("cancelled_revenue_local")).alias("total_net_revenue"),
    )


def _publish(output_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        daily = batch.select(
            "sale_date",
            F.col("total_net_quantity").cast("bigint").alias("total_net_quantity"),
            F.col("total_net_revenue").cast("double").alias("total_net_revenue"),
        )
        replace_stored(daily, output_path)

    return write


def start_marketplace_daily(
    spark: SparkSession,
    feed_path: str,
    checkpoint_path: str,
    output_path: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
    processing_time: str = "1 minute",
    schema: StructType | None = None,
) -> StreamingQuery:
    """Start the stream over the marketplace feed at ``feed_path``.

    ``feed_path`` is a landing folder of Parquet files, or a single Parquet
    file (then its folder is watched for files of that name).  With
    ``available_now`` the query processes everything delivered so far in
    bounded micro-batches and stops; otherwise it polls every
    ``processing_time``.  ``schema`` is the raw feed's schema; by default it
    is read from the files already delivered.
    """
    schema = schema or spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, feed_path):
        raw = reader.parquet(feed_path)
    else:
        folder, _, name = feed_path.rstrip("/").rpartition("/")
        raw = reader.option("pathGlobFilter", name).parquet(folder)
    daily = daily_net_from_lines(stage_marketplace(raw, REPAIR))
    writer = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_publish(output_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def published_daily(spark: SparkSession, output_path: str) -> DataFrame:
    """The daily table as last published by the stream."""
    return read_stored(spark, output_path)
