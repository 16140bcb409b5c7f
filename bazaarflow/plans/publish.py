"""Publishing jobs: KPI files, the mart load and the full refresh.

The full refresh writes every layer once and reads the next layer from
what was written (staging -> fact -> dimensions, KPIs, mart, calendar).
Written layers cut the lineage, so a lost executor costs at most the step
in flight, and every later step scans compact Parquet instead of
re-parsing the raw text.  Each output is replaced, never appended; a run
restarted with the same folder skips the outputs already complete and
redoes the rest, so it ends exactly as one complete run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import build_dim_date, build_dim_product, extend_calendar
from ..operators.fact import build_sales_fact
from ..operators.kpi import kpi_cancel_rate, kpi_daily, kpi_monthly, kpi_top_products
from ..operators.staging import REPAIR, stage_international, stage_marketplace, staging_table, union_channels
from ..sources.warehouse import MART_SCHEMA, assert_mart_ready, ensure_mart, replace_table, scan_table, write_csv
from .storage import is_complete

# The four file KPIs and their output names.
KPI_FILES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily": kpi_daily,
    "top10_products": kpi_top_products,
    "cancel_rate": kpi_cancel_rate,
    "monthly_trend": kpi_monthly,
}


def _count_rows(named: dict[str, DataFrame], label: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias(label), "row_count")
            for n, df in named.items()
        ],
    )


def build_kpi_files(fact: DataFrame, output_dir: str, skip_complete: bool = False) -> DataFrame:
    """Write the four file KPIs as CSV folders with a header; return rows written per KPI.

    Counts are read back from the written files.
    """
    spark = fact.sparkSession
    written = {}
    for name, kpi in KPI_FILES.items():
        df = kpi(fact)
        path = f"{output_dir}/{name}"
        if not (skip_complete and is_complete(spark, path)):
            write_csv(df, path)
        written[name] = spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
    return _count_rows(written, "kpi")


def load_mart(
    fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, location: str | None = None, schema: str = MART_SCHEMA
) -> DataFrame:
    """Create the mart if absent, check keys and NOT NULLs, replace the three tables, verify counts.

    Returns table_name, source_rows, target_rows, is_match.
    """
    spark = fact.sparkSession
    sources = {"sales_fact": fact, "dim_date": dim_date, "dim_product": dim_product}
    ensure_mart(spark, location, schema)
    assert_mart_ready(sources)
    for table, df in sources.items():
        replace_table(df, table, schema)
    src = _count_rows(sources, "table_name").withColumnRenamed("row_count", "source_rows")
    tgt = _count_rows({t: scan_table(spark, t, schema) for t in sources}, "table_name").withColumnRenamed(
        "row_count", "target_rows"
    )
    # two three-row count tables joined on the table name
    return src.join(tgt, "table_name", "inner").select(
        "table_name", "source_rows", "target_rows", (F.col("source_rows") == F.col("target_rows")).alias("is_match")
    )


def refresh_sales_mart(spark: SparkSession, marketplace: DataFrame, international: DataFrame, out: str,
                       schema: str = MART_SCHEMA, kpi_dir: str | None = None, mart_dir: str | None = None) -> DataFrame:
    """Raw feeds to staging, fact, dimensions, KPI files, mart and dense calendar in one run.

    ``out`` is the run's folder on shared storage.  The KPI files and the mart
    lie there too unless they have places of their own, whose content is then
    replaced.  Returns output and row_count for each published output, counted
    from what was written.
    """

    def publish(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{out}/{name}"
        if not is_complete(spark, path):
            build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    stg_m = publish("stg_marketplace", lambda: staging_table(stage_marketplace(marketplace, REPAIR)))
    stg_i = publish("stg_international", lambda: staging_table(stage_international(international, REPAIR)))
    fact = publish("sales_fact", lambda: build_sales_fact(union_channels(stg_m, stg_i)))
    dim_date = publish("dim_date", lambda: build_dim_date(fact))
    dim_product = publish("dim_product", lambda: build_dim_product(fact))
    kpi_counts = build_kpi_files(fact, kpi_dir or f"{out}/kpi", skip_complete=kpi_dir is None)
    mart = load_mart(fact, dim_date, dim_product, location=mart_dir or f"{out}/mart", schema=schema)
    dense = publish("dim_date_dense", lambda: extend_calendar(dim_date))
    lost = [r.table_name for r in mart.where(~F.col("is_match")).collect()]
    if lost:
        raise ValueError(f"mart load incomplete: stored row counts differ in {lost}")
    counts = _count_rows(
        {
            "stg_marketplace": stg_m,
            "stg_international": stg_i,
            "sales_fact": fact,
            "dim_date": dim_date,
            "dim_product": dim_product,
            "dim_date_dense": dense,
        },
        "output",
    )
    kpis = kpi_counts.select(F.concat(F.lit("kpi_"), F.col("kpi")).alias("output"), "row_count")
    return counts.unionByName(kpis)
