"""Data-quality checks and reconciliations, each a job that returns a table.

No check collects rows or fails on its own; callers decide (see
:func:`bazaarflow.sources.warehouse.assert_mart_ready`).  Where two
totals are compared they are computed as one aggregate over a tagged
union of both inputs, so no join is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fact import CANCELLED


def _compare_totals(left: DataFrame, right: DataFrame, value_type: str = "bigint") -> DataFrame:
    """One row: staging_total, fact_total, is_match from two one-column inputs tagged by side."""
    tagged = left.select(F.lit(True).alias("__left"), F.col("v")).unionByName(
        right.select(F.lit(False).alias("__left"), F.col("v"))
    )
    return tagged.agg(
        F.coalesce(F.sum(F.when(F.col("__left"), F.col("v"))), F.lit(0)).cast(value_type).alias("staging_total"),
        F.coalesce(F.sum(F.when(~F.col("__left"), F.col("v"))), F.lit(0)).cast(value_type).alias("fact_total"),
    ).withColumn("is_match", F.col("staging_total") == F.col("fact_total"))


def reconcile_gross_quantity(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """All staged units against the fact's gross units; the gap is units on lines without date or SKU."""
    return _compare_totals(
        staged.select(F.col("quantity").cast("bigint").alias("v")),
        fact.select(F.col("gross_quantity").cast("bigint").alias("v")),
    )


def reconcile_cancelled_quantity(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged units with status exactly CANCELLED against the fact's cancelled units."""
    return _compare_totals(
        staged.where(F.col("status") == CANCELLED).select(F.col("quantity").cast("bigint").alias("v")),
        fact.select(F.col("cancelled_quantity").cast("bigint").alias("v")),
    )


def key_has_duplicates(df: DataFrame, keys: tuple[str, ...], table_name: str) -> DataFrame:
    """One row: whether any key value (NULLs equal) occurs on two or more rows."""
    return (
        df.groupBy(*keys)
        .count()
        .agg(F.coalesce(F.max(F.col("count")) > 1, F.lit(False)).alias("has_duplicates"))
        .select(F.lit(table_name).alias("table_name"), "has_duplicates")
    )


def check_key_unique(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per table: has_duplicates over its declared key."""
    return reduce(
        DataFrame.unionByName, [key_has_duplicates(df, keys, name) for name, (df, keys) in tables.items()]
    )


def null_counts(df: DataFrame, columns: tuple[str, ...], table_name: str) -> DataFrame:
    """One row per column: its NULL count, from a single aggregate pass over the table."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in columns])
    stacked = ", ".join(f"'{c}', `n__{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )


def check_not_null(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per declared NOT NULL column of each table: how many rows hold NULL."""
    return reduce(DataFrame.unionByName, [null_counts(df, cols, name) for name, (df, cols) in tables.items()])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeats included."""
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ],
    )


def reconcile_revenue_totals(fact: DataFrame, kpis: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per KPI: the exact sum of its revenue column and whether it equals the fact's net revenue.

    All totals come from one aggregate over a tagged union of the KPI
    revenue columns and the fact's net revenue, in exact cents; the wide
    result is unpivoted to one row per KPI.  No join is involved.
    """
    money = "decimal(38,2)"
    names = list(kpis)
    parts = [fact.select(F.lit(-1).alias("__src"), F.col("net_revenue_local").cast(money).alias("v"))]
    for i, name in enumerate(names):
        df, col = kpis[name]
        parts.append(df.select(F.lit(i).alias("__src"), F.col(col).cast(money).alias("v")))
    zero = F.lit(0).cast(money)
    wide = reduce(DataFrame.unionByName, parts).agg(
        F.coalesce(F.sum(F.when(F.col("__src") == -1, F.col("v"))), zero).alias("fact_total"),
        *[F.coalesce(F.sum(F.when(F.col("__src") == i, F.col("v"))), zero).alias(f"t{i}") for i in range(len(names))],
    )
    stacked = ", ".join(f"'{n}', `t{i}`" for i, n in enumerate(names))
    return wide.selectExpr("fact_total", f"stack({len(names)}, {stacked}) as (kpi, total)").select(
        "kpi",
        F.col("total").cast("double").alias("total_net_revenue"),
        (F.col("total") == F.col("fact_total")).alias("matches_fact"),
    )
