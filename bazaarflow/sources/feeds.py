"""Reading the raw inputs.

The raw inputs are stored one table per Parquet dataset under a base
folder (``<base>/<name>.parquet``) or delivered as CSV exports.  Either way
every business cell is text; readers never infer types, so the staging
jobs decide once, explicitly, how each cell is parsed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import MISSING_TOKENS, null_if_missing

MARKETPLACE = "marketplace_orders"
INTERNATIONAL = "international_orders"
SKU_PRICES = "sku_prices"
STOCK_REPORT = "stock_report"
STOCK_HISTORY = "stock_history"
EXPENSE_SHEET = "expense_sheet"
LOGISTICS_RATES = "logistics_rates"

RAW_SOURCES: tuple[str, ...] = (MARKETPLACE, INTERNATIONAL, SKU_PRICES, STOCK_REPORT, EXPENSE_SHEET, LOGISTICS_RATES)


# Headers of the wholesale report that differ from the column names by more than letter case.
EXPORT_HEADERS = {"index": "line_id", "GROSS AMT": "gross_amt"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored input table; the scan is lazy and prunes columns and filters."""
    return spark.read.parquet(table_path(base_dir, name))


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Turn every text cell that is a missing-value token into NULL; other cells stay byte for byte."""

    def cell(name: str) -> Column:  # headers of exports may hold dots
        return F.col("`" + name.replace("`", "``") + "`")

    return df.select(
        *[
            null_if_missing(cell(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else cell(f.name)
            for f in df.schema.fields
        ]
    )


def scan_marketplace_feed(raw: DataFrame) -> DataFrame:
    """The marketplace feed as the staging jobs see it: header names, text cells, tokens as NULL."""
    return null_missing_tokens(raw)


def read_csv_feed(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV export with a header, every column as text, quoted fields honoured.

    Missing-value tokens are turned into NULL, as spreadsheet readers do.
    With ``line_breaks`` quoted cells may hold line breaks, and each file is
    read by one task.  Turn it off for large files without such cells: they
    are then split among many tasks.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .csv(path)
    )
    return null_missing_tokens(df)


def may_have_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a cell of a CSV export may hold a line break; large files are split among many tasks to find out.

    A line where a quoted cell is still open has an odd number of quotes.  Lines
    of white space alone count too, since they are rows only when read by whole files.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where((quotes % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]+$")).isEmpty()


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV export exactly as its first line has them; Spark's reader renames empty and repeated ones."""
    lines = spark.read.option("escape", '"').option("multiLine", True).option("emptyValue", "").option("nullValue", None).csv(path)
    first = lines.first()
    return [name or "" for name in first] if first else []


def read_sales_export(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A sales feed's CSV export under the column names that staging uses; names match in any letter case."""
    return read_csv_feed(spark, path, line_breaks).withColumnsRenamed(EXPORT_HEADERS)


def source_profile(tables: dict[str, DataFrame], names: dict[str, list[str]] | None = None) -> DataFrame:
    """Row count, column count and column names of each raw source.

    Column names come from ``names`` or else from each table's schema; the row
    count is one distributed count per table, combined into one result with no join.
    """
    names = names or {name: df.columns for name, df in tables.items()}
    rows = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.lit(len(names[name])).cast("int").alias("n_cols"),
            F.array(*[F.lit(c) for c in names[name]]).cast("array<string>").alias("columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, true NULLs, missing-value tokens, and their sum.

    One aggregate pass per table computes every column's counts; the wide
    result is then unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
            if isinstance(f.dataType, StringType):
                aggs.append(F.count_if(c.isin(*MISSING_TOKENS)).alias(f"t__{f.name}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"t__{f.name}"))
        wide = df.agg(*aggs)
        stacked = ", ".join(f"'{f.name}', `n__{f.name}`, `t__{f.name}`" for f in df.schema.fields)
        long = wide.selectExpr(
            "__rows",
            f"stack({len(df.schema.fields)}, {stacked}) as (column_name, null_count, token_count)",
        )
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("__rows").cast("bigint").alias("rows"),
                F.col("null_count").cast("bigint").alias("null_count"),
                F.col("token_count").cast("bigint").alias("token_count"),
                (F.col("null_count") + F.col("token_count")).cast("bigint").alias("missing_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
