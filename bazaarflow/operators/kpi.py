"""KPIs over the sales fact, the dense calendar and staged lines.

Every function is a lazy ``DataFrame -> DataFrame`` step built from
built-in aggregates and windows.  Revenue is always summed as exact cents
(the fact's DOUBLE values are cent-exact, so they are cast back to
DECIMAL before summing) and published as DOUBLE.

Scale notes: the per-SKU and per-date aggregates shuffle only partial
aggregates.  Calendar-shaped results (one row per day, month or week) are
tiny, so their final sorts and the few global windows over them run on
bounded data.  Joins with the calendar aggregate the fact to one row per
day first, so the join never sees fact-sized input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import iso_dow, iso_week, iso_year, week_start, year_month
from ..functions.numbers import MONEY, money_sum, ratio_or_infinity, ratio_or_null
from .fact import keyed_line_measures, line_values

TOP_N = 10


def _money(c: str) -> F.Column:
    return F.col(c).cast("double").alias(c)


def daily_totals(fact: DataFrame) -> DataFrame:
    """Net units and exact net revenue (DECIMAL) per sale date."""
    return fact.groupBy("sale_date").agg(
        F.sum("net_quantity").cast("bigint").alias("total_net_quantity"),
        money_sum("net_revenue_local").alias("total_net_revenue"),
    )


def kpi_daily(fact: DataFrame) -> DataFrame:
    """Net quantity and revenue per date with sales, in date order."""
    return daily_totals(fact).select("sale_date", "total_net_quantity", _money("total_net_revenue")).orderBy(
        "sale_date"
    )


def sku_revenue_exact(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sku").agg(money_sum("net_revenue_local").alias("total_net_revenue"))


def sku_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per SKU over the whole history."""
    return sku_revenue_exact(fact).select("sku", _money("total_net_revenue"))


def _cancel_sums(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sku").agg(
        F.sum("gross_quantity").cast("bigint").alias("gq"),
        F.sum("cancelled_quantity").cast("bigint").alias("cq"),
        money_sum("cancelled_revenue_local").alias("cr"),
        money_sum("gross_revenue_local").alias("gr"),
    )


def kpi_cancel_rate(fact: DataFrame) -> DataFrame:
    """Per SKU: gross and cancelled sums and rates; 0/0 gives 0, x/0 gives +/-infinity."""
    s = _cancel_sums(fact)
    return s.select(
        "sku",
        F.col("gq").alias("gross_quantity"),
        F.col("cq").alias("cancelled_quantity"),
        F.col("cr").cast("double").alias("cancelled_revenue_local"),
        F.col("gr").cast("double").alias("gross_revenue_local"),
        ratio_or_infinity(F.col("cq"), F.col("gq")).alias("cancel_rate_qty"),
        ratio_or_infinity(F.col("cr"), F.col("gr")).alias("cancel_rate_revenue"),
    ).orderBy("sku")


def kpi_cancel_rate_nullable(fact: DataFrame) -> DataFrame:
    """Per SKU rates where a zero denominator gives NULL; highest revenue rate first, NULLs first."""
    s = _cancel_sums(fact)
    return s.select(
        "sku",
        F.col("gq").alias("gross_qty"),
        F.col("cq").alias("cancelled_qty"),
        F.col("cr").cast("double").alias("cancelled_rev"),
        F.col("gr").cast("double").alias("gross_rev"),
        ratio_or_null(F.col("cq"), F.col("gq")).alias("cancel_rate_qty"),
        ratio_or_null(F.col("cr"), F.col("gr")).alias("cancel_rate_revenue"),
    ).orderBy(F.col("cancel_rate_revenue").desc_nulls_first(), "sku")


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Exact net revenue per 'yyyy-MM' label (map-side partial sums, one row per month and task)."""
    return fact.groupBy(year_month("sale_date").alias("year_month")).agg(
        money_sum("net_revenue_local").alias("total_net_revenue")
    )


def kpi_monthly(fact: DataFrame) -> DataFrame:
    """Monthly net revenue trend, oldest first."""
    return monthly_totals(fact).select("year_month", _money("total_net_revenue")).orderBy("year_month")


def kpi_monthly_star(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly net revenue by joining the fact to the date dimension and grouping by year, month.

    The fact is aggregated to one row per day before the inner join, so
    the join is calendar-sized on both sides.
    """
    daily = daily_totals(fact).select("sale_date", "total_net_revenue")
    return (
        daily.join(dim_date.select("sale_date", "year", "month"), "sale_date", "inner")
        .groupBy("year", "month")
        .agg(F.sum("total_net_revenue").cast("double").alias("total_net_revenue"))
        .orderBy("year", "month")
    )


def kpi_top_products(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n SKUs with the highest net revenue, ties broken by SKU; at most n rows.

    Planned as a per-partition top-n followed by a merge of n rows per
    partition (``TakeOrderedAndProject``), never a full sort.
    """
    return (
        sku_revenue_exact(fact)
        .orderBy(F.col("total_net_revenue").desc(), F.col("sku").asc())
        .limit(n)
        .select("sku", F.col("total_net_revenue").cast("double").alias("total_revenue_local"))
    )


def kpi_top_products_ranked(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """SKUs in the top n distinct revenue levels by dense rank, ties kept.

    Ranks compare exact decimal revenue.  Spark inserts a window group
    limit, so every partition keeps only its rows of rank <= n before the
    single-partition ranking step.
    """
    w = Window.orderBy(F.col("total_net_revenue").desc())
    return (
        sku_revenue_exact(fact)
        .withColumn("rnk", F.dense_rank().over(w).cast("int"))
        .where(F.col("rnk") <= n)
        .orderBy("rnk", F.col("total_net_revenue").desc(), "sku")
        .select("sku", F.col("total_net_revenue").cast("double").alias("total_net_revenue"), "rnk")
    )


def kpi_daily_zero_filled(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net quantity and revenue for every calendar day, 0 on days without sales."""
    daily = daily_totals(fact)
    return (
        calendar.select("sale_date")
        .join(daily, "sale_date", "left")
        .select(
            "sale_date",
            F.coalesce("total_net_quantity", F.lit(0).cast("bigint")).alias("total_net_quantity"),
            F.coalesce("total_net_revenue", F.lit(0).cast(MONEY)).cast("double").alias("total_net_revenue"),
        )
        .orderBy("sale_date")
    )


def _daily_revenue_on_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    daily = daily_totals(fact).select("sale_date", "total_net_revenue")
    return calendar.select("sale_date").join(daily, "sale_date", "left").select(
        "sale_date", F.coalesce("total_net_revenue", F.lit(0).cast(MONEY)).alias("daily_revenue")
    )


def daily_revenue_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Zero-filled daily net revenue with ISO weekday number and name, per calendar day."""
    return (
        _daily_revenue_on_calendar(fact, calendar)
        .select(
            "sale_date",
            iso_dow("sale_date").alias("iso_dow"),
            F.date_format("sale_date", "EEE").alias("dow_name"),
            F.col("daily_revenue").cast("double").alias("daily_revenue"),
        )
    )


def kpi_weekday(daily_by_weekday: DataFrame) -> DataFrame:
    """Mean, total and number of calendar days per weekday, Monday first.

    Days without sales count as zero, so they lower the mean.
    """
    return (
        daily_by_weekday.groupBy("iso_dow", "dow_name")
        .agg(money_sum("daily_revenue").alias("total"), F.count(F.lit(1)).alias("num_days"))
        .select(
            "iso_dow",
            "dow_name",
            (F.col("total").cast("double") / F.col("num_days")).alias("avg_daily_revenue"),
            F.col("total").cast("double").alias("total_revenue"),
            F.col("num_days").cast("bigint").alias("num_days"),
        )
        .orderBy("iso_dow")
    )


def kpi_quarterly(fact: DataFrame) -> DataFrame:
    """Net quantity and revenue per calendar quarter, with the number of days with sales."""
    daily = daily_totals(fact)
    return (
        daily.groupBy(F.year("sale_date").cast("int").alias("year"), F.quarter("sale_date").cast("int").alias("quarter"))
        .agg(
            F.sum("total_net_quantity").cast("bigint").alias("total_net_quantity"),
            F.sum("total_net_revenue").cast("double").alias("total_net_revenue"),
            F.count(F.lit(1)).cast("bigint").alias("days_with_sales"),
        )
        .select(
            "year",
            "quarter",
            F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter_label"),
            "total_net_quantity",
            "total_net_revenue",
            "days_with_sales",
        )
    )


def kpi_iso_week(fact: DataFrame) -> DataFrame:
    """Net quantity and revenue per ISO-8601 week, with the week's Monday."""
    daily = daily_totals(fact)
    return (
        daily.groupBy(iso_year("sale_date").alias("iso_year"), iso_week("sale_date").alias("iso_week"))
        .agg(
            F.min(week_start("sale_date")).alias("week_start"),
            F.sum("total_net_quantity").cast("bigint").alias("total_net_quantity"),
            F.sum("total_net_revenue").cast("double").alias("total_net_revenue"),
        )
    )


def rolling_7day_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily net revenue and its trailing seven-calendar-day sum, for every calendar day.

    The frame is a range of day numbers, so it counts calendar days, not
    rows; the first six days sum fewer days.  The window runs over the
    calendar (one row per day), which is small by construction.
    """
    daily = _daily_revenue_on_calendar(fact, calendar).withColumn("day_no", F.unix_date("sale_date"))
    w = Window.orderBy("day_no").rangeBetween(-6, 0)
    return (
        daily.select(
            "sale_date",
            F.col("daily_revenue").cast("double").alias("daily_net_revenue"),
            F.sum("daily_revenue").over(w).cast("double").alias("rolling_7day_net_revenue"),
        )
    )


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's value and the growth in percent.

    The month before is taken from the preceding row only when it is the
    immediately preceding calendar month, so a month without sales in
    between gives NULL rather than an older month's value.  The window runs
    over one row per month, which is small by construction.
    """
    m = monthly_totals(fact)
    w = Window.orderBy("year_month")
    prev_label = F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), -1), "yyyy-MM")
    prev = F.when(F.lag("year_month").over(w) == prev_label, F.lag("total_net_revenue").over(w))
    total = F.col("total_net_revenue").cast("double")
    return (
        m.select("year_month", total.alias("total_net_revenue"), prev.cast("double").alias("prev_net_revenue"))
        .withColumn(
            "growth_pct",
            F.when(
                F.col("prev_net_revenue") != 0,
                F.lit(100.0) * (F.col("total_net_revenue") - F.col("prev_net_revenue")) / F.col("prev_net_revenue"),
            ),
        )
    )


def top_products_per_month(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per month, SKUs in the top n distinct revenue levels, ties kept.

    The window is partitioned by month, so months rank in parallel; the
    window group limit trims each month's rows before ranking.
    """
    per = fact.groupBy(year_month("sale_date").alias("year_month"), "sku").agg(
        money_sum("net_revenue_local").alias("month_net_revenue")
    )
    w = Window.partitionBy("year_month").orderBy(F.col("month_net_revenue").desc())
    return (
        per.withColumn("rnk", F.dense_rank().over(w).cast("int"))
        .where(F.col("rnk") <= n)
        .select("year_month", "sku", F.col("month_net_revenue").cast("double").alias("month_net_revenue"), "rnk")
    )


def sku_first_last_sale(fact: DataFrame) -> DataFrame:
    """First and last sale date, selling days and net units per SKU."""
    return fact.groupBy("sku").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).cast("bigint").alias("days_with_sales"),
        F.sum("net_quantity").cast("bigint").alias("total_net_quantity"),
    )


def approx_distinct_skus_per_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct SKUs sold per month.

    Sketches merge map-side, so the shuffle carries one small sketch per
    month and task instead of the SKU values; ``rsd`` 1% keeps estimates
    well inside 5% of the exact count.
    """
    return (
        fact.groupBy(year_month("sale_date").alias("year_month"))
        .agg(F.approx_count_distinct("sku", rsd).cast("double").alias("approx_distinct_skus"))
    )


def table_preview(table: DataFrame, keys: tuple[str, ...], n: int = 5) -> DataFrame:
    """The first n rows of a table in key order; a per-partition top-n, not a full sort."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    return table.orderBy(*keys).limit(n)


def fact_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first n fact rows by (sale_date, sku)."""
    return table_preview(fact, ("sale_date", "sku"), n)


def kpi_daily_by_channel(staged: DataFrame) -> DataFrame:
    """Daily net quantity and revenue per sales channel, from staged lines."""
    m = keyed_line_measures(line_values(staged, extra=("channel",)), ("sale_date", "channel"))
    return m.select(
        "sale_date",
        "channel",
        (F.col("gross_quantity") - F.col("cancelled_quantity")).cast("bigint").alias("net_quantity"),
        (F.col("gross_revenue_local") - F.col("cancelled_revenue_local")).cast("double").alias("net_revenue"),
    )


def channel_monthly_revenue(staged: DataFrame) -> DataFrame:
    """Per month and channel: lines, net revenue and cancelled lines."""
    lines = line_values(staged, extra=("channel",)).withColumn("year_month", year_month("sale_date"))
    m = keyed_line_measures(lines, ("year_month", "channel"))
    return m.select(
        "year_month",
        "channel",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("gross_revenue_local") - F.col("cancelled_revenue_local")).cast("double").alias("net_revenue"),
        F.col("cancelled_lines").cast("bigint").alias("cancelled_lines"),
    )
