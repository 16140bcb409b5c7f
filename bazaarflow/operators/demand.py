"""Weekly demand forecasts per product, for many products with few sales each."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import week_start

#: Candidate smoothing weights; each product takes the one that would have forecast its own past best.
WEIGHTS = (0.05, 0.1, 0.2, 0.4)
HORIZON_WEEKS = 4
#: Weeks of history that count: older sales say little, and misread dates lie decades back.
HISTORY_WEEKS = 104
#: A week counts with at most so many times the median of the product's weeks with sales: bulk orders and misread units don't come again.
HIGHEST = 2


def weekly_units(sales: DataFrame) -> DataFrame:
    """(sku, next_week, units): net units per week as one array per product, for the last HISTORY_WEEKS full weeks of the data.

    ``sales`` holds (sku, sale_date, net_quantity).  All arrays span the same
    weeks, with 0 where nothing was sold; returns beyond sales count as 0 too.
    """
    first, end = sales.agg(week_start(F.min("sale_date")), week_start(F.date_add(F.max("sale_date"), 1))).first()
    if first:
        first = max(first, end - timedelta(weeks=HISTORY_WEEKS))
    weeks = (end - first).days // 7 if first else 0
    week = F.floor(F.datediff("sale_date", F.lit(first).cast("date")) / 7).cast("int")
    sums = sales.where((F.col("sale_date") >= F.lit(first).cast("date")) & (F.col("sale_date") < F.lit(end).cast("date"))).groupBy("sku", week.alias("week")).agg(
        F.greatest(F.sum("net_quantity"), F.lit(0)).cast("double").alias("units"))
    by_week = sums.groupBy("sku").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("m"))
    filled = F.transform(F.sequence(F.lit(0), F.lit(max(weeks - 1, 0))), lambda w: F.coalesce(F.try_element_at("m", w), F.lit(0.0)))
    return by_week.select("sku", F.lit(end).cast("date").alias("next_week"), filled.alias("units"))


def smoothed_demand(units: np.ndarray) -> np.ndarray:
    """Expected weekly units per row of a (products, weeks) matrix, by exponential smoothing.

    Every weight runs over all products at once.  The weight with the smallest
    error of one-week-ahead forecasts is taken, product by product.
    """
    sold = np.ma.masked_less_equal(units, 0)
    units = np.minimum(units, HIGHEST * np.ma.median(sold, axis=1).filled(0)[:, None])
    levels, errors = [], []
    for weight in WEIGHTS:
        level = units[:, :4].mean(axis=1)
        error = np.zeros(len(units))
        for week in units.T:
            error += np.abs(week - level)
            level = level + weight * (week - level)
        levels.append(level)
        errors.append(error)
    best = np.argmin(errors, axis=0)
    return np.array(levels)[best, np.arange(len(units))]


def forecast_sku_demand(sales: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """(sku, week_start, forecast_units): expected net units for each of the next ``horizon`` weeks.

    The first of them follows the last full week of the data.  Products without
    sales in the history before it have no row.
    """
    def forecast(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame[["sku", "next_week"]].assign(forecast_units=smoothed_demand(np.stack(frame["units"])))

    expected = weekly_units(sales).mapInPandas(forecast, "sku string, next_week date, forecast_units double")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead")
    return expected.select("*", ahead).select("sku", F.expr("date_add(next_week, 7 * ahead)").alias("week_start"), "forecast_units")
