"""Ranks and medians over groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Writes a result once and returns it as stored, for steps that have to read the same rows twice.
Store = Callable[[DataFrame], DataFrame]


def with_smaller(values: DataFrame, order: str, weight: str, store: Store, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``smaller``: the sum of ``weight`` over the rows with the same keys and a smaller ``order``.

    ``values`` has one row per combination of keys and ``order``.  The rows are
    sorted across all tasks; each task adds up its own share, and the shares'
    totals carry the sums over from task to task.
    """
    placed = store(values.repartitionByRange(*keys, order).withColumn("part", F.spark_partition_id()))
    totals = placed.groupBy("part", *keys).agg(F.sum(weight).alias("total"))
    before = (Window.unboundedPreceding, -1)
    if keys:
        earlier = F.sum("total").over(Window.partitionBy(*keys).orderBy("part").rowsBetween(*before))
        totals = totals.select("part", *keys, F.coalesce(earlier, F.lit(0)).alias("earlier"))
    else:  # one total per task: few enough for the driver, unlike the rows
        rows, earlier = [], 0
        for part, total in sorted(totals.collect()):
            rows.append((part, earlier))
            earlier += total
        totals = F.broadcast(values.sparkSession.createDataFrame(rows, "part int, earlier bigint"))
    own = F.sum(weight).over(Window.partitionBy("part", *keys).orderBy(order).rowsBetween(*before))
    return (placed.join(totals, ["part", *keys])
            .withColumn("smaller", (F.col("earlier") + F.coalesce(own, F.lit(0))).cast("bigint"))
            .select(*values.columns, "smaller"))


def exact_medians(values: DataFrame, key: str, value: str, store: Store) -> DataFrame:
    """(key, median, n): the exact median of a DOUBLE per key, the mean of the two middle values if their number is even.

    Equal values are counted first, so that only distinct ones are sorted.
    """
    counts = values.groupBy(key, value).agg(F.count("*").alias("uses"))
    sizes = values.groupBy(key).agg(F.count("*").alias("n"))
    ranked = with_smaller(counts, value, "uses", store, (key,)).join(sizes, key)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)  # ranks of the middle values, from 1
    middle = ranked.where((F.col("smaller") < high) & (F.col("smaller") + F.col("uses") >= low))
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median"), F.max("n").alias("n"))
