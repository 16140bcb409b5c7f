"""Publishing round trips: CSV outputs, the catalog mart, JDBC, the full refresh, incremental merges and the stream."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from bazaarflow.operators.fact import build_sales_fact
from bazaarflow.operators.staging import REPAIR, stage_international, stage_marketplace, union_channels
from bazaarflow.plans import incremental, publish
from bazaarflow.plans.jobs import _fact
from bazaarflow.sources import feeds
from bazaarflow.streaming.marketplace_daily import published_daily, start_marketplace_daily


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_kpi_files_report_rows_written(spark, small_dir, scratch):
    fact = _fact(spark, small_dir)
    counts = {r.kpi: r.row_count for r in publish.build_kpi_files(fact, os.path.join(scratch, "kpi")).collect()}
    skus = fact.select("sku").distinct().count()
    assert counts == {
        "daily": fact.select("sale_date").distinct().count(),
        "top10_products": min(10, skus),
        "cancel_rate": skus,
        "monthly_trend": fact.select(F.date_format("sale_date", "yyyy-MM")).distinct().count(),
    }


def test_mart_load_is_repeatable(spark, small_dir, scratch):
    from bazaarflow.operators import dimensions as dims

    fact = _fact(spark, small_dir)
    loc = os.path.join(scratch, "mart")
    first = _rows(publish.load_mart(fact, dims.build_dim_date(fact), dims.build_dim_product(fact), loc, "mart_test"))
    second = _rows(publish.load_mart(fact, dims.build_dim_date(fact), dims.build_dim_product(fact), loc, "mart_test"))
    assert first == second and all(r[3] for r in first)
    assert spark.table("mart_test.sales_fact").count() == fact.count()


def test_mart_load_refuses_duplicate_keys(spark, small_dir, scratch):
    import pytest

    from bazaarflow.operators import dimensions as dims

    fact = _fact(spark, small_dir)
    doubled = fact.unionByName(fact.limit(1))
    with pytest.raises(ValueError):
        publish.load_mart(doubled, dims.build_dim_date(fact), dims.build_dim_product(fact),
                          os.path.join(scratch, "mart"), "mart_refused")


def test_refresh_reruns_to_the_same_outputs(spark, small_dir, scratch):
    m = feeds.read_table(spark, small_dir, feeds.MARKETPLACE)
    i = feeds.read_table(spark, small_dir, feeds.INTERNATIONAL)
    out = os.path.join(scratch, "refresh")
    first = _rows(publish.refresh_sales_mart(spark, m, i, out, schema="mart_refresh"))
    # a stop part-way: the fact and one KPI output are lost, then the run is started again
    shutil.rmtree(os.path.join(out, "sales_fact"))
    shutil.rmtree(os.path.join(out, "kpi", "daily"))
    again = _rows(publish.refresh_sales_mart(spark, m, i, out, schema="mart_refresh"))
    assert first == again
    assert dict(first)["sales_fact"] == spark.read.parquet(os.path.join(out, "sales_fact")).count()


def _full_fact(spark, m, i):
    return build_sales_fact(union_channels(stage_marketplace(m, REPAIR), stage_international(i, REPAIR)))


def test_incremental_batches_equal_one_full_build(spark, small_dir, scratch):
    m = feeds.read_table(spark, small_dir, feeds.MARKETPLACE)
    i = feeds.read_table(spark, small_dir, feeds.INTERNATIONAL)
    arrivals = sorted(r.t for r in m.select(F.col("ingested_at").alias("t")).distinct().collect())
    cuts = [arrivals[len(arrivals) // 3], arrivals[2 * len(arrivals) // 3]]
    state = os.path.join(scratch, "state")
    for cut in cuts:
        incremental.merge_new_lines(spark, m, i, state, up_to=cut)
    # the same cut again merges nothing
    incremental.merge_new_lines(spark, m, i, state, up_to=cuts[-1])
    incremental.merge_new_lines(spark, m, i, state)
    assert _rows(incremental.stored_fact(spark, state)) == _rows(_full_fact(spark, m, i))


def test_incremental_resumes_an_interrupted_batch(spark, small_dir, scratch, monkeypatch):
    m = feeds.read_table(spark, small_dir, feeds.MARKETPLACE)
    i = feeds.read_table(spark, small_dir, feeds.INTERNATIONAL)
    arrivals = sorted(r.t for r in m.select(F.col("ingested_at").alias("t")).distinct().collect())
    state = os.path.join(scratch, "state")
    incremental.merge_new_lines(spark, m, i, state, up_to=arrivals[len(arrivals) // 2])

    # the second batch rewrites its months in the stored fact, then stops before it is committed
    def stop(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(incremental, "_log_batch", stop)
    try:
        incremental.merge_new_lines(spark, m, i, state)
    except RuntimeError:
        pass
    monkeypatch.undo()
    incremental.merge_new_lines(spark, m, i, state)
    assert _rows(incremental.stored_fact(spark, state)) == _rows(_full_fact(spark, m, i))


def test_stream_restart_gives_the_same_daily_table(spark, small_dir, scratch):
    raw = feeds.read_table(spark, small_dir, feeds.MARKETPLACE)
    landing = os.path.join(scratch, "landing")
    cut = raw.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    raw.where(F.unix_micros("ingested_at") <= cut).write.parquet(os.path.join(landing, "part1"))
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "daily")
    flat = os.path.join(scratch, "feed")
    os.makedirs(flat)
    for f in os.listdir(os.path.join(landing, "part1")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(landing, "part1", f), os.path.join(flat, "a-" + f))
    start_marketplace_daily(spark, flat, ckpt, out).awaitTermination()
    first = published_daily(spark, out).count()
    # the rest arrives later, late lines included; the restarted query resumes from its checkpoint
    raw.where(F.unix_micros("ingested_at") > cut).write.parquet(os.path.join(landing, "part2"))
    for f in os.listdir(os.path.join(landing, "part2")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(landing, "part2", f), os.path.join(flat, "b-" + f))
    start_marketplace_daily(spark, flat, ckpt, out).awaitTermination()
    daily = published_daily(spark, out)
    staged = stage_marketplace(raw, REPAIR)
    expected = build_sales_fact(staged).groupBy("sale_date").agg(
        F.sum("net_quantity").alias("q"), F.sum(F.col("net_revenue_local").cast("decimal(18,2)")).cast("double").alias("r"))
    assert first > 0
    assert _rows(daily) == _rows(expected)
