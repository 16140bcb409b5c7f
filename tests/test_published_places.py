"""What a later run finds of an earlier one: outputs are replaced or continued, never doubled."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from bazaarflow.plans import jobs, publish, storage
from bazaarflow.session import job_folder
from bazaarflow.sources import feeds


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.fixture()
def tables(small_dir, scratch) -> str:
    """A folder of feeds of its own, so that each test has its own published places."""
    for name in (feeds.MARKETPLACE, feeds.INTERNATIONAL):
        shutil.copy(feeds.table_path(small_dir, name), feeds.table_path(scratch, name))
    return scratch


def test_kpi_files_replace_earlier_ones(spark, tables):
    first = rows(jobs.build_kpi_files(spark, tables))
    assert rows(jobs.build_kpi_files(spark, tables)) == first
    assert storage.names_in(spark, jobs._kpi_folder(spark, tables)) == ["cancel_rate", "daily", "monthly_trend", "top10_products"]


def test_refresh_resumes_only_stopped_runs(spark, tables, monkeypatch):
    runs = job_folder(spark, "refresh", jobs.source_id(tables))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the mart")

    monkeypatch.setattr(publish, "load_mart", stop)
    with pytest.raises(RuntimeError):
        jobs.refresh_sales_mart(spark, tables)
    monkeypatch.undo()
    first = dict(jobs.refresh_sales_mart(spark, tables).collect())
    assert len(storage.names_in(spark, runs)) == 1  # the stopped run went on
    assert dict(jobs.refresh_sales_mart(spark, tables).collect()) == first
    assert len(storage.names_in(spark, runs)) == 2  # a finished one doesn't
    path = feeds.table_path(tables, feeds.INTERNATIONAL)
    spark.read.parquet(path).limit(0).write.parquet(path + "-new")
    os.rename(path, path + "-old")
    os.rename(path + "-new", path)
    assert dict(jobs.refresh_sales_mart(spark, tables).collect())["stg_international"] == 0


def test_merge_and_stream_continue(spark, tables):
    merged, streamed = rows(jobs.incremental_fact_upsert(spark, tables, batches=1)), rows(jobs.stream_marketplace_daily(spark, tables))
    assert rows(jobs.incremental_fact_upsert(spark, tables)) == merged and rows(jobs.stream_marketplace_daily(spark, tables)) == streamed
    log = spark.read.parquet(f"{job_folder(spark, 'incremental_fact', jobs.source_id(tables))}/log")
    assert log.count() == 1  # the second run found nothing to merge


def test_reconciliation_sees_a_damaged_fact(spark, tables):
    good = jobs.reconcile_cancelled_quantity(spark, tables).first()
    assert good.staging_total >= good.fact_total > 0
    fact = jobs.stored_table(spark, tables, "sales_fact")
    storage.replace_stored(fact.where("cancelled_quantity = 0"), jobs.table_folder(spark, tables, "sales_fact"))
    damaged = jobs.reconcile_cancelled_quantity(spark, tables).first()
    assert damaged.fact_total == 0 and not damaged.is_match
    lost = fact.agg(F.sum(F.when(F.col("cancelled_quantity") != 0, F.col("gross_quantity")))).first()[0]
    jobs.build_sales_fact_repair(spark, tables)
    whole = jobs.reconcile_gross_quantity(spark, tables).first()
    storage.replace_stored(fact.where("cancelled_quantity = 0"), jobs.table_folder(spark, tables, "sales_fact"))
    assert jobs.reconcile_gross_quantity(spark, tables).first().fact_total == whole.fact_total - lost
