"""Tables that jobs store, and merges and loads that meet what an earlier run left."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaarflow.functions.numbers import is_numeral
from bazaarflow.plans import incremental, jobs, storage
from bazaarflow.sources import feeds


def _rows(df):
    return sorted(map(str, df.collect()))


def test_jobs_store_what_they_return(spark, small_dir):
    fact = jobs.build_sales_fact_repair(spark, small_dir)
    assert _rows(jobs.stored_table(spark, small_dir, "sales_fact")) == _rows(fact)
    report = jobs.stored_table(spark, small_dir, "sales_fact_gross_quantity").first()
    assert report.fact_total == fact.agg(F.sum("gross_quantity")).first()[0]
    assert not jobs.stored_table(spark, small_dir, "sales_fact_keys").first().has_duplicates
    staged = jobs.stage_marketplace_repair(spark, small_dir)
    assert _rows(jobs.stored_table(spark, small_dir, "stg_marketplace")) == _rows(staged)


def test_a_stopped_write_leaves_the_previous_version(spark, scratch):
    table = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        storage.read_stored(spark, table)
    storage.replace_stored(spark.range(3), table)
    storage.replace_stored(spark.range(5), table)
    # a later version without its success marker, as a stopped run leaves it
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/99999999999999999999-x")
    assert storage.read_stored(spark, table).count() == 5


def test_merge_survives_a_batch_without_usable_lines(spark, small_dir, scratch):
    marketplace = feeds.read_table(spark, small_dir, feeds.MARKETPLACE)
    international = feeds.read_table(spark, small_dir, feeds.INTERNATIONAL)
    state = f"{scratch}/state"
    incremental.merge_new_lines(spark, marketplace, international, state, dt.datetime(2000, 1, 1))
    assert incremental.stored_fact(spark, state).count() == 0
    incremental.merge_new_lines(spark, marketplace.withColumn("sku", F.lit(None).cast("string")),
                                international.where("false"), state, dt.datetime(2023, 6, 1))
    assert incremental.stored_fact(spark, state).count() == 0
    incremental.merge_new_lines(spark, marketplace, international, state)
    assert incremental.stored_fact(spark, state).count() > 0


def test_a_numeral_has_no_line_break(spark):
    cells = spark.createDataFrame([("12",), ("12\n",), ("-1.5",)], "c string")
    assert [r[0] for r in cells.select(is_numeral("c")).collect()] == [True, False, True]
