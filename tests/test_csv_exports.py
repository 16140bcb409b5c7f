"""Jobs on CSV exports; the files are made up for the tests."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from bazaarflow.plans import jobs
from bazaarflow.sources import feeds

MARKETPLACE = '''extra,SKU,Date,Qty,Amount,currency,Status
x, ab-1 ,04-30-22,"1,000","2,500.50",INR,Shipped
"two
lines",ab-2,04-30-22,1,10,INR,Cancelled
'''
INTERNATIONAL = '''index,DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT
0,06-05-21,Jun-21,Mira,s,"c""1",M,2,5,1010.00
1,06-05-21,Jun-21,Mira,,,M,2,5,10
'''


def write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_exports_are_staged_by_their_headers(spark, scratch):
    write(scratch, "marketplace_orders.csv", MARKETPLACE)
    write(scratch, "international_orders.csv", INTERNATIONAL)
    got = sorted((r.sku, r.sale_date, r.quantity, r.revenue_local, r.channel) for r in jobs.stage_csv_exports(spark, scratch).collect())
    assert got == [
        ("AB-1", datetime.date(2022, 4, 30), 1000, 2500.5, "amazon"),
        ("AB-2", datetime.date(2022, 4, 30), 1, 10.0, "amazon"),
        ('C"1', datetime.date(2021, 6, 5), 2, 1010.0, "international"),
    ]
    assert jobs.stored_table(spark, scratch, "stg_marketplace").count() == 2
    assert jobs.stored_table(spark, scratch, "stg_international").count() == 1


def test_profile_of_a_folder(spark, scratch):
    write(scratch, "b.CSV", "Sr. No,Gross  Amt\n1,2\n1,2\n")
    write(scratch, "a.csv", "x\n")
    write(scratch, "notes.txt", "x\n1\n")
    os.mkdir(os.path.join(scratch, "parts.csv"))
    write(scratch, "parts.csv/part-0.csv", 'p,q\n"1\n2",3\n')
    write(scratch, "parts.csv/part-1.csv", "p,q\n4,5\n")
    assert [tuple(r) for r in jobs.profile_csv_folder(spark, scratch).collect()] == [
        ("a.csv", 0, 1, ["x"]), ("b.CSV", 2, 2, ["Sr. No", "Gross  Amt"]), ("parts.csv", 2, 2, ["p", "q"])]
    empty = os.path.join(scratch, "none")
    os.mkdir(empty)
    assert jobs.profile_csv_folder(spark, empty).collect() == []


def test_headers_come_back_as_written(spark, scratch):
    write(scratch, "a.csv", 'Size,Size,GROSS AMT,, "x"\n1,2,3,4,5\n')
    write(scratch, "b.csv", "")
    assert [tuple(r) for r in jobs.profile_csv_folder(spark, scratch).collect()] == [
        ("a.csv", 1, 5, ["Size", "Size", "GROSS AMT", "", ' "x"']), ("b.csv", 0, 0, [])]


def test_large_export_is_read_by_many_tasks(spark, scratch):
    write(scratch, "big.csv", "a,b\n" + "1,2\n" * 200_000)
    path = os.path.join(scratch, "big.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        counts = [feeds.read_csv_feed(spark, path, line_breaks=b).select(F.spark_partition_id()).distinct().count() for b in (True, False)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts[0] == 1 and counts[1] > 4


def test_profile_splits_large_exports(spark, scratch):
    write(scratch, "big.csv", "a,b\n" + '1,"x ""y"""\n' * 100_000)
    write(scratch, "broken.csv", "a,b\n" + '1,"x\n\ny"\n' * 20_000)
    write(scratch, "blank.csv", "a\n1\n  \n\n2\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        profile = jobs.profile_csv_folder(spark, scratch)
        assert [(r.file, r.n_rows) for r in profile.collect()] == [("big.csv", 100_000), ("blank.csv", 3), ("broken.csv", 20_000)]
        assert not feeds.may_have_line_breaks(spark, os.path.join(scratch, "big.csv"))
        assert feeds.may_have_line_breaks(spark, os.path.join(scratch, "broken.csv"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
