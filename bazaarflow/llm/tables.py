"""Reading the corpus tables, and tables that a job writes once and reads several times."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bazaarflow.session import job_folder


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the corpus, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time become Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Workspace:
    """A fresh folder on the cluster's shared storage for the tables of one run.

    A stored table cuts the lineage: an executor that is lost later costs no
    recomputation of what came before.  Results read these files when they
    are evaluated, so the folder stays; give the shared storage a retention rule.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = job_folder(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
