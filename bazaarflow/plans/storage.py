"""Small helpers over the cluster file system (HDFS, S3A, local), via Spark's Hadoop configuration."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in a folder, sorted."""
    fs, p = _fs_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def content_stamp(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when files are added to, removed from or rewritten in the given places."""
    seen = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        size = fs.getContentSummary(p)
        seen.append((size.getLength(), size.getFileCount(), fs.getFileStatus(p).getModificationTime()))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest completely written version of a stored table."""
    fs, p = _fs_path(spark, table)
    if not fs.exists(p):
        return None
    versions = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True)
    return next((f"{table}/{v}" for v in versions if is_complete(spark, f"{table}/{v}")), None)


def replace_stored(df: DataFrame, table: str) -> DataFrame:
    """Write a new version of a stored table and return it as stored.

    The new version counts once it is complete, so a stop half-way leaves the
    previous one in place for readers.  Earlier versions stay on the storage,
    which needs a retention rule for them.
    """
    path = f"{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a stored table."""
    path = _latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version of {table}")
    return spark.read.parquet(path)


def replace_bucketed(df: DataFrame, table: str, name: str, key: str, buckets: int) -> DataFrame:
    """Write a new version of a stored table in buckets of ``key`` and return it as the catalog table ``name``.

    Joins and aggregates by ``key`` then read the buckets as they lie, without
    a shuffle.  Each task writes one bucket, in one file.
    """
    path = f"{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .mode("overwrite").option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def read_bucketed(spark: SparkSession, table: str, name: str, key: str, buckets: int) -> DataFrame:
    """The current version of a bucketed table; a session without a metastore registers it again."""
    path = _latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version of {table}")
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
