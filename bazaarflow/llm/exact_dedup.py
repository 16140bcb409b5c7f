"""Exact deduplication by Grace hashing: partition, then one hash table per bucket.

Two documents are copies when their texts are identical without white space.
The documents are partitioned by the hash of that content into buckets, with
Spark's shuffle files as the spill files.  Bits are added to the partition
until the distinct content of every bucket fits the table.  Each bucket is
then read into one open-addressing table (a dict) that compares complete
contents.  A table of the same kind collapses copies before the shuffle, so a
text with a third of all rows crosses it once per task.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.components import likely_in
from bazaarflow.llm.tables import Workspace, read_corpus, small_batches

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Content that one hash table may hold.
BUCKET_BYTES = 32 << 20

GROUPS = "bucket long, content string, text_sha256 string, keep_points long, keep_id long, group_size long"
_GROUP_TYPES = pa.schema([("bucket", pa.int64()), ("content", pa.string()), ("text_sha256", pa.string()),
                          ("keep_points", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def content(text: Column) -> Column:
    """What is compared: the text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def prefix_bucket(digest: Column, bits: int) -> Column:
    """The first bits (at most 32) of a hex digest as a number."""
    return F.shiftright(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), 32 - bits)


def bucket_bits(marks: DataFrame, limit: int) -> int:
    """Bits of the partition at which every bucket's distinct content fits the limit, or is a single text."""
    distinct = marks.groupBy("text_sha256").agg(F.max("content_bytes").alias("content_bytes"))
    total = distinct.agg(F.sum("content_bytes")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(total / limit))) if total else 0
    while bits < 32:
        buckets = distinct.groupBy(prefix_bucket(F.col("text_sha256"), bits)).agg(
            F.sum("content_bytes").alias("held"), F.count("*").alias("texts"))
        if buckets.where((F.col("held") > limit) & (F.col("texts") > 1)).isEmpty():
            break
        bits += 1
    return bits


def _rows(table: dict[str, list[int]], bucket: int | None, bits: int) -> Iterator[pa.RecordBatch]:
    """The table's groups, in batches; the bucket comes from the digest unless it is given."""
    groups = []
    for text, (points, doc, n) in table.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        groups.append((int(digest[:8], 16) >> (32 - bits) if bucket is None else bucket, text, digest, points, doc, n))
    for i in range(0, len(groups), 2000):
        columns = zip(*groups[i:i + 2000])
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _GROUP_TYPES.types)], schema=_GROUP_TYPES)


def _add(table: dict[str, list[int]], text: str, points: int, doc: int, n: int) -> bool:
    """Count a text; True if it is new.  The row with the most code points, then the smallest id stays."""
    held = table.get(text)
    if held is None:
        table[text] = [points, doc, n]
        return True
    held[2] += n
    if (points, -doc) > (held[0], -held[1]):
        held[:2] = points, doc
    return False


def _collapse(bits: int, limit: int):
    """Groups of copies among the rows of one task; a full table is passed on and emptied."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in small_batches(batches):
            for text, points, doc in zip(*(c.to_pylist() for c in batch.columns)):
                if _add(table, text, points, doc, 1):
                    held += sys.getsizeof(text)
                if held > limit:
                    yield from _rows(table, None, bits)
                    table, held = {}, 0
        yield from _rows(table, None, bits)
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of copies per bucket; the rows come sorted by bucket, so one table is held at a time."""
    table, current = {}, None
    for batch in small_batches(batches):
        for bucket, text, _, points, doc, n in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != current:
                yield from _rows(table, current, 0)
                table, current = {}, bucket
            _add(table, text, points, doc, n)
    yield from _rows(table, current, 0)


def find_copies(spark: SparkSession, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical without white space; null counts as empty.
    Of equal texts the row with the most code points in its own text stays,
    then the one with the smallest doc_id.  ``text_sha256`` is the lower-case
    hex digest of the compared content in UTF-8.  A row without a doc_id is in
    no group and stays.  An empty table gives an empty result.
    """
    ws = Workspace(spark, "exact_dedup")
    compared = content(F.col("text"))
    marks = ws.store(docs.select("doc_id", F.sha2(compared, 256).alias("text_sha256"),
                                 F.octet_length(compared).cast("long").alias("content_bytes")), "marks")
    bits = bucket_bits(marks, bucket_bytes)
    points = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    partial = docs.where("doc_id is not null").select(compared.alias("content"), points.alias("points"), F.col("doc_id").cast("long")).mapInArrow(
        _collapse(bits, bucket_bytes), GROUPS)
    groups = (partial.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_merge, GROUPS)
              .where("group_size > 1").select("text_sha256", "keep_id", "group_size"))
    grouped = F.col("doc_id").isNotNull() & F.col("keep_id").isNotNull()
    keep = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return (marks.join(ws.store(groups, "groups"), "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.when(grouped, F.col("group_size")).otherwise(F.lit(1)).cast("long").alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def without_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with one of each group of exact copies left; columns as given.

    Rows that repeat both doc_id and text become one row.
    """
    copies = find_copies(spark, docs).where("doc_id is not null")
    row = ["doc_id", "text_sha256"]
    dropped = copies.where(~F.col("kept")).select(*row)
    repeated = copies.where("kept and group_size > 1").groupBy(*row).agg(F.count("*").alias("rows")).where("rows > 1").select(*row)

    def matching(rows: DataFrame, which: DataFrame, how: str) -> DataFrame:
        which = which.toDF("of_doc", "of_content")
        same = (docs["doc_id"] == which["of_doc"]) & (F.sha2(content(docs["text"]), 256) == which["of_content"])
        return rows.join(which, same, how)

    single = matching(docs, dropped.unionByName(repeated), "left_anti")
    once = matching(docs.where(likely_in("doc_id", repeated)), repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(once)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of exact copies among all documents of the corpus."""
    return find_copies(spark, read_corpus(spark, folder, "documents"))
