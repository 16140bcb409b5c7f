"""Token counts of the documents in flat token files.

Such a file is one run of fixed-width token ids without an index; a document
ends where the end-of-document id stands.  Files are scanned block by block
with vectorised comparisons.  Each block reports where documents end inside it,
and a prefix scan over a file's blocks (running sums and the last end so far)
joins the documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids compared at a time.
BLOCK_IDS = 1 << 20


def _scan(dtype: str, end_id: int, block_ids: int):
    """(path, content) -> one row per block with the places after which documents end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                buffer = content.as_buffer()
                ids = np.frombuffer(buffer, dtype=dtype, count=buffer.size // np.dtype(dtype).itemsize)
                for block, start in enumerate(range(0, len(ids), block_ids)):
                    part = ids[start:start + block_ids]
                    yield pa.record_batch({
                        "path": pa.array([path]), "block": pa.array([block]), "ids": pa.array([len(part)]),
                        "ends": pa.array([np.flatnonzero(part == end_id)], pa.list_(pa.int64()))})
    return run


def token_counts(spark: SparkSession, files: str, end_id: int, dtype: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document: (path, document, start, n_tokens), ``document`` counted from 0 in each file.

    ``files`` is a folder or pattern of token files, each at most 2 GB (one task
    reads one file); ``dtype`` is numpy's name of the id type.  ``n_tokens``
    leaves the end id out, so two ends in a row give a document of 0 tokens.
    Ids after a file's last end are a document too.  An empty file has none.
    """
    blocks = (spark.read.format("binaryFile").load(files).select("path", "content")
              .mapInArrow(_scan(dtype, end_id, block_ids), "path string, block long, ids long, ends array<long>"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("offset", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    placed = placed.withColumn("ends", F.transform("ends", lambda x: x + F.col("offset")))
    last = Window.partitionBy("path")
    stitched = (placed.withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
                .withColumn("begin", F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)))
                .withColumn("total", F.sum("ids").over(last)).withColumn("final", F.max("block").over(last) == F.col("block")))
    # The rest of a file after its last end counts as ended by the file.
    open_end = F.col("final") & (F.coalesce(F.array_max("ends") + 1, F.col("begin")) < F.col("total"))
    ends = F.when(open_end, F.array_append("ends", F.col("total"))).otherwise(F.col("ends"))
    begins = F.concat(F.array("begin"), F.transform(ends, lambda x: x + 1))
    documents = F.posexplode(F.arrays_zip(F.slice(begins, 1, F.size(ends)).alias("start"), ends.alias("end")))
    return (stitched.select("path", "documents", documents.alias("i", "d"))
            .select("path", (F.col("documents") + F.col("i")).alias("document"), "d.start",
                    (F.col("d.end") - F.col("d.start")).alias("n_tokens")))
