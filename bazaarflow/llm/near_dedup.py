"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles.  One hash function deals the
shingles into bins and the smallest of each bin is the signature; an empty bin
takes the value of another bin, drawn by a random order of its own (optimal
densification), so short texts have full signatures too.  Bands of the
signature give buckets.  Buckets give star-shaped candidate links, at most two
for each member, and every link is confirmed on the full shingle sets.  Members
of larger buckets that the stars leave in different groups are then compared
with all that share one of their rarest shingles.

Documents with equal sets are one class from the start: a text with thousands
of copies enters the search once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.components import connected_components, crowded_members, likely_in, rare_shingle_links, star_links
from bazaarflow.llm.shingles import joined_words, mixed, shingle_set
from bazaarflow.llm.tables import Workspace, read_corpus, small_batches

#: Words in a shingle, and the similarity from which documents are linked, in percent.
SHINGLE_WORDS = 4
MIN_PERCENT = 80
#: At a similarity of 0.8 one band agrees in 33 % of cases, so 36 bands miss 1 link in 1,600,000.
BANDS, BAND_ROWS = 36, 5
BINS = BANDS * BAND_ROWS

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: For each bin, the order in which it asks other bins for a value.
_ASKS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin for one sorted set."""
    row = np.full(BINS, _EMPTY, dtype=np.uint64)
    row[(shingles % np.uint64(BINS)).astype(np.int64)[::-1]] = shingles[::-1]  # the last one written is the smallest
    return row


def densified(rows: np.ndarray) -> np.ndarray:
    """Signatures without empty bins; every row has at least one value."""
    out = rows.copy()
    doc, gap = np.nonzero(rows == _EMPTY)
    for turn in range(BINS):
        if not len(doc):
            break
        found = rows[doc, _ASKS[gap, turn]]
        out[doc, gap] = found
        left = found == _EMPTY
        doc, gap = doc[left], gap[left]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; the band's number is part of it."""
    parts = signatures.reshape(len(signatures), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _sketches(width: int):
    """(doc_id, text) -> (doc_id, n_shingles, set_id, bands); the last two are null for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = (shingle_set(w, width) for w in joined_words(_texts(batch.column(1))))
            sizes, ids, minima = [], [], []
            for s in sets:
                sizes.append(len(s))
                ids.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                if len(s):
                    minima.append(bin_minima(s))
            keys = iter(band_keys(densified(np.array(minima)))) if minima else iter(())
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.binary()),
                "bands": pa.array([next(keys) if n else None for n in sizes], pa.list_(pa.int64()))})
    return run


def _sets(width: int):
    """(doc_id, text) -> (doc_id, shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            sets = [shingle_set(w, width).view(np.int64) for w in joined_words(_texts(part.column(1)))]
            yield pa.record_batch({"doc_id": part.column(0), "shingles": pa.array(sets, pa.list_(pa.int64()))})
    return run


def link_documents(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                   min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    Words are runs without white space, A-Z as a-z.  A document's set holds its
    distinct shingles; with fewer words the whole sequence is the only one, and
    a text without words (or null) has an empty set and no link.  Documents are
    linked when intersection / union reaches ``min_percent`` / 100.
    ``component_id`` is the smallest doc_id reachable over links, and the
    document that bears it is kept.  Rows that share a doc_id are one document;
    a row without a doc_id has no links and is kept.  An empty table gives an
    empty result.
    """
    ws = Workspace(spark, "near_dedup")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = ws.store(texts.mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")

    # Equal sets: the smallest doc_id stands for its class.
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    own_class = F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id")
    members = ws.store(sketches.drop("bands").join(classes, "set_id", "left").select("doc_id", "n_shingles", own_class), "members")
    heads = members.where("doc_id = class_id").select("doc_id", "n_shingles")

    buckets = sketches.join(heads.select("doc_id"), "doc_id", "left_semi").select(
        F.explode("bands").alias("bucket"), "doc_id")
    sizes = heads.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    lower, upper = F.least("na", "nb"), F.greatest("na", "nb")
    candidates = (star_links(ws, buckets, "doc_id")
                  .join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
                  .where(lower * 100 >= upper * min_percent))  # sets of other sizes can't be similar enough
    candidates = ws.store(candidates, "candidates")

    # Few documents have candidates.  A small bitmap picks them out where they are read, so no text is shuffled.
    wanted = likely_in("doc_id", candidates.select(F.explode(F.array("a", "b")).alias("doc_id")))
    sets = ws.store(texts.where(wanted).mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"), "sets")
    shared = F.size(F.array_intersect("sa", "sb"))
    links = (candidates.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
             .select("a", "b", "na", "nb", shared.alias("shared"))
             .where(F.col("shared") * 100 >= (F.col("na") + F.col("nb") - F.col("shared")) * min_percent))
    links = ws.store(links.select("a", "b"), "star_links")
    crowded = crowded_members(ws, "doc_id", connected_components(ws, links, "stars"))
    open_sets = texts.where(likely_in("doc_id", crowded.select(F.col("member").alias("doc_id")))).mapInArrow(
        _sets(shingle_words), "doc_id long, shingles array<long>").join(crowded, F.col("doc_id") == F.col("member"))
    components = connected_components(ws, links.unionByName(rare_shingle_links(ws, open_sets, min_percent)))

    component = F.coalesce("component", "class_id", "doc_id")
    return (members.join(components, F.col("class_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))


def without_near_copies(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents with one of each group of near copies left; columns as given."""
    dropped = link_documents(spark, docs, **options).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents of the corpus."""
    return link_documents(spark, read_corpus(spark, folder, "documents"))
