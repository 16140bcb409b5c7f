"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree turns a vector into a string of bits, the signs of its projections
on random directions.  A query descends to its own string and to strings in
which the bits it is least sure of are turned, so few trees suffice.  From
there it ascends to shorter prefixes, in every tree at the same pace, until the
rows that share one are enough.  How many are enough grows with the table:
a fixed number would find fewer and fewer of the neighbours.  The candidates'
cosines are then computed on the original vectors.

A tree's rows are dealt into blocks by the leading bits.  A block with more
rows than planned, as tight clusters give, is split further and searched in
parts.  Equal vectors enter the index once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.tables import Workspace, read_corpus

TREES = 8
#: Longest strings, and the rows that share one on average in smaller tables.
MAX_BITS, LEAF_ROWS = 14, 8
#: Numbers in the vectors of one block, and scores computed at a time.
BLOCK_VALUES, BLOCK_SCORES = 1 << 21, 1 << 22
#: Rows whose final scores are computed at a time.
SCORED_ROWS = 1 << 14


def rows_wanted(rows: int) -> int:
    """Rows that a query collects in all trees together: 30 % of 50,000 and 16 % of a million.

    That finds over 90 % of the neighbours among random vectors of 64
    dimensions, which have no clusters that would help.
    """
    return math.ceil(2.6 * rows ** 0.8)


def _projections(vectors: np.ndarray, tree: int, bits: int) -> np.ndarray:
    """The vectors on a tree's random directions, orthogonal as far as there are dimensions."""
    rng, width = np.random.default_rng((11, tree)), vectors.shape[1]
    parts = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-bits // width))]
    return vectors @ np.hstack(parts)[:, :bits]


def _strings(projected: np.ndarray) -> np.ndarray:
    return (projected > 0) @ (1 << np.arange(projected.shape[1] - 1, -1, -1))


def _lookups(projected: np.ndarray, lookups: int) -> np.ndarray:
    """The strings each query descends to: the likeliest ones for its neighbours."""
    bits = projected.shape[1]
    turns = np.arange(1 << bits)[:, None] >> np.arange(bits - 1, -1, -1) & 1
    doubt = projected ** 2 @ turns.T.astype(np.float64)
    best = np.argpartition(doubt, lookups - 1, axis=1)[:, :lookups] if lookups < 1 << bits else np.arange(1 << bits)[None]
    return _strings(projected)[:, None] ^ best


def _ascended(lookups: np.ndarray, held: np.ndarray, wanted: int) -> list[np.ndarray]:
    """For each tree the strings with rows that one query collects.

    ``lookups`` holds the strings it descends to and ``held`` the rows of every
    string, both per tree.  Prefixes get shorter by one bit in all trees until
    those of the lookups have ``wanted`` rows.
    """
    strings = np.arange(held.shape[1])
    for up in range(held.shape[1].bit_length()):
        near = np.zeros((len(held), held.shape[1] >> up), dtype=bool)
        np.put_along_axis(near, lookups >> up, True, axis=1)
        near = near[:, strings >> up] & (held > 0)
        if held[near].sum() >= wanted:
            break
    return [np.flatnonzero(tree) for tree in near]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(column)).astype(np.float64).reshape(len(column), -1)


def _same_length(batch: pa.RecordBatch, column: int):
    """Parts of a batch whose vectors have one length."""
    lengths = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        yield int(n), batch.filter(pa.array(lengths == n))


def _index_rows(bits: int):
    """(class_id, embedding) -> one row per tree with the string."""
    def run(batches):
        for batch in batches:
            for length, part in _same_length(batch, 1):
                vectors = _matrix(part.column(1))
                for tree in range(TREES):
                    strings = _strings(_projections(vectors, tree, bits))
                    yield pa.record_batch({
                        "length": pa.array([length] * len(strings), pa.int32()), "tree": pa.array([tree] * len(strings), pa.int32()),
                        "string": pa.array(strings, pa.int64()), "class_id": part.column(0), "embedding": part.column(1)})
    return run


def _query_rows(held: dict[int, np.ndarray], bits: int, block_bits: int):
    """(class_id, embedding) -> one row per tree and block that the query looks into.

    ``held`` has the rows of every string in every tree, by the vectors' length.
    """
    def run(batches):
        for batch in batches:
            for length, whole in _same_length(batch, 1):
                rows = int(held[length][0].sum())
                wanted = rows_wanted(rows)
                # With evenly filled strings, a quarter more than wanted without any ascent.
                lookups = min(1 << bits, math.ceil(1.25 * wanted / rows * (1 << bits) / TREES))
                for start in range(0, whole.num_rows, 128):
                    part = whole.slice(start, 128)
                    vectors = _matrix(part.column(1))
                    found = np.stack([np.broadcast_to(_lookups(_projections(vectors, tree, bits), lookups), (len(vectors), lookups))
                                      for tree in range(TREES)], axis=1)
                    row, trees, blocks, inside = [], [], [], []
                    for i, own in enumerate(found):
                        for tree, strings in enumerate(_ascended(own, held[length], wanted)):
                            block, first = np.unique(strings >> (bits - block_bits), return_index=True)
                            row += [i] * len(block)
                            trees += [tree] * len(block)
                            blocks += block.tolist()
                            inside += np.split(strings, first[1:]) if len(block) else []
                    yield pa.record_batch({
                        "length": pa.array([length] * len(row), pa.int32()), "tree": pa.array(trees, pa.int32()),
                        "block": pa.array(blocks, pa.int64()), "strings": pa.array(inside, pa.list_(pa.int64())),
                        "class_id": part.column(0).take(pa.array(row, pa.int64())), "embedding": part.column(1).take(pa.array(row, pa.int64()))})
    return run


def _search(k: int):
    """The k best rows of one block for each query that looks into it."""
    def run(key, rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asking, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by([("string", "ascending"), ("class_id", "ascending")])
            ids, asking = rows["class_id"].to_numpy(), queries["class_id"].to_numpy()
            vectors, sought = _matrix(rows["embedding"]), _matrix(queries["embedding"])
            vectors /= np.sqrt((vectors * vectors).sum(axis=1))[:, None]
            sought /= np.sqrt((sought * sought).sum(axis=1))[:, None]
            strings, first = np.unique(rows["string"].to_numpy(), return_index=True)
            ends = np.append(first[1:], len(ids))
            # The queries in the order of the strings they look up.
            looked = pc.list_flatten(queries["strings"]).to_numpy()
            query = np.repeat(np.arange(len(asking)), pc.list_value_length(queries["strings"]).to_numpy())
            order = np.argsort(looked, kind="stable")
            looked, query = looked[order], query[order]
            hits: list[tuple[np.ndarray, np.ndarray]] = []
            for string, begin, end in zip(strings, first, ends):
                low, high = np.searchsorted(looked, [string, string + 1])
                step = max(1, BLOCK_SCORES // (end - begin))
                for at in range(low, high, step):
                    who = query[at:min(at + step, high)]
                    places = np.broadcast_to(np.arange(end - begin), (len(who), end - begin))
                    if end - begin > k:
                        # Rows equal to ten digits go by their place, which is the order of their ids.
                        near = np.round(sought[who] @ vectors[begin:end].T, 10) - np.arange(end - begin) * (1e-10 / (end - begin))
                        places = np.argpartition(near, -k, axis=1)[:, -k:]
                    hits.append((np.repeat(who, places.shape[1]), begin + places.ravel()))
            who, place = (np.concatenate(c) for c in zip(*hits)) if hits else (np.zeros(0, np.int64),) * 2
            scores = np.concatenate([np.zeros(0)] + [(vectors[place[i:i + SCORED_ROWS]] * sought[who[i:i + SCORED_ROWS]]).sum(axis=1)
                                                     for i in range(0, len(who), SCORED_ROWS)])
            best = np.lexsort((ids[place], -scores, who))
            who, place, scores = who[best], place[best], scores[best]
            kept = np.arange(len(who)) - np.searchsorted(who, who) < k
            ids, asking, scores = ids[place[kept]], asking[who[kept]], scores[kept]
        return pa.table({"query_class": pa.array(asking, pa.int64()), "class_id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})
    return run


def usable(vector: Column) -> Column:
    """Vectors with a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k nearest rows found for each query: (query_id, rank, vec_id, score).

    ``vectors`` holds (vec_id, embedding); ``is_query`` marks the rows to search
    for.  Every other row is a candidate, whatever it is equal to.  Nearness is
    the cosine in double precision, ties go to the smaller vec_id.  Vectors that
    are null, zero or not finite take no part, and vectors of different length
    are never near.
    """
    ws = Workspace(spark, "nearest_vectors")
    valid = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query"))
    # Equal vectors are one class.  Its k + 1 smallest ids are all that any result can need.
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    first = valid.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
    classes = ws.store(first.groupBy("embedding").agg(F.min("vec_id").alias("class_id"),
                                                      F.array_sort(F.collect_list("vec_id")).alias("ids")), "classes")
    asked = ws.store(valid.where("is_query").join(classes.select("embedding", "class_id"), "embedding")
                     .select("vec_id", "class_id"), "asked")

    rows, width = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    block_rows = max(1, BLOCK_VALUES // width)
    bits = min(MAX_BITS, max(1, math.ceil(math.log2(max(1, rows) / LEAF_ROWS))))
    block_bits = min(bits, max(0, math.ceil(math.log2(max(1, rows) / block_rows))))
    index = classes.select("class_id", "embedding").mapInArrow(
        _index_rows(bits), "length int, tree int, string long, class_id long, embedding array<float>")
    counts = ws.store(index.groupBy("length", "tree", "string").agg(F.count("*").alias("rows")), "counts")
    # At most 2 ** MAX_BITS numbers per tree, however large the table is.
    held: dict[int, np.ndarray] = {}
    for r in counts.toLocalIterator():
        held.setdefault(r["length"], np.zeros((TREES, 1 << bits), dtype=np.int64))[r["tree"], r["string"]] = r["rows"]
    queries = classes.join(asked.select("class_id").distinct(), "class_id").select("class_id", "embedding").mapInArrow(
        _query_rows(held, bits, block_bits), "length int, tree int, block long, strings array<long>, class_id long, embedding array<float>")

    # Blocks with more rows than planned are searched in several parts.
    at, block = ["length", "tree", "block"], F.shiftright("string", bits - block_bits)
    parts = counts.withColumn("block", block).groupBy(*at).agg(F.ceil(F.sum("rows") / (2 * block_rows)).cast("int").alias("parts"))
    index = index.withColumn("block", block).join(parts, at).withColumn("part", F.pmod(F.xxhash64("class_id"), "parts").cast("int")).drop("parts")
    queries = queries.join(parts, at).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    found = index.groupBy(*at, "part").cogroup(queries.groupBy(*at, "part")).applyInArrow(
        _search(k + 1), "query_class long, class_id long, score double")

    nearest = Window.partitionBy("query_class").orderBy(F.desc("score"), "vec_id")
    best = (found.groupBy("query_class", "class_id").agg(F.max("score").alias("score"))
            .join(classes.select("class_id", "ids"), "class_id").withColumn("vec_id", F.explode("ids"))
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
            .groupBy("query_class").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "query_id").join(best, F.col("class_id") == F.col("query_class"))
            .select("query_id", F.posexplode(others).alias("i", "hit"))
            .select("query_id", (F.col("i") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(spark, read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
