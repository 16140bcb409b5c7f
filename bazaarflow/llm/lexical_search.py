"""Ranked lexical search: the best documents of a corpus for every item of a query set.

One pass over the texts counts the items' terms in every document.  Then items
and documents meet in a dual-tree search: both are grouped by likeness into
hierarchies whose nodes hold, per term, the highest value below them.  Two
nodes' values bound the score of every item and document beneath, so a pair of
nodes whose bound stays below the weakest k-th score of its items is dropped as
a whole, and no result is lost.  The search starts on a share of the documents;
the k-th scores found there let tasks drop most of the rest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.tables import Workspace, read_corpus

K = 50
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Items are searched in blocks of at most so many rows and, but for a longer single one, bytes; each goes to every task.
BLOCK_ITEMS, BLOCK_BYTES = 512, 1 << 17
ITEM_FAN, DOC_FAN = 8, 16
#: Texts are split, and documents searched, in parts of about so many bytes and term counts.
SLICE_BYTES, PART_COUNTS = 1 << 20, 200_000
#: One document in so many is searched first, for the k-th scores that the others have to reach.
FIRST_SHARE = 32
_NEVER = np.iinfo(np.int64).max


def terms_of(text: str | None) -> set[str]:
    lowered = (text or "").encode().translate(_LOWER).decode()
    return set(re.findall(TERM, lowered))


def _text_slices(column: pa.Array) -> Iterator[tuple[bytes, np.ndarray, int]]:
    """(texts end to end with a blank after each, their starts, first row)."""
    parts, held, first = [], 0, 0
    for row, text in enumerate(column.cast(pa.large_binary())):
        parts.append((text.as_py() or b"") + b" ")
        held += len(parts[-1])
        if held >= SLICE_BYTES:
            yield b"".join(parts), np.cumsum([0, *map(len, parts[:-1])]), first
            parts, held, first = [], 0, row + 1
    if parts:
        yield b"".join(parts), np.cumsum([0, *map(len, parts[:-1])]), first


def count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, n, terms, counts): a document's number of terms, and how often those of the vocabulary occur in it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the terms of one block of items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value)
        for batch in batches:
            for text, starts, first in _text_slices(batch.column(1)):
                text = text.translate(_LOWER)
                inside = _IN_TERM[np.frombuffer(text, np.uint8)]
                edges = np.flatnonzero(np.diff(inside, prepend=False))  # start and end of every term in turn
                runs = pa.Array.from_buffers(pa.large_binary(), len(edges) // 2 * 2 - 1 if len(edges) else 0, [
                    None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(text)])
                found = pc.index_in(runs.take(pa.array(np.arange(0, len(runs), 2))), value_set=shared.value)
                row = np.searchsorted(starts, edges[::2], side="right") - 1
                known = found.is_valid().to_numpy(zero_copy_only=False)
                key, counts = np.unique(row[known] * size + found.drop_null().to_numpy(), return_counts=True)
                offsets = np.searchsorted(key, np.arange(len(starts) + 1) * size)
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (key % size, counts)]
                yield pa.record_batch({"doc_id": batch.column(0).slice(first, len(starts)),
                                       "n": pa.array(np.bincount(row, minlength=len(starts)), pa.int64()), "terms": lists[0], "counts": lists[1]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Rows:
    """Sparse vectors end to end: ``values`` of ``terms``, one run from each start to the next."""
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def grouped(self, fan: int) -> Rows:
        """One vector per ``fan`` neighbours, with the highest value of each term."""
        row = np.repeat(np.arange(len(self.starts) - 1) // fan, np.diff(self.starts))
        order = np.lexsort((self.terms, row))
        row, terms = row[order], self.terms[order]
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(terms, prepend=-1) != 0))
        values = np.maximum.reduceat(self.values[order], new) if len(new) else self.values
        return Rows(np.searchsorted(row[new], np.arange(-(-(len(self.starts) - 1) // fan) + 1)), terms[new], values)

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Rows(starts, self.terms[flat], self.values[flat])

    def scores(self, weights: np.ndarray, groups: np.ndarray | None = None) -> np.ndarray:
        """Sum of value times weight per row, for all columns or for one group of columns per row."""
        out = np.zeros((len(self.starts) - 1, weights.shape[-1]), np.int64)
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            picked = weights[self.terms] if groups is None else weights[self.terms, np.repeat(groups, np.diff(self.starts))]
            out[filled] = np.add.reduceat(picked * self.values[:, None], self.starts[filled], axis=0)
        return out


class ItemTree:
    """Items by likeness; ``levels[0]`` has the items' weights and each further level the highest of ITEM_FAN nodes.

    A level is an array of (term, node of the next level, place among its children).
    """

    def __init__(self, item_terms: list[np.ndarray], weights: np.ndarray):
        holds = np.zeros((len(item_terms), len(weights)), bool)
        for row, terms in zip(holds, item_terms):
            row[terms] = True
        alike = (holds * np.sqrt(weights)) @ (holds * np.sqrt(weights)).T
        order, left = [0], np.ones(len(holds), bool)
        left[0] = False
        while left.any():  # always on to the item most like the last one
            order.append(int(np.where(left, alike[order[-1]], -1).argmax()))
            left[order[-1]] = False
        self.order = np.array(order)
        self.levels, level = [], (holds[self.order] * weights).T.astype(np.int32)
        while True:
            padded = np.zeros((len(weights), -(-level.shape[1] // ITEM_FAN) * ITEM_FAN), np.int32)
            padded[:, :level.shape[1]] = level
            self.levels.append(padded.reshape(len(weights), -1, ITEM_FAN))
            if self.levels[-1].shape[1] == 1:
                break
            level = self.levels[-1].max(axis=2)


def _parts(sizes: np.ndarray) -> list[np.ndarray]:
    """Row numbers in runs of about PART_COUNTS values; one empty run for no rows."""
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // PART_COUNTS)) + 1)


class Search:
    """The k best documents for each item so far, in the order of the tree."""

    def __init__(self, tree: ItemTree, k: int, least: np.ndarray):
        self.tree, self.k = tree, k
        width = tree.levels[0].shape[1] * ITEM_FAN
        self.least = np.full(width, _NEVER)
        self.least[:len(tree.order)] = np.maximum(least[tree.order], 1)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in tree.order]

    def _least_scores(self) -> list[np.ndarray]:
        """The weakest k-th score below every node, shaped as the tree's levels."""
        out = [self.least.reshape(-1, ITEM_FAN)]
        for level in self.tree.levels[1:]:
            least = np.full(level.shape[1] * ITEM_FAN, _NEVER)
            least[:len(out[-1])] = out[-1].min(axis=1)
            out.append(least.reshape(-1, ITEM_FAN))
        return out

    def add(self, docs: np.ndarray, rows: Rows) -> None:
        """Search one part of the documents."""
        levels = self.tree.levels
        near = rows.scores(levels[min(1, len(levels) - 1)].reshape(len(levels[0]), -1))
        order = np.lexsort((-near.max(axis=1), near.argmax(axis=1)))  # documents by the items they are most like
        docs, rows = docs[order], rows.take(order)
        tree = [rows]
        while len(tree[-1].starts) > 2 and len(tree) < len(levels):
            tree.append(tree[-1].grouped(DOC_FAN))
        least = self._least_scores()
        nodes = np.arange(len(tree[-1].starts) - 1)
        groups = np.zeros(len(nodes), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            if depth < len(tree) - 1:  # go down among the documents too
                children = nodes[:, None] * DOC_FAN + np.arange(DOC_FAN)
                there = children < len(tree[depth].starts) - 1
                nodes, groups = children[there], np.repeat(groups, there.sum(axis=1))
            kept: list[tuple[np.ndarray, ...]] = []
            level = tree[min(depth, len(tree) - 1)]
            for part in _parts(np.diff(level.starts)[nodes]):
                bound = level.take(nodes[part]).scores(levels[depth], groups[part])
                pair, child = np.nonzero(bound >= least[depth][groups[part]])
                kept.append((nodes[part][pair], groups[part][pair] * ITEM_FAN + child, bound[pair, child]))
            nodes, groups, score = map(np.concatenate, zip(*kept))
        order = np.argsort(groups, kind="stable")
        items, starts = np.unique(groups[order], return_index=True)
        for item, rows_of in zip(items, np.split(order, starts[1:])):
            score_of, doc = (np.concatenate(x) for x in zip(self.best[item], (score[rows_of], docs[nodes[rows_of]])))
            top = np.lexsort((doc, -score_of))[:self.k]
            self.best[item] = score_of[top], doc[top]
            if len(top) == self.k:
                self.least[item] = max(self.least[item], score_of[top[-1]])

    def result(self) -> pa.RecordBatch:
        sizes = [len(s) for s, _ in self.best]
        return pa.record_batch({"item": pa.array(np.repeat(self.tree.order, sizes), pa.int32()),
                                "doc_id": pa.array(np.concatenate([d for _, d in self.best]), pa.int64()),
                                "score": pa.array(np.concatenate([s for s, _ in self.best]), pa.int64())})


def _searched(vectors: DataFrame, tree: ItemTree, documents: int, terms: int, k: int, least: np.ndarray) -> DataFrame:
    """The k best documents per item and task among ``vectors``: (item, doc_id, score)."""
    shared = vectors.sparkSession.sparkContext.broadcast((tree, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value[0], k, shared.value[1])
        for batch in batches:
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(2)).to_numpy())]).astype(np.int64)
            tf = batch.column(3).flatten().to_numpy().astype(np.int64)
            length = 100 - 50 + 50 * batch.column(1).to_numpy() * documents // terms
            values = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length, np.diff(starts)))
            every = Rows(starts, batch.column(2).flatten().to_numpy(), values)
            docs = batch.column(0).to_numpy()
            for part in _parts(np.diff(starts)):
                search.add(docs[part], every.take(part))
        yield search.result()

    return vectors.select("doc_id", "n", "terms", "counts").mapInArrow(run, "item int, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item, best first.

    ``items`` holds (item_id, text).  A term weighs more the fewer documents
    hold it, and counts less for each repetition and in longer documents; all
    sums are exact integers.  Equal scores go by doc_id.  Documents without any
    of an item's terms don't appear, so an item may have fewer than ``k`` or no
    rows.  Null texts have no terms.  Rows that share an item_id are one item;
    a document given twice counts and ranks twice; rows without a doc_id aren't
    documents.  Other columns aren't read.  Empty tables give an empty result.
    """
    ws = Workspace(spark, "lexical_search")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(size[0] / BLOCK_ITEMS), math.ceil(size[1] / BLOCK_BYTES))
    id_type = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        # One block of the query set, of bounded size, on the driver.
        rows = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        wanted: dict = {}
        for row in rows:
            wanted.setdefault(row.item_id, set()).update(terms_of(row.text))
        wanted = {item: terms for item, terms in wanted.items() if terms}
        best = _best_of_block(ws, docs, list(wanted.values()), k, f"block_{block}") if wanted else None
        if best is not None:
            ids = spark.createDataFrame(list(enumerate(wanted)), f"item int, item_id {id_type}")
            found = found.unionByName(best.join(F.broadcast(ids), "item").select(found.columns))  # a row per item of the block
    return found


def _best_of_block(ws: Workspace, docs: DataFrame, wanted: list[set[str]], k: int, name: str) -> DataFrame | None:
    """(item, rank, doc_id, score) for items given by their terms; None without any document."""
    vocabulary = sorted({t.encode() for terms in wanted for t in terms})
    number = {t: i for i, t in enumerate(vocabulary)}
    counted = count_terms(docs, pa.array(vocabulary, pa.large_binary()))
    first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0
    vectors = ws.store(counted.withColumn("first", first), f"{name}_vectors")
    documents, terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return None
    held = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # as long as the vocabulary
        held[row[0]] = row[1]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    tree = ItemTree([np.array([number[t.encode()] for t in terms_of_item]) for terms_of_item in wanted], weights)

    least = np.zeros(len(wanted), np.int64)
    start = ws.store(_ranked(_searched(vectors.where("first"), tree, documents, terms, k, least), k), f"{name}_first")
    for row in start.where(F.col("rank") == k).collect():  # one row per item
        least[row.item] = row.score
    rest = _searched(vectors.where("not first"), tree, documents, terms, k, least)
    return _ranked(start.drop("rank").unionByName(rest), k)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the corpus most like each benchmark item."""
    return rank_documents(spark, read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
