"""A trie of conversations: which openings they share, and how much text that saves.

A conversation is a sequence of turns.  All sequences are cut at half the depth
of the trie, and the part before the cut is named by what it holds, so equal
openings bear one name.  The parts before the cuts make an upper trie and those
behind them the lower forests; both are cut and named in the same way, all at
once, until every part is one turn.  That takes as many steps as the depth has
binary digits.  Totals then go the other way: those of each lower forest are
grafted onto the path above the name that it hangs from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.tables import Workspace

#: The name of the trie's root, which no turn leads to.
ROOT = b""
#: Parents with more than one in so many of all nodes as children are joined by broadcast: there are fewer of them than this.
FEW = 1000
#: Conversation numbers that one row of a digest's input spans at most.
SPAN = 4096


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def numbered_turns(ws: Workspace, turns: DataFrame, name: str = "turns") -> DataFrame:
    """(conv_id, position, role, text): the turns of each conversation numbered from 1, in order of ``turn``.

    A missing turn number comes first, and equal ones go by role and text.
    Null roles and texts become empty; turns without a conv_id are left out.
    The turns are sorted across all tasks, so one conversation may hold most of them.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = ws.store(filled.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), f"{name}_placed")
    runs = placed.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("conv_id", "part", (before - F.col("first") + 1).alias("shift"))
    return placed.join(runs, ["conv_id", "part"]).select("conv_id", (F.col("place") + F.col("shift")).alias("position"), "role", "text")


def _named_openings(ws: Workspace, turns: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """(conv_id, depth, name): one row per conversation and depth, from 0 to its number of turns."""
    # What the aligned runs of 1, 2, 4, ... turns hold.
    blocks = [turns.select("conv_id", (F.col("position") - 1).alias("block"), F.col("turn_key").alias("holds"))]
    for level in range(1, levels):
        half = F.col("block") % 2
        pairs = blocks[-1].groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
            F.max(F.when(half == 0, F.col("holds"))).alias("a"), F.max(F.when(half == 1, F.col("holds"))).alias("b"))
        blocks.append(ws.store(pairs.where("b is not null").select("conv_id", "block", _digest(F.col("a"), F.col("b")).alias("holds")), f"blocks_{level}"))
    named = conversations.select("conv_id", F.lit(0).cast("long").alias("block"), F.lit(ROOT).alias("name"))
    for level in range(levels - 1, -1, -1):
        # Every part, upper and lower ones alike, is cut at its half.
        named = named.select("conv_id", (F.col("block") * 2).alias("block"), "name")
        cut = named.join(blocks[level], ["conv_id", "block"]).select(
            "conv_id", (F.col("block") + 1).alias("block"), _digest(F.col("name"), F.col("holds")).alias("name"))
        named = ws.store(named.unionByName(cut), f"named_{level}")
    return named.withColumnRenamed("block", "depth")


def _grafted(ws: Workspace, nodes: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """(name, n_leaves, saved_tokens) summed over each node's subtree, but for the root's.

    After each step a node's sum covers the nodes below it within its part of
    the depths; parts double in height by taking up the forests below them.
    """
    totals = [F.sum("n_leaves").cast("long").alias("n_leaves"), F.sum("saved_tokens").cast("long").alias("saved_tokens")]
    parts = [nodes.where("depth > 0").select(
        "name", "parent", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))]
    for level in range(levels):
        height = 1 << level
        top = F.col("depth") - 1  # depth of the cut that a forest's first nodes hang from
        forests = (reduce(DataFrame.unionByName, parts).where((top % (2 * height) == height)).groupBy(F.col("parent").alias("name")).agg(*totals))
        hung = forests.join(nodes.select("name", "conv_id", "depth"), "name").select(
            "conv_id", (F.col("depth") / height - 1).cast("long").alias("part"), "n_leaves", "saved_tokens")
        above = paths.where("depth > 0").withColumn("part", F.floor((F.col("depth") - 1) / height))
        grafts = above.join(hung, ["conv_id", "part"]).groupBy("name", "parent", "depth").agg(*totals)
        parts.append(ws.store(grafts, f"grafts_{level}"))
    return reduce(DataFrame.unionByName, parts).groupBy("name").agg(*totals)


def _parents_numbers(ws: Workspace, nodes: DataFrame) -> DataFrame:
    """The nodes with ``parent_conv_id``; parents with very many children are few, and don't meet them in one task."""
    parents = nodes.where("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.col("n_children") > nodes.count() / FEW
    few = F.broadcast(parents.where(crowded).drop("n_children"))
    others = nodes.where("parent is not null").join(few, "parent", "left_anti").join(parents.where(~crowded).drop("n_children"), "parent")
    root = nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return nodes.join(few, "parent").unionByName(others).unionByName(root)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends in it.

    ``turns`` holds (conv_id, turn, role, text); ``conversations`` names every
    conv_id, for those without turns.  A node is an opening that at least one
    conversation has, identified by ``name`` and, also, by its depth and the
    smallest conv_id among them:

    * nodes: name, conv_id, depth, parent_conv_id (null for the root), n_convs,
      n_children, n_leaves (nodes without children in the subtree) and
      saved_tokens (bytes of text in the subtree that conversations repeat);
    * ends: name, conv_id; one row per conversation.

    Turns are equal when role and text are.  For nulls and equal turn numbers
    see ``numbered_turns``.  Other columns aren't read.  Without conversations
    there is no node.
    """
    ws = Workspace(spark, "conversation_trie")
    key = _digest(F.octet_length("role").cast("string").cast("binary"), F.lit(b":"), F.col("role").cast("binary"), F.col("text").cast("binary"))
    turns = ws.store(numbered_turns(ws, turns).select(
        "conv_id", "position", key.alias("turn_key"), F.octet_length("text").cast("long").alias("bytes")), "turns")
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    known = ws.store(known.distinct(), "conversations")
    levels = max(1, int(turns.agg(F.max("position")).first()[0] or 0).bit_length())

    named = _named_openings(ws, turns, known, levels)
    none, no_name = F.lit(None).cast("long"), F.lit(None).cast("binary")
    rows = (named.select("conv_id", "depth", "name", no_name.alias("parent"), none.alias("bytes"))
            .unionByName(named.select("conv_id", F.col("depth") + 1, no_name, "name", none).toDF("conv_id", "depth", "name", "parent", "bytes"))
            .unionByName(turns.select("conv_id", "position", no_name, no_name, "bytes").toDF("conv_id", "depth", "name", "parent", "bytes")))
    paths = ws.store(rows.groupBy("conv_id", "depth").agg(*[F.max(c).alias(c) for c in ("name", "parent", "bytes")]).where("name is not null"), "paths")

    nodes = ws.store(paths.groupBy("name", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.coalesce(F.max("bytes"), F.lit(0)).alias("bytes")), "openings")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = ws.store(nodes.join(children, "name", "left").fillna(0, ["n_children"]), "nodes")

    sums = ws.store(_grafted(ws, nodes, paths, levels), "sums")
    first = nodes.where("depth = 1").select("name").join(sums, "name")
    whole = first.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_leaves", "saved_tokens")])
    whole = whole.select(F.lit(ROOT).alias("name"), F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")  # alone, the root is a leaf
    nodes = _parents_numbers(ws, nodes).join(sums.unionByName(whole), "name").select(
        "name", "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = paths.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    return nodes, ends


def member_digests(ends: DataFrame) -> DataFrame:
    """(name, sha256): the hash of each name's conversation numbers, ascending, in decimal, joined by commas.

    The numbers pass through the hash in order, so no name's list is held as a whole.
    """
    chunks = ends.groupBy("name", F.floor(F.col("conv_id") / SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))  # at most SPAN numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for of, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if of != name:
                    if digest:
                        done.append((name, digest.hexdigest()))
                    name, digest = of, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.as_py().encode())
            yield _named_digests(done)
        if digest:
            yield _named_digests([(name, digest.hexdigest())])

    return chunks.repartition("name").sortWithinPartitions("name", "span").select("name", "ids").mapInArrow(run, "name binary, sha256 string")


def _named_digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch({"name": pa.array([n for n, _ in rows], pa.binary()), "sha256": pa.array([d for _, d in rows], pa.string())})
