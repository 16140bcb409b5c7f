"""Mix the sources of a corpus to target weights.

Every document gets a hash-random key.  Within its source the documents are
ordered by that key, a distributed prefix sum over their sizes gives each
document its place, and the source is cut exactly at its budget of words.
A budget above the source's own size repeats the source in whole epochs
first.

The prefix sum has two levels, both made of window functions: a source is
split into about sqrt(rows) ranges of the key, sums run inside each range,
and the ranges' totals are summed across the source.  No task ever sees a
whole large source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.tables import Workspace, read_corpus

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: The mix asks for this share of all words ...
TOTAL_SHARE = 1.5
#: ... and takes no source more often than this.
MAX_EPOCHS = 2.0


def row_key(docs: DataFrame) -> Column:
    """The hash-random key of a document; rows with the same doc_id and text share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take per source: (source, source_size) -> the same plus ``target``.

    The sources share ``total_share`` of all words by weight.  A target stops
    at ``max_epochs`` times its source's size and the excess is shared again by
    weight.  The fixed point of that sharing is one level L with
    target = min(weight * L, limit): sorted by limit / weight, the first
    sources are full and the rest split what is left.  The table has one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("fills_at", "place")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limits = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * max_epochs)
              .withColumn("fills_at", F.col("limit") / F.col("weight")))
    # `level_if_next`: the level when all sources before this one are full.
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limits.withColumn("level_if_next", left / open_weight)
    level = F.max(F.when(F.col("level_if_next") <= F.col("fills_at"), F.col("level_if_next"))).over(everything)
    target = F.least(F.col("limit"), F.col("weight") * F.coalesce(level, F.lit(math.inf)))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How many words of each document the mix takes: (doc_id, size, source_size, target, taken, source, key).

    ``size`` counts words (null text: 0).  ``taken`` counts repeats; summed
    over a source it equals the target rounded to a whole word.  The document
    at the cut gives only its first words.  A null source is a source of its
    own.  The order depends on ``key``, the hash of doc_id and text, so reruns
    agree; equal rows are interchangeable.  An empty table gives an empty result.
    """
    ws = Workspace(spark, "source_mix")
    sized = ws.store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key(docs).alias("key")), "sized")
    ranges = max(1, math.isqrt(sized.count()))
    # The key is uniform over 64 bits; its upper 32 bits give ranges of equal width.
    upper = F.shiftrightunsigned("key", 32)
    sized = sized.withColumn("range", F.floor(upper * ranges / F.lit(2.0**32)).cast("int"))

    totals = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = totals.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    across = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("range_start", F.coalesce(F.sum("range_size").over(across), F.lit(0)))
               .alias("o").join(source_targets(sizes, weights, total_share, max_epochs).alias("t"),
                                F.col("o.source").eqNullSafe(F.col("t.source")))
               .select("o.source", "range", "range_start", "source_size", "target"))

    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.range") == F.col("o.range"))
    joined = placed.alias("d").join(offsets.alias("o"), same)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return joined.select("d.doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "d.source", "key")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, 1, n.cast("int")), "")


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, the last copy cut where the budget ends.

    Columns are those of ``docs``.  Documents of which nothing is taken are left
    out.  Rows that repeat doc_id and text share what is taken of them evenly.
    """
    plan = (mix_sources(spark, docs, **options).groupBy("key").agg(F.min("size").alias("size"), F.expr("sum(taken) div count(*)").alias("taken"))
            .where("taken > 0"))
    numbered = plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    copies = numbered.select(F.col("key").alias("mix_key"), F.col("size").alias("mix_size"), F.least(
        F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).alias("mix_words"))
    cut = copies["mix_words"] < copies["mix_size"]
    text = F.when(cut, first_words(docs["text"], copies["mix_words"])).otherwise(docs["text"])
    return docs.join(copies, row_key(docs) == copies["mix_key"]).select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document of the corpus."""
    return mix_sources(spark, read_corpus(spark, folder, "documents"))
