"""Similar pairs are found within large families that share most of their text; all texts are made up."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from bazaarflow.llm import line_dedup, near_dedup
from bazaarflow.llm.components import rare_shingle_links
from bazaarflow.llm.tables import Workspace


def family(rng: random.Random, pairs: int, common: int, own: int, differing: int) -> list[str]:
    """Texts with the same ``common`` words and ``own`` further ones, of which the two of a pair differ in the last few."""
    def words(n):
        return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(n)]

    shared, texts = words(common), []
    for _ in range(pairs):
        same = words(own - differing)
        texts += [" ".join(shared + same + words(differing)) for _ in range(2)]
    return texts


def test_near_copies_in_a_family_below_the_threshold(spark, documents):
    # 203 shingles, 179 of them common to all: 0.79 similar, and 0.82 within a pair.
    texts = family(random.Random(1), 400, 182, 24, 20)
    got = near_dedup.link_documents(spark, documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_pairs_of_lines_on_one_template(spark, documents):
    texts = family(random.Random(2), 400, 80, 20, 3)
    got = line_dedup.find_repeated_lines(spark, documents(list(enumerate(texts)))).collect()
    assert collections.Counter(r.group_size for r in got) == {2: len(texts)}
    assert all(r.keep_doc_id == r.doc_id - r.doc_id % 2 for r in got)


def test_rare_shingles_find_every_link_between_components(spark):
    # Sets of 1 to 60 shingles that keep most of a common stock, so that many pairs lie close to the threshold.
    rng = random.Random(3)
    sets = [set(range(60))] * 2 + [{1}, {1}, {2}]
    for i in range(300):
        size = rng.choice([5, 9, 10, 30, 60])
        sets.append({s for s in range(size) if rng.random() < 0.9} | {1000 * i + k for k in range(1000, 1000 + rng.randrange(6))} or {0})
    rows = [(i, i % 40, sorted(s)) for i, s in enumerate(sets)]
    found = rare_shingle_links(Workspace(spark, "links"), spark.createDataFrame(rows, "member long, component long, shingles array<long>"), 80)
    expected = {(a, b) for b in range(len(sets)) for a in range(b)
                if a % 40 != b % 40 and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(expected) > 500
    links = [tuple(sorted(r)) for r in found.collect()]
    assert len(links) == len(expected) and set(links) == expected


def test_shingles_of_one_set_alone_bring_no_rows_however_many_there_are(spark):
    # 1,500,000 different shingles, and one that all sets share.
    own = F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.xxhash64("id", i))
    sets = spark.range(3000).select(F.col("id").alias("member"), F.col("id").alias("component"), F.concat(F.array(F.lit(7).cast("long")), own).alias("shingles"))
    ws = Workspace(spark, "links")
    assert rare_shingle_links(ws, sets, 80).count() == 0
    assert spark.read.parquet(f"{ws.folder}/rare_shingles").count() == 0
