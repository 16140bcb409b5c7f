"""Dissimilar lines are ruled out early, and no similar pair is; all lines are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bazaarflow.llm import line_dedup
from bazaarflow.llm.line_dedup import may_be_similar, parity_bits
from bazaarflow.llm.tables import Workspace


def test_parity_bits_keep_every_similar_pair(spark):
    rng = random.Random(3)
    pairs = []
    for i in range(400):
        a = [rng.getrandbits(63) for _ in range(rng.randint(1, 120))]
        changed = rng.randint(0, len(a) // 4) if i % 2 else len(a)
        b = a[changed:] + [rng.getrandbits(63) for _ in range(rng.choice([0, changed]))]
        pairs.append((a, b or [1]))
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    for side in "ab":
        df = df.withColumn("shingles", F.col(side)).withColumns(
            {f"n{side}": F.size("shingles"), f"e{side}": parity_bits(0), f"o{side}": parity_bits(1)})
    rows = df.select("a", "b", may_be_similar(80).alias("kept")).collect()
    similar = [len(set(r.a) & set(r.b)) * 100 >= len(set(r.a) | set(r.b)) * 80 for r in rows]
    assert all(r.kept for r, s in zip(rows, similar) if s) and sum(similar) > 50
    assert sum(not r.kept for r in rows) > 150


def test_a_common_phrase_alone_brings_no_lines_together(spark, documents, monkeypatch):
    rng, rows = random.Random(4), {}

    def words(n, length=8):
        return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length)) for _ in range(n)]

    class Counted(Workspace):
        def store(self, df, name):
            rows[name] = (stored := super().store(df, name)).count()
            return stored

    monkeypatch.setattr(line_dedup, "Workspace", Counted)
    lines = [" ".join([phrase, *words(20)]) for phrase in words(40, 16) for _ in range(30)]
    got = line_dedup.find_repeated_lines(spark, documents(list(enumerate(lines)))).collect()
    assert len(got) == len(lines) and all(r.group_size == 1 for r in got)
    assert rows["candidates"] == 0 and rows["crowded"] == 0
