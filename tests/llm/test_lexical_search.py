"""Ranked lexical search against scores worked out one by one, on made-up texts."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from bazaarflow.llm import lexical_search

SYLLABLES = "ba ne ti lo ru ka mo si te lan dor fe ga ÉT ß 漢 x1 7".split()


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(lexical_search.TERM, lowered)


def brute_force(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    counted = [(doc, collections.Counter(terms(text))) for doc, text in docs]
    documents, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    held = collections.Counter(t for _, c in counted for t in c)
    rows = set()
    for item, wanted in items.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * documents // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("block_items", [7, 512])
def test_ranks_as_brute_force(spark, monkeypatch, block_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(400)]

    def prose(words: int) -> str:
        return "".join(rng.choice(vocabulary[:rng.randint(5, 400)]) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(words))

    docs = [(i, prose(rng.randint(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(80)]  # equal scores
    docs += [(2000, None), (2001, ""), (2002, " .,\t"), (2003, "ba " * 200_000), (2004, prose(20_000))]
    items = [(i, prose(rng.randint(1, 30))) for i in range(90)] + [(90, None), (91, "!"), (92, "neverseen"), (3, "one more text of item 3"), (None, "ba ne")]
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    found = lexical_search.rank_documents(
        spark, spark.createDataFrame([(d, t, "clash") for d, t in docs] + [(None, "ba", "no id")], "doc_id long, text string, item_id string").repartition(5),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int"), 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == brute_force(docs, wanted, 20)


def test_repeated_document_ranks_twice(spark):
    docs = spark.createDataFrame([(1, "red shoe"), (1, "red shoe"), (2, "blue hat")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "Shoe")], "item_id string, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical_search.rank_documents(spark, docs, items).orderBy("rank").collect()] == [("a", 1, 1), ("a", 2, 1)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "word")], none.schema)
    for docs, items in ((none, one), (one, none), (none, none)):
        assert lexical_search.rank_documents(spark, docs, items).collect() == []
