"""Corpus jobs against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaarflow.llm import (exact_dedup, language_id, line_dedup, near_dedup, nearest_vectors, source_mix,
                            token_files, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in "ba ne ti lo ru ka".split() for b in "mo si te lan dor fe ga".split()]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Made-up texts: null, empty, blank, repeated, one long word, a very long text."""
    rng = random.Random(5)
    text = prose(rng, 200)
    near = text.split(" ")
    near[7] = "changed"
    return [(1, None), (2, ""), (3, " \n\t"), (4, text), (5, text.upper()), (6, text.replace(" ", "\n")), (7, " ".join(near)),
            (8, "one two"), (9, "x" * 3_000_000), (10, prose(rng, 300_000)), (11, "é ß 漢字\x00 end"), (12, text)]


def test_exact_copies_match_brute_force(spark, documents):
    rows = odd_rows()
    groups = collections.defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    want = {doc: (min(g)[1], len(g), min(g)[1] == doc, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, doc in g}
    for limit in (100, exact_dedup.BUCKET_BYTES):  # many small buckets give the same groups
        got = exact_dedup.find_copies(spark, documents(rows), limit).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want


def word_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_copies_match_brute_force(spark, documents):
    rng = random.Random(3)
    rows = odd_rows()
    for base in range(20):
        words = prose(rng, rng.choice((5, 12, 60, 300))).split(" ")
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * len(words) // 60):
                changed[rng.randrange(len(words))] = rng.choice(VOCABULARY)
            rows.append((100 + 10 * base + copy, " ".join(changed)))
    sets = {doc: word_set(text, 4) for doc, text in rows}
    parent = {doc: doc for doc in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        before = dict(parent)
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if parent == before:
            break
    got = near_dedup.link_documents(spark, documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        doc: (len(s), parent[doc], parent[doc] == doc) for doc, s in sets.items()}


def test_mix_meets_every_budget(spark, documents):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randrange(60)), None, f"s{i % 5}" if i % 7 else None) for i in range(600)] + [(999, None, None, "s0")]
    got = source_mix.mix_sources(spark, documents(rows)).collect()
    assert set(map(tuple, got)) == set(map(tuple, source_mix.mix_sources(spark, documents(rows)).collect()))  # reruns agree
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    by_source = collections.defaultdict(list)
    for r in got:
        assert r["size"] == size[r.doc_id] and 0 <= r.taken <= 2 * r["size"]
        by_source[r.source].append(r)
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    total = {s: sum(r["size"] for r in by_source[s]) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_sources = {}, 1.5 * sum(total.values()), set(names)
    while open_sources:  # share again until no source is above its limit
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * total[s]}
        target |= {s: 2.0 * total[s] for s in full} if full else share
        left -= sum(2 * total[s] for s in full)
        open_sources = open_sources - full if full else set()
    for s in names:
        assert math.isclose(by_source[s][0].target, target[s])
        assert abs(sum(r.taken for r in by_source[s]) - target[s]) <= 1


def test_mixed_documents_hold_the_words_taken(spark, documents):
    rng = random.Random(2)
    docs = documents([(i, "  " + prose(rng, 1 + i % 30) + " \n", None, f"s{i % 3}") for i in range(90)])
    taken = {r.doc_id: r.taken for r in source_mix.mix_sources(spark, docs).collect()}
    mixed = source_mix.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    words = collections.Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
    assert {k: v for k, v in taken.items() if v} == dict(words)


def test_language_on_held_out_texts(spark, documents):
    rng = random.Random(4)
    syllables = {"aa": "ka ti mo re su".split(), "bb": "schl ung eicht orf ü".split(), "cc": "eau oui è que llo".split()}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang)
            for i in range(240) for lang in [("aa", "bb", "cc")[i % 3]]]
    rows += [(900, None, "aa"), (901, "12 34!", "bb"), (902, "", None), (903, "a", None)]
    got = {r.doc_id: r for r in language_id.identify_languages(documents(rows)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:240])
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= got[i].score <= 1 for i in got)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred != "und"
    assert language_id.with_known_language(documents(rows)).where("doc_id < 240").count() == 240


def test_toxicity_knows_altered_insults(spark, documents):
    """The insults are made up for the test."""
    rng = random.Random(6)
    insults = ("grobnik", "zwurfel", "plonkard")
    rows, labels = [], []
    for i in range(400):
        words = prose(rng, 40).split(" ")
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1000, "bamo grob-nik site"), (1001, "z w u r f e l"), (1002, ""), (1003, None), (1004, "plonnkardo nesi")]
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark, documents(rows), table).collect()}
    assert all(got[i].predicted == toxic for i, toxic in labels)
    assert [got[i].predicted for i in (1000, 1001, 1002, 1003, 1004)] == [1, 1, 0, 0, 1]


def test_longest_rule_decides(spark):
    urls = ["http://a.com/", "https://WWW.Example.com/en/x?q#f", "http://m.example.com/en/", "http://example.com", "http://x.net/es/1",
            "http://net/fr/", "http://xnet/fr/", "http://a.org/x.net/es/", "no address", None, "http://example.com/" + "y" * 9000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == [("com/", "allow"), ("www.example.com/en/", "allow"), ("example.com/en/", "block"), (None, "allow"), ("net/es/", "block"),
                   ("net/fr/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow")]
    many = tuple(url_filter.Rule("block", f"site{i}.org", "/*/ads/") for i in range(40))  # more than one word of bits
    pages = spark.createDataFrame([(i, f"http://site{i}.org/{'x' if i % 2 else 'x/y'}/ads/1") for i in range(40)], "page_id long, url string")
    assert [r.verdict == "block" for r in url_filter.judge_urls(pages, many).orderBy("page_id").collect()] == [bool(i % 2) for i in range(40)]


def test_token_counts_across_blocks(spark, scratch):
    ids = [5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9, 8]  # 9 ends a document
    np.array(ids, dtype="<u2").tofile(os.path.join(scratch, "a.bin"))
    np.array([9], dtype="<u2").tofile(os.path.join(scratch, "b.bin"))
    open(os.path.join(scratch, "empty.bin"), "wb").close()
    for block in (1, 2, 3, 5, 100):
        rows = token_files.token_counts(spark, scratch, 9, block_ids=block).collect()
        got = sorted((os.path.basename(r.path), r.document, r.start, r.n_tokens) for r in rows)
        assert got == [("a.bin", 0, 0, 2), ("a.bin", 1, 3, 0), ("a.bin", 2, 4, 7), ("a.bin", 3, 12, 1), ("b.bin", 0, 0, 0)]


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[7]  # a group of equal vectors
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + 50 * i, v) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in nearest_vectors.nearest_vectors(spark, table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact, ids, hits = vectors.astype(np.float64), np.arange(3000), 0
    lengths = np.sqrt((exact * exact).sum(axis=1))
    for q in range(0, 3000, 50):
        scores = (exact * exact[q]).sum(axis=1) / (lengths * lengths[q])
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        hits += len({i for i, _ in got[q]} & set(best))
        assert all(math.isclose(s, scores[i]) for i, s in got[q]) and len(got[q]) == 5
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60
    assert [i for i, _ in got[100]] == [7, 101, 102, 103, 104]


def test_nearest_vectors_in_a_large_table(spark):
    """Random vectors without clusters: the share found must not fall as the table grows."""
    vectors = np.random.default_rng(4).standard_normal((200_000, 64)).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(
        vectors.ravel(), 64).cast(pa.list_(pa.float32()))}))
    got = collections.defaultdict(set)
    for r in nearest_vectors.nearest_vectors(spark, table, F.col("vec_id") % 2000 == 0).collect():
        got[r.query_id].add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    best = np.argsort(-(unit[::2000] @ unit.T), axis=1)[:, 1:6]
    assert sum(len(got[2000 * i] & set(b.tolist())) for i, b in enumerate(best)) >= 0.9 * 5 * 100


def test_repeated_lines_keep_the_first(spark, documents):
    rng = random.Random(9)
    line = prose(rng, 60)
    words = line.split(" ")
    words[30] = "other"
    rows = [(3, f"{line}\n\nshort"), (1, f"{prose(rng, 50)}\n" + " ".join(words)), (2, "short\n" + prose(rng, 40)), (4, None), (5, "")]
    got = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in line_dedup.find_repeated_lines(spark, documents(rows)).collect()}
    assert got == {(3, 0): (1, 1), (3, 2): (2, 0), (1, 0): (1, 0), (1, 1): (1, 1), (2, 0): (2, 0), (2, 1): (2, 1)}
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark, documents(rows)).collect()}
    assert texts == {1: rows[1][1], 2: rows[2][1], 3: "", 4: None, 5: ""}


def test_rows_without_or_with_repeated_ids(spark, documents):
    """Made-up rows: two without a doc_id, a row given twice, another text under the same doc_id; columns named like the jobs' own."""
    a, b, c = "one two three four five six seven", "eight nine ten eleven twelve", "a text that has no copy at all"
    docs = documents([(None, a), (None, a), (1, a), (1, a), (1, c), (2, b), (0, b), (3, None)])
    for name in ("key", "size", "taken", "bucket", "content", "of_doc", "kept", "keep_id", "gone", "line_id", "node", "a", "b"):
        docs = docs.withColumn(name, F.lit("extra"))
    got = collections.Counter(tuple(r)[1:] for r in exact_dedup.find_copies(spark, docs).drop("text_sha256").collect())
    assert got == {(None, 1, True): 2, (1, 2, True): 2, (1, 1, True): 1, (0, 2, False): 1, (0, 2, True): 1, (3, 1, True): 1}

    def texts(df):
        assert df.columns == docs.columns
        return collections.Counter((r.doc_id, r.text) for r in df.collect())

    assert texts(exact_dedup.without_copies(spark, docs)) == {(None, a): 2, (1, a): 1, (1, c): 1, (0, b): 1, (3, None): 1}
    assert texts(near_dedup.without_near_copies(spark, docs)) == {(None, a): 2, (1, a): 2, (1, c): 1, (0, b): 1, (3, None): 1}
    assert texts(line_dedup.without_repeated_lines(spark, docs.where("doc_id is not null"))) == {
        (1, a): 2, (1, c): 1, (2, ""): 1, (0, b): 1, (3, None): 1}
    # One source is taken one and a half times: every text with words comes back once or twice.
    mixed = texts(source_mix.mixed_documents(spark, docs))
    assert {k[0] for k in mixed} == {None, 0, 1, 2} and sum(mixed.values()) <= 14


def test_lines_that_differ_at_the_end_or_lack_spaces(spark, documents):
    """Made-up addresses and sentences."""
    lines = ["https://www.example.com/first", "https://www.example.com/other", "total for item number 1", "total for item number 2",
             "今天天气很好我们一起去公园散步然后回家吃饭", "今天天气很好我们一起去公园散步但是下雨了没办法"]
    got = line_dedup.find_repeated_lines(spark, documents(list(enumerate(lines)))).collect()
    assert len(got) == 6 and all(r.kept and r.group_size == 1 for r in got)
