"""The conversation trie against one built in plain Python; all turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

from bazaarflow.llm.conversation_trie import member_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, name string"


def brute_force(rows: list[tuple], others: list[int]) -> set[tuple]:
    turns = collections.defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    sequences = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = collections.defaultdict(list)
    for conv, sequence in sorted(sequences.items()):
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return {(convs[0], len(p), members[p[:-1]][0] if p else None, len(convs), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in convs if len(sequences[c]) == len(p)).encode()).hexdigest())
            for p, convs in members.items()}


def found(spark, rows, others=None) -> list[tuple]:
    turns = spark.createDataFrame([(*r, "clash", "clash") for r in rows], TURNS).repartition(3)
    convs = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    nodes, ends = prefix_trie(spark, turns, convs)
    empty = hashlib.sha256().hexdigest()
    return [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.sha256 or empty)
            for r in nodes.join(member_digests(ends), "name", "left").collect()]


def test_matches_brute_force(spark):
    rng = random.Random(6)
    rows = [(conv, turn, rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", "é" * rng.randint(0, 2)]))
            for conv in range(0, 9000, 60) for turn in range(rng.randint(1, 7))]
    rows += [(9001, t, "user", "yes") for t in range(70)] + [(9002, t, "user", "yes") for t in range(66)]  # deep, and nearly equal
    rows += [(c, 0, "user", "the same first turn") for c in range(20_000, 20_300)]
    rows += [(9003, None, "user", "b"), (9003, 1, "user", "a"), (9003, 1, "user", "a"), (9003, 1, None, None), (None, 1, "user", "lost")]
    others = [5, 60, 30_000]  # two of them have no turn
    got = found(spark, rows, others)
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, others)


def test_conversations_without_any_turn(spark):
    assert set(found(spark, [], [3, 1])) == brute_force([], [3, 1])
    assert found(spark, []) == []
