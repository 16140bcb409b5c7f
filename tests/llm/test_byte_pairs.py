"""Byte-level BPE against the tokenizer library of the same vocabulary, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from bazaarflow.llm import byte_pairs

PIECES = ["'s", "'t", "'re", "'", "''", " ", "  ", "\n", "\t", "　", "\u0085", "\x1c", "\x00", "a", "bc", "The", "é", "漢", "1", "²", "...",
          "'ll", "'LL", "\r\n", "​", "🙂", "<|endoftext|>", "unheardofword"]


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.load_byte_pairs()


def texts(seed: int, count: int) -> list[str | None]:
    rng = random.Random(seed)
    return [None, ""] + ["".join(rng.choices(PIECES, k=rng.randint(1, 15))) for _ in range(count)]


def test_hash_is_minimal_and_perfect():
    strings = [b"%d." % i * (1 + i % 3) for i in range(3000)]
    found = byte_pairs.PerfectHash(strings)
    assert sorted(found.entry) == list(range(3000))  # every place is taken once
    with pytest.raises(ValueError):
        byte_pairs.PerfectHash([b"a", b"b", b"a"])


def test_decoding_null_and_unknown_ids(spark, pairs):
    some = spark.createDataFrame([(1, None), (2, []), (3, [64])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.bytes for r in byte_pairs.decode_documents(some, pairs).collect()} == {1: None, 2: b"", 3: bytes(pairs.spelling[64].as_py())}
    with pytest.raises(Exception, match="outside the vocabulary"):
        byte_pairs.decode_documents(spark.createDataFrame([(1, [10 ** 6])], "doc_id long, ids array<int>"), pairs).collect()


def test_empty_table(spark, pairs):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(empty, pairs), pairs).collect() == []
