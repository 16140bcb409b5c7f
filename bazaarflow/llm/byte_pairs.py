"""Byte-level BPE: texts to token ids and back, by a vocabulary's rank file.

A text is first split into pre-tokens (words, numbers, runs of other marks and
white space).  Most of them are tokens themselves: a minimal perfect hash finds
them all at once.  It gives every entry of the vocabulary a place of its own
and leaves none free, so one comparison with the entry at that place settles
whether a pre-token is known.  The few others are spelt out in bytes that are
linked in a list, and a heap yields the next pair to merge, lowest rank first.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.tables import read_corpus

#: Bytes of text that a task splits at once; memory grows with this and not with a text's length.
SLICE_BYTES = 1 << 20
LETTER, NUMBER, MARK, SPACE = range(4)
#: The characters with Unicode's White_Space property.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Word ends that are pre-tokens of their own where one starts with the apostrophe.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CUT = re.compile(rb"(?<=[!-~]) ")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or MARK for every code point."""
    kinds = np.full(0x110000, MARK, np.uint8)
    categories = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    kinds[categories == "L"] = LETTER
    kinds[categories == "N"] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def pre_tokens(text: bytes, text_starts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Byte positions where pre-tokens start in texts that lie end to end.

    Letters, numbers and other marks form runs, and one blank before a run
    belongs to it.  Other white space is a pre-token up to the last character
    before a run, which stands alone unless it is that blank.
    """
    raw = np.frombuffer(text, np.uint8)
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    points = np.frombuffer(text.decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = kinds[points]
    first = np.zeros(len(points) + 4, bool)  # the first character of each text, and what lies past the end
    first[np.searchsorted(at, text_starts[text_starts < len(raw)])] = True
    first[len(points):] = True
    start = first[:len(points)].copy()
    start[1:] |= kind[1:] != kind[:-1]

    after_space = np.flatnonzero(start[1:] & ~first[1:len(points)] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 0x20]] = False

    quotes = np.flatnonzero(start & (points == 0x27))
    padded = np.concatenate([points, np.zeros(3, np.uint32)])
    for ending in CONTRACTIONS:
        fits = np.ones(len(quotes), bool)
        for k, letter in enumerate(ending[1:], 1):
            fits &= (padded[quotes + k] == ord(letter)) & ~first[quotes + k]
        found = quotes[fits]
        start[found + 1] = False
        after = found + len(ending)
        start[after[after < len(start)]] = True
    return at[start]


def _word_at(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, k: int) -> np.ndarray:
    """Bytes 8k to 8k + 7 of each string as one number, zero past its end."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[starts + 8 * k]
    spare = np.clip(8 - (lengths - 8 * k), 0, 7).astype(np.uint64) * np.uint64(8)
    return words & (np.uint64(0xFFFFFFFFFFFFFFFF) >> spare)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _scaled(h: np.ndarray, size: int) -> np.ndarray:
    """A hash as a number below ``size``."""
    return ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash over distinct byte strings.

    Strings fall into small buckets, largest placed first.  Each bucket keeps
    the first number that, mixed into its strings' hashes, sends them to places
    still free; a bucket of one string keeps its place instead.
    """

    def __init__(self, strings: list[bytes]):
        self.size, self.buckets = len(strings), len(strings) // 4 + 1
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.words = np.zeros((self.size, int(self.lengths.max(initial=1) + 7) // 8), np.uint64)
        data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
        starts = np.cumsum(self.lengths) - self.lengths
        for k in range(self.words.shape[1]):
            longer = self.lengths > 8 * k
            self.words[longer, k] = _word_at(data, starts[longer], self.lengths[longer], k)
        hashes = self._hashes(self.lengths, lambda k, rows: self.words[rows, k])
        if len(np.unique(hashes)) < self.size:
            raise ValueError("the strings aren't distinct")
        bucket = _scaled(hashes, self.buckets)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        free = np.ones(self.size, bool)
        self.entry = np.zeros(self.size, np.int64)  # place -> string
        self.shift = np.zeros(self.buckets, np.int64)
        tries = np.arange(1, 257, dtype=np.uint64)[:, None]
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                places, shift = np.flatnonzero(free[:self._next_free(free)])[-1:], None
                shift = -int(places[0]) - 1
            else:
                base = 0
                while True:
                    spots = np.sort(places := _scaled(_mixed(hashes[group] ^ ((tries + np.uint64(base)) * _ODD)), self.size))
                    good = free[spots].all(axis=1) & (np.diff(spots) > 0).all(axis=1)
                    if good.any():
                        places, shift = places[good.argmax()], base + int(good.argmax()) + 1
                        break
                    base += 256
            free[places] = False
            self.entry[places] = group
            self.shift[bucket[group[0]]] = shift

    _low = 0

    def _next_free(self, free: np.ndarray) -> int:
        while not free[self._low]:
            self._low += 1
        return self._low + 1

    @staticmethod
    def _hashes(lengths: np.ndarray, word) -> np.ndarray:
        h = lengths.astype(np.uint64) * _ODD
        k, rows = 0, np.arange(len(lengths))
        while len(rows):
            h[rows] = _mixed(h[rows] ^ (word(k, rows) * _ODD))
            k += 1
            rows = rows[lengths[rows] > 8 * k]
        return h

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of each string of ``data`` among those hashed, -1 for others."""
        found = np.full(len(starts), -1, np.int64)
        short = np.flatnonzero((lengths > 0) & (lengths <= 8 * self.words.shape[1]))
        starts, lengths = starts[short], lengths[short]
        h = self._hashes(lengths, lambda k, rows: _word_at(data, starts[rows], lengths[rows], k))
        shift = self.shift[_scaled(h, self.buckets)]
        place = np.where(shift < 0, -shift - 1, _scaled(_mixed(h ^ (shift.astype(np.uint64) * _ODD)), self.size))
        entry = self.entry[place]
        equal = self.lengths[entry] == lengths
        k, rows = 0, np.flatnonzero(equal)
        while len(rows):
            equal[rows] = self.words[entry[rows], k] == _word_at(data, starts[rows], lengths[rows], k)
            k += 1
            rows = rows[equal[rows] & (lengths[rows] > 8 * k)]
        found[short[equal]] = entry[equal]
        return found


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token that is no token itself: merge the pair of lowest rank, leftmost first, until none is left."""
    n = len(word)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pair = [ranks.get(word[i:i + 2], -1) for i in range(n - 1)]  # rank of the pair that starts here
    heap = [rank << 32 | i for i, rank in enumerate(pair) if rank >= 0]
    pair += (-1, -1)
    heapq.heapify(heap)
    while heap:
        lowest = heapq.heappop(heap)
        i = lowest & 0xFFFFFFFF
        if pair[i] != lowest >> 32:  # one half has been merged since
            continue
        joined = after[i]
        end = after[i] = after[joined]
        before[end] = i
        pair[joined] = -1
        pair[i] = new = ranks.get(word[i:after[end]], -1) if end < n else -1
        if new >= 0:
            heapq.heappush(heap, new << 32 | i)
        left = before[i]
        if left >= 0:
            pair[left] = new = ranks.get(word[left:end], -1)
            if new >= 0:
                heapq.heappush(heap, new << 32 | left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:after[i]]])
        i = after[i]
    return ids


class BytePairs:
    """Encoder and decoder for the content of a rank file: one base64 token and its id per line."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = list(self.ranks)
        self.hash = PerfectHash(tokens)
        self.ids = np.fromiter(self.ranks.values(), np.int32, len(tokens))
        by_id = dict(zip(self.ranks.values(), tokens))
        self.spelling = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
        self.kinds = character_kinds()
        self._prepare()

    def _prepare(self) -> None:
        self.remembered = lru_cache(maxsize=1 << 18)(self._spelt)

    def _spelt(self, word: bytes) -> bytes:
        """The ids of a pre-token as 32-bit numbers end to end: unlike lists, millions of them don't slow Python down."""
        return array("i", merged(word, self.ranks)).tobytes()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "remembered"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def encode(self, text: bytes, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie end to end, and where each text's ids start; both end with the total."""
        if not text:
            return np.zeros(0, np.int32), np.zeros(len(text_starts) + 1, np.int64)
        starts = pre_tokens(text, text_starts, self.kinds)
        ends = np.append(starts[1:], len(text))
        data = np.frombuffer(text + bytes(8 * self.hash.words.shape[1] + 8), np.uint8)
        entry = self.hash.find(data, starts, ends - starts)
        counts = np.ones(len(starts) + 1, np.int64)
        missed = np.flatnonzero(entry < 0)
        spans = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(text)).astype(np.int64)), pa.py_buffer(text)])
        words = spans.take(pa.array(missed)).dictionary_encode()
        spelt = [self.remembered(w) if len(w) < 64 else self._spelt(w) for w in words.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, spelt), np.int64, len(spelt)) // 4
        which = words.indices.to_numpy(zero_copy_only=False)
        counts[missed] = sizes[which] if len(missed) else 0
        offsets = np.cumsum(counts) - counts
        ids = np.empty(offsets[-1], np.int32)
        known = np.flatnonzero(entry >= 0)
        ids[offsets[known]] = self.ids[entry[known]]
        if len(missed):
            pool = np.frombuffer(b"".join(spelt), np.int32)
            repeats = sizes[which]
            inner = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            ids[np.repeat(offsets[missed], repeats) + inner] = pool[np.repeat((np.cumsum(sizes) - sizes)[which], repeats) + inner]
        return ids, offsets[np.append(np.searchsorted(starts, text_starts), len(starts))]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each id; an id outside the vocabulary is an error."""
        known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spelling)))
        spelt = self.spelling.take(pc.if_else(known, ids, None))
        if spelt.null_count:
            raise ValueError("ids outside the vocabulary")
        return spelt


def _slices(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """(texts end to end, their starts, their row numbers), about SLICE_BYTES at a time.

    A long text is cut where white space follows a printable ASCII character,
    since a pre-token ends there whatever comes before and after.
    """
    parts: list[bytes] = []
    rows: list[int] = []
    held = 0

    def full() -> tuple[bytes, np.ndarray, np.ndarray]:
        lengths = np.array([len(p) for p in parts], np.int64)
        return b"".join(parts), np.cumsum(lengths) - lengths, np.array(rows, np.int64)

    for row, text in enumerate(texts):
        value, at = text.as_buffer() if text.is_valid else None, 0
        value = value.to_pybytes() if value is not None else b""
        while True:
            cut = _CUT.search(value, at + SLICE_BYTES) if len(value) - at > SLICE_BYTES else None
            end = cut.start() if cut else len(value)
            parts.append(value[at:end])
            rows.append(row)
            held, at = held + end - at, end
            if held >= SLICE_BYTES:
                yield full()
                parts, rows, held = [], [], 0
            if at >= len(value):
                break
    if parts:
        yield full()


def _encoded(batch: pa.RecordBatch, pairs: BytePairs) -> Iterator[pa.RecordBatch]:
    texts = batch.column(1).cast(pa.large_binary())
    open_row, open_ids = None, []  # a text that goes on in the next slice
    for text, starts, rows in _slices(texts):
        ids, offsets = pairs.encode(text, starts)
        if open_row is not None and rows[0] != open_row:
            yield _ids_of(batch, [open_row], np.concatenate(open_ids), [0, sum(map(len, open_ids))])
            open_ids = []
        open_ids.append(ids[:offsets[1]])
        if len(rows) > 1:
            yield _ids_of(batch, [rows[0]], np.concatenate(open_ids), [0, sum(map(len, open_ids))])
            yield _ids_of(batch, rows[1:-1], ids[offsets[1]:offsets[-2]], offsets[1:-1] - offsets[1])
            open_ids = [ids[offsets[-2]:]]
        open_row = rows[-1]
    if open_row is not None:
        yield _ids_of(batch, [open_row], np.concatenate(open_ids), [0, sum(map(len, open_ids))])


def _ids_of(batch: pa.RecordBatch, rows, ids: np.ndarray, offsets) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
    return pa.record_batch({"doc_id": batch.column(0).take(pa.array(rows, pa.int64())), "ids": lists})


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def load_byte_pairs(ranks_file: str | None = None) -> BytePairs:
    with open(ranks_file or default_ranks_file(), "rb") as f:
        return BytePairs(f.read())


def encode_documents(docs: DataFrame, pairs: BytePairs) -> DataFrame:
    """(doc_id, ids): the token ids of every document's whole text, one row per row given.

    A null or empty text has no ids.  Only ``doc_id`` and ``text`` are read, so
    other columns may have any name; rows without a doc_id and repeated rows
    are encoded like others.  Texts of any length are split in slices of about
    a megabyte.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)  # sized by the vocabulary, a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _encoded(batch, shared.value)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, pairs: BytePairs) -> DataFrame:
    """(doc_id, ids, bytes): the bytes that each document's ids stand for; null ids give null.

    Bytes and not text, because ids cut out of a document may start or end
    within a character.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column(1)
                spelt = shared.value.decode(lists.flatten())
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
                offsets, data = np.frombuffer(spelt.buffers()[1], np.int32), spelt.buffers()[2]
                text = pa.Array.from_buffers(pa.binary(), len(lists), [
                    None, pa.py_buffer(offsets[ends].astype(np.int32)), data]) if len(spelt) else pa.array([b""] * len(lists), pa.binary())
                yield pa.record_batch({"doc_id": part.column(0), "ids": lists, "bytes": pc.if_else(lists.is_valid(), text, None)})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus encoded and decoded again: number of ids, and SHA-256 of ids and decoded bytes."""
    pairs = load_byte_pairs()
    decoded = decode_documents(encode_documents(read_corpus(spark, folder, "documents"), pairs), pairs)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
