"""Word shingles of whole texts as 64-bit hashes, with numpy on blocks of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at a time; a longer text is cut at white space.
BLOCK = 1 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)  # never 0, so leading zero bytes count
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64) -> np.ndarray:
    out = np.full(BLOCK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _block_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of at most BLOCK bytes.

    A word's hash is a polynomial in its bytes, taken from running sums.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    word = np.concatenate(([False], ~_WHITE[raw], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[raw] * _UP[:len(raw)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * _DOWN[starts])


def _long_word(data: bytes) -> np.uint64:
    """The hash of one word longer than a block."""
    h = np.uint64(0)
    for i in range(0, len(data), BLOCK):
        part = _block_hashes(data[i:i + BLOCK])[1]
        h = mixed(np.array([h * _BASE + part[0]], dtype=np.uint64))[0]
    return h


def text_words(data: bytes) -> np.ndarray:
    """Word hashes of one text of any length, in order; A-Z count as a-z."""
    if len(data) <= BLOCK:
        return _block_hashes(data)[1]
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            back = end
            while back > at and not _WHITE[data[back]]:
                back -= 1
            if back == at and not _WHITE[data[at]]:  # a word that fills the block
                while end < len(data) and not _WHITE[data[end]]:
                    end += 1
                parts.append(np.array([_long_word(data[at:end])] if end - at > BLOCK else _block_hashes(data[at:end])[1]))
                at = end
                continue
            end = max(back, at + 1)
        parts.append(_block_hashes(data[at:end])[1])
        at = end
    return np.concatenate(parts)


def joined_words(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Word hashes of each text; short texts are hashed together, one block at a time."""
    i = 0
    while i < len(texts):
        j, held = i, 0
        while j < len(texts) and held + len(texts[j]) + 1 <= BLOCK:
            held += len(texts[j]) + 1
            j += 1
        if j == i:
            yield text_words(texts[i])
            i += 1
            continue
        starts, hashes = _block_hashes(b" ".join(texts[i:j]))
        ends = np.cumsum([len(t) + 1 for t in texts[i:j]])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
        i = j


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words form one shingle, none form none."""
    n = min(width, len(words))
    if not n:
        return words
    h = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        h = h * _BASE + words[k:len(words) - n + 1 + k]
    return np.unique(mixed(h))
