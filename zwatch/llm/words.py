"""Hashes of words and shingles for whole batches of texts, without a loop per word.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as
a-z. Texts are joined into one byte array, and a polynomial hash of every word
comes from one running sum, so the cost is a few array passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed in chunks of about this many bytes, which keeps the arrays small.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    joined = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = ~_WHITE[joined]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_table(len(joined))
    sums = np.cumsum(joined * up)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts] + (ends - starts).astype(np.uint64))
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, begins)


def chunks(texts: Sequence[bytes]) -> Iterator[tuple[int, Sequence[bytes]]]:
    """Consecutive slices of about CHUNK_BYTES, each with its first index; a longer text makes its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def shingle_sets(texts: Sequence[bytes], k: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its k-word shingles.

    A text of fewer than k words has its whole word sequence as one shingle;
    a text without words has none.
    """
    for _, part in chunks(texts):
        hashes, begins = word_hashes(part)
        n = max(0, len(hashes) - k + 1)
        rolled = np.zeros(n, np.uint64)
        for i in range(k):
            rolled = mix(rolled + hashes[i:i + n] * np.uint64(2 * i + 1))
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= k:
                yield np.unique(rolled[a:b - k + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for h in hashes[a:b]:
                    short = mix(short + h)
                yield short
            else:
                yield np.zeros(0, np.uint64)
