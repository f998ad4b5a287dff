"""Hashes of word shingles for batches of texts, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WORDS = 5
# Bytes of text hashed at a time.
CHUNK_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_PLACES = np.random.default_rng(11).integers(1 << 62, size=WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.random.default_rng(12).integers(1 << 63, size=256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)


def text_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in groups of about ``CHUNK_BYTES``, each with the index of its first text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        encoded = (text or "").encode("utf-8", "replace")
        if held and size + len(encoded) > CHUNK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(encoded)
        size += len(encoded) + 1
    if held:
        yield first, held


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a byte array starts, and its hash.  Bytes up to 32 part words."""
    size = 1 << (len(data) - 1).bit_length() if len(data) > CHUNK_BYTES else CHUNK_BYTES * 2
    edges = np.diff(np.concatenate(([False], data > 32, [False])).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # A word's hash is its slice of a running sum, divided by the power it starts at.
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[data] * _powers(_ODD, size)[: len(data)], dtype=np.uint64)))
    return starts, mix((sums[ends] - sums[starts]) * _powers(pow(_ODD, -1, 1 << 64), size)[starts])


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of five words and the index of its text, in order.

    Words are what stands between blanks and control characters.  A text of fewer
    words is one shingle of all of them, and a text without words has none.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, words = word_hashes(data)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(text_starts, starts, side="right") - 1
    count = np.bincount(owner, minlength=len(texts))
    last = np.cumsum(count)[owner]  # one past the last word of the same text
    at = np.arange(len(words))
    first = at == last - count[owner]
    kept = at[(at + WORDS <= last) | (first & (count[owner] < WORDS))]
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    total = np.zeros(len(kept), np.uint64)
    for place in range(WORDS):
        total += np.where(kept + place < last[kept], padded[kept + place], np.uint64(place)) * _PLACES[place]
    return mix(total), owner[kept]
