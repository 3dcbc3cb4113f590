"""Splitting and hashing the words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Words of letters, digits and non-ASCII bytes; and words as all that is not white space.
LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


class Words(NamedTuple):
    """Words of some consecutive texts: bytes, start and end of each word, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of runs of texts (a binary array) of about ``chunk_bytes``; null is empty.

    A longer text comes whole, in a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        yield data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Words (maximal runs of bytes of ``kind``) of texts that lie one after another in ``data``."""
    data = LOWER[data]
    inside = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    start = np.flatnonzero(inside & ~before)
    return Words(data, start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets))


_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < count:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(count, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def hash_spans(data: np.ndarray, spans: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """A 64-bit hash of ``data[start:end]`` for each pair of arrays in ``spans``; zero for empty ones.

    A polynomial of the bytes, read off running sums, so the cost doesn't depend on the
    spans' lengths; then mixed so that all bits are usable.
    """
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    found = []
    for start, end in spans:
        h = (sums[end] - sums[start]) * down[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        found.append(h ^ (h >> np.uint64(32)))
    return found
