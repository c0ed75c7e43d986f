"""Texts as flat NumPy arrays: word positions, stable hashes and ragged gathers.

Workers handle whole texts in blocks of about half a megabyte. A block is one byte array; its
words are start positions and sizes in it, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sparkwrangle.llm.workers import release_memory

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte values for hashing: white space is zero, so that it adds nothing to the word before it.
_CODES = np.where(_SPACE, 0, np.arange(1, 257)).astype(np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def blocks(texts: list, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``limit`` characters; a text stays whole."""
    start = size = total = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > limit:
            yield start, i
            start, size, total = i, 0, total + size
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)
    if total + size > 8 * BLOCK_BYTES:
        release_memory()


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + (1 << 16)), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * BLOCK_BYTES:  # a table for one huge text isn't kept
            _POWERS[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit keys over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_keys(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash the values from each start up to the next one; zeros at a span's end don't count."""
    if not len(start):
        return np.zeros(0, np.uint64)
    total = np.add.reduceat(data * _powers(_BASE, len(data)), start)
    return mix(total * _powers(_INVERSE, len(data))[start])


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]`` one after another."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(start - ends + size, size)]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring bounds, zero where they are equal."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Words:
    """The words of some texts. Words ``first[i]`` to ``first[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    size: np.ndarray
    key: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and the bounds of each text's runs."""
        return key_windows(self.key, self.first, n)


def key_windows(keys: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    count = np.maximum(np.diff(first) - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = gather(np.arange(len(keys)), first[:-1], count)
    h = np.zeros(len(at), np.uint64)
    for i in range(n):
        h = h * np.uint64(_BASE) + keys[at + i]
    return mix(h), bounds


def split_words(texts: list, lower: bool = False, blank: bytes = b"") -> Words:
    """Words between the white-space characters of ASCII; a missing text has none.

    ``blank`` lists more bytes that separate words.
    """
    parts = [((t or "").lower() if lower else (t or "")).encode("utf-8", "replace") for t in texts]
    if blank:
        table = bytes.maketrans(blank, b" " * len(blank))
        parts = [p.translate(table) for p in parts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    offset = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
    space = _SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    start = np.flatnonzero(~space & before)
    size = np.flatnonzero(space & ~before) - start
    key = span_keys(_CODES[data], start)
    return Words(data, offset, start, size, key, np.searchsorted(start, offset))
