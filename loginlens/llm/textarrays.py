"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Words are maximal runs of bytes other than space and the ASCII controls tab to
carriage return. Those bytes never occur inside a longer UTF-8 sequence, so
bytes give the same words as characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: An odd multiplier, its inverse modulo 2**64 and a seed for the byte codes.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every i below ``size``."""
    return _powers(base, 1 << max(20, (size - 1).bit_length()))[:size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Texts:
    """``data[bounds[i]:bounds[i + 1]]`` are the bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def prefix_hash(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        """Running polynomial hash; see ``span_hash``."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * powers(BASE, len(self.data)), out=out[1:])
        return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans have equal hashes."""
    inverse = powers(BASE_INVERSE, len(running))
    return mixed((running[end] - running[start]) * inverse[start] + (end - start).astype(np.uint64))


def release_unused() -> None:
    """Give memory of earlier batches back to the system. Python workers live on from
    task to task beside the JVM, and Arrow would keep it for them."""
    pa.default_memory_pool().release_unused()


def text_slices(column: pa.Array, most: int = 1 << 20) -> Iterator[Texts]:
    """The texts of a column in slices of about ``most`` bytes; a longer text
    makes a slice of its own. A null counts as an empty text."""
    release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        own = bounds[at : to + 1]
        yield Texts(at, data[own[0] : own[-1]], own - own[0])
        at = to


@dataclass
class Words:
    """Byte spans of words in text order, and the row of the slice each is in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    counts: np.ndarray


def find_words(texts: Texts) -> Words:
    inside = ~SPACE[texts.data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    full = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    before[full] = False  # words end where their text ends
    after[full - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    counts = np.diff(np.searchsorted(start, texts.bounds))
    return Words(start, end, np.repeat(np.arange(texts.rows), counts), counts)


def window_hashes(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of one text, and their first words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(rows[:n] == rows[width - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[first + k]
    return mixed(total), first
