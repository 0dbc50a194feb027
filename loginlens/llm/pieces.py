"""Token ids of many texts at once, through a table of the pieces seen so far.

A piece is a stretch of text that encodes alone as it does in its text. Texts
are cut into pieces as arrays; only pieces that the worker hasn't met before go
through the tokenizer itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from loginlens.llm.textarrays import SPACE, Texts, span_hash

#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def ragged(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start : start + size]``, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]


def cut_before_space(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that begin where ASCII white space follows other text.

    After the last byte of a longer white space character, or of one that looks
    like it, there is no cut.
    """
    data = texts.data
    space = SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut)
    wide = at[data[at - 1] >= 0x80]
    lead2, lead3 = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
    cut[wide[(lead2 == 0xC2) | (lead3 == 0xE1) | (lead3 == 0xE2) | (lead3 == 0xE3)]] = False
    cut[texts.bounds] = True
    start = np.flatnonzero(cut[:-1])
    return start, np.append(start[1:], len(data)) if len(start) else start


class PieceTable:
    """``learn`` gives the ids of pieces that are new to the table."""

    def __init__(self, learn: Callable[[list[str]], list[list[int]]]):
        self.learn = learn
        self.clear()

    def clear(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat, self.used = np.zeros(1 << 16, np.uint32), 0

    def _add(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids = self.learn(pieces)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.fromiter((x for piece in ids for x in piece), np.uint32, int(sizes.sum()))
        while self.used + len(new) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used : self.used + len(new)] = new
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(new)

    def encode(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces in order, and how many each row of ``texts`` has."""
        if len(self.hashes) > REMEMBERED:
            self.clear()
        hashes, first, piece = np.unique(span_hash(texts.prefix_hash(), start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            data = texts.data.tobytes()
            self._add(hashes[new], [data[s:e].decode() for s, e in zip(start[first[new]].tolist(), end[first[new]].tolist())])
            at = np.searchsorted(self.hashes, hashes)
        sizes = self.sizes[at][piece]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return ragged(self.flat, self.starts[at][piece], sizes), np.diff(before[np.searchsorted(start, texts.bounds)])
