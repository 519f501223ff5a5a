"""Compressed full-text index over word sequences, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Symbols as one bit vector for each binary digit; counts a symbol's occurrences before a position."""

    def __init__(self, symbols: np.ndarray, count: int):
        self.depth = max(1, int(count - 1).bit_length())
        self.levels = []
        order = symbols.astype(np.uint32)
        for level in range(self.depth - 1, -1, -1):
            bits = (order >> np.uint32(level) & np.uint32(1)).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((level, packed, before, len(bits) - int(before[-1])))
            order = np.concatenate((order[~bits], order[bits]))
        self.start = self._descend(np.arange(count), np.zeros(count, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        return self._descend(symbols, at) - self.start[symbols]


class PassageIndex:
    """Index of a shard's texts; every text is a sequence of word hashes."""

    def __init__(self, texts: list[np.ndarray], window: int):
        """Suffixes are sorted by their first words, at least ``window`` of them, so patterns may be that long."""
        self.window = window
        sizes = np.array([len(t) for t in texts])
        self.ends = np.cumsum(sizes + 1) - 1
        self.owner = np.repeat(np.arange(len(texts)), sizes + 1)
        joined = np.zeros(len(self.owner), np.uint64)
        inside = np.ones(len(joined), bool)
        inside[self.ends] = False
        joined[inside] = np.concatenate(texts)
        self.words, coded = np.unique(joined[inside], return_inverse=True)
        self.text = np.zeros(len(joined), np.int64)
        self.text[inside] = coded + 1  # 0 ends a text
        n, rank, depth, ranks = len(self.text), self.text, 1, {}
        while depth < window:
            ranks[depth] = rank
            key = rank * (n + 1) + np.append(rank[depth:], np.zeros(min(depth, n), np.int64))[:n]
            order = np.argsort(key)
            new = np.diff(key[order], prepend=-1) != 0
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new)
            depth *= 2
        self.suffixes = order
        self.half, self.half_rank = depth // 2, ranks[depth // 2]
        symbols = self.text[order - 1]
        self.before = WaveletMatrix(symbols, len(self.words) + 1)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(self.text, minlength=len(self.words) + 1))))

    def groups(self, length: int) -> np.ndarray:
        """Start positions, in suffix order, of the groups that agree in their first ``length`` words."""
        shifted = np.append(self.half_rank[length - self.half :], np.zeros(length - self.half, np.int64))
        a, b = self.half_rank[self.suffixes], shifted[self.suffixes]
        return np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))

    def find_windows(self, texts: list[np.ndarray]) -> np.ndarray:
        """For every window of the given texts, one after the other: where its interval of suffixes starts.

        The texts must be among the indexed ones. The search runs from each
        text's end to its start, for all texts at once. The interval of a full
        window is first widened to that of the window without its last word,
        then narrowed by the word in front.
        """
        sizes, joined = np.array([len(t) for t in texts]), np.concatenate(texts)
        coded, starts = np.searchsorted(self.words, joined) + 1, np.cumsum(sizes) - sizes
        shorter, found = np.append(self.groups(self.window - 1), len(self.text)), np.full(len(joined), -1)
        low, high = np.zeros(len(texts), np.int64), np.full(len(texts), len(self.text))
        for step in range(1, int(sizes.max()) + 1):
            own = np.flatnonzero(sizes >= step)
            at = starts[own] + sizes[own] - step
            if step > self.window:
                group = np.searchsorted(shorter, low[own], side="right")
                low[own], high[own] = shorter[group - 1], shorter[group]
            word = coded[at]
            edges = self.before.rank(np.tile(word, 2), np.concatenate((low[own], high[own])))
            low[own], high[own] = self.first[word] + edges[: len(own)], self.first[word] + edges[len(own) :]
            if step >= self.window:
                found[at] = low[own]
        return found[found >= 0]
