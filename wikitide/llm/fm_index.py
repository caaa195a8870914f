"""A compressed full-text index over words, searched for many texts at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Numbers below ``2 ** levels`` as one string of bits a level, which counts occurrences before a place."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels = []
        for level in range(levels - 1, -1, -1):
            ones = (values >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, "u1")]).view("u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype="i8")[:-1]]).astype("i4")
            self.levels.append((level, len(values) - int(ones.sum()), words, before))
            values = np.concatenate([values[~ones], values[ones]])
        self.starts = self._follow(np.arange(1 << levels), np.zeros(1 << levels, "i8"))

    def _follow(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, zeros, words, before in self.levels:
            word, bit = places >> 6, (places & 63).astype("u8")
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            places = np.where(values >> level & 1, zeros + ones, places - ones)
        return places

    def rank(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each value occurs before its place."""
        return self._follow(values, places) - self.starts[values]


class WordIndex:
    """An FM-index over texts of words, for runs of up to ``length`` words.

    ``words`` holds hashes, the texts one after another, ``sizes`` the words of each.
    Suffixes are sorted by ``length`` words, which is all that searches for such runs need.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, length: int):
        self.length, self.sizes = length, sizes
        names, coded = np.unique(words, return_inverse=True)
        self.ends = np.cumsum(sizes + 1) - 1
        self.text = np.zeros(len(words) + len(sizes), "i8")  # 0 ends a text
        self.text[np.delete(np.arange(len(self.text)), self.ends)] = coded + 1
        shorter = self._ranks(length - 1)
        full = self._joined(shorter, self.text, length - 1)
        self.order = np.argsort(full, kind="stable")
        last = self.text[self.order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=len(names) + 1))])
        self.matrix = WaveletMatrix(last, len(names).bit_length())
        # The rows that agree in all but the last word of a run lie together.
        edges = np.flatnonzero(np.diff(shorter[self.order], prepend=-1, append=-1))
        group = np.searchsorted(edges, np.arange(len(self.text)), "right")
        self.low, self.high = edges[group - 1], edges[group]

    def _joined(self, a: np.ndarray, b: np.ndarray, offset: int) -> np.ndarray:
        """Ranks by ``a``, then by ``b`` from ``offset`` on."""
        later = np.concatenate([b[offset:], np.zeros(min(offset, len(b)), "i8")])
        return np.unique(a * (int(b.max(initial=0)) + 1) + later, return_inverse=True)[1]

    def _ranks(self, length: int) -> np.ndarray:
        """Ranks of all suffixes by their first ``length`` words."""
        step, size, done, ranks = self.text, 1, 0, np.zeros(len(self.text), "i8")
        while True:
            if length & size:
                ranks, done = self._joined(ranks, step, done) if done else step, done + size
            if done == length:
                return ranks
            step, size = self._joined(step, step, size), 2 * size

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Searches all texts backwards for their runs of ``length`` words.

        Returned are each run's place in the text and the rows ``low`` to ``high``
        of ``order`` that begin with it.  Where a run has been found, the search
        forgets its last word and goes on to the run before.
        """
        found = []
        active = np.flatnonzero(self.sizes >= self.length)
        low, high = np.zeros(len(active), "i8"), np.full(len(active), len(self.text))
        for back in range(1, int(self.sizes.max(initial=0)) + 1):
            longer = self.sizes[active] >= back
            active, low, high = active[longer], low[longer], high[longer]
            if back > self.length:
                low, high = self.low[low], self.high[low]
            place = self.ends[active] - back
            word = self.text[place]
            both = self.matrix.rank(np.concatenate([word, word]), np.concatenate([low, high]))
            low, high = self.first[word] + both[: len(word)], self.first[word] + both[len(word) :]
            if back >= self.length:
                found.append((place, low, high))
        return tuple(np.concatenate([np.zeros(0, "i8"), *(f[i] for f in found)]) for i in range(3))
