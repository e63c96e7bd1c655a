"""A compressed full-text index over sequences of word numbers.

The index holds the Burrows-Wheeler transform of the texts in a wavelet matrix:
one bit per word and level, with a running count for every 64 bits.  A pattern
is searched from its last word to its first; each step narrows the range of
suffixes that start with what has been read.  Many patterns are searched side
by side, one step at a time.

Suffixes are sorted by their first words only, as many as a search will ever
compare, which needs a fixed number of sorting rounds.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a number among the first entries of a sequence."""

    def __init__(self, values: np.ndarray, most: int):
        self.levels = []
        for bit in range(max(int(most).bit_length(), 1) - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            padded = np.zeros((len(values) // 64 + 1) * 64, bool)
            padded[:len(values)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed)[:-1], out=before[1:])
            self.levels.append((bit, packed, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value stands before the position beside it, counted from the start of the value's own range."""
        for bit, packed, before, zeros in self.levels:
            block, rest = end >> 6, (end & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            end = np.where((value >> bit) & 1 == 1, zeros + ones, end - ones)
        return end


class FMIndex:
    """Index of texts in one array, word numbers from 1 up and a zero after each text, for matches of ``size`` words."""

    def __init__(self, texts: np.ndarray, size: int):
        self.size = size
        n = len(texts)
        half = 1
        rank, ranks = texts.astype(np.int32), {}
        while half < size:
            ranks[half] = rank
            key = rank * np.int64(n + 1) + _ahead(rank, half)
            self.order = np.argsort(key).astype(np.int32)
            key = key[self.order]
            rank = np.empty(n, np.int32)
            rank[self.order] = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]]), dtype=np.int32)[:n]
            half *= 2
        base = max((h for h in ranks if h <= size - 1), default=1)
        self.starts = {}  # for matches of full length and of one word less: first suffix of each suffix's group
        for length in (size - 1, size):
            key = rank[self.order] if length == half else np.stack(
                [ranks[base][self.order], _ahead(ranks[base], length - base)[self.order]])
            changed = np.atleast_2d(key)[:, 1:] != np.atleast_2d(key)[:, :-1]
            self.starts[length] = np.concatenate([[0], np.flatnonzero(changed.any(0)) + 1])
        most = int(texts.max(initial=0))
        # In a wavelet matrix, equal numbers end up side by side; this is where each one's range starts there.
        self._transform = WaveletMatrix(texts[self.order - 1].astype(np.int32), most)
        numbers = np.arange(most + 1)
        self._offset = np.cumsum(np.bincount(texts, minlength=most + 1)) - np.bincount(texts, minlength=most + 1)
        self._offset = self._offset - self._transform.rank(numbers, np.zeros(most + 1, np.int64))

    def step(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes after putting a word before each pattern."""
        both = self._transform.rank(np.concatenate([word, word]), np.concatenate([low, high]))
        both += np.concatenate([self._offset[word]] * 2)
        return both[:len(word)], both[len(word):]

    def group(self, suffix: np.ndarray, length: int) -> np.ndarray:
        """Number of the group of suffixes that share their first ``length`` words (the size, or one less)."""
        return np.searchsorted(self.starts[length], suffix, side="right") - 1

    def matches(self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each position of ``texts``, the group of the match of full length that starts there, or -1.

        Each text [start, end) is read backwards.  While the last ``size`` words
        match, the match moves on: its last word is let go, which widens the
        range to the group of shorter matches, and the word before it is added.
        After a mismatch the search starts anew one word further left.
        """
        found = np.full(len(texts), -1)
        text = np.flatnonzero(ends - starts >= self.size)
        at, last = ends[text] - 1, ends[text] - 1
        low, high = np.zeros(len(text), np.int64), np.full(len(text), len(self.order))
        bounds = np.append(self.starts[self.size - 1], len(self.order))
        while len(text):
            low, high = self.step(texts[at], low, high)
            lost = low >= high
            full = ~lost & (last - at + 1 == self.size)
            found[at[full]] = self.group(low[full], self.size)
            shorter = self.group(low[full], self.size - 1)
            low[full], high[full] = bounds[shorter], bounds[shorter + 1]
            last[full] -= 1
            at = at - 1
            last[lost] -= 1
            at[lost], low[lost], high[lost] = last[lost], 0, len(self.order)
            more = (at >= starts[text]) & (last - starts[text] + 1 >= self.size)
            text, at, last, low, high = text[more], at[more], last[more], low[more], high[more]
        return found


def _ahead(values: np.ndarray, steps: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[:len(values) - steps or None] = values[steps:] if steps else values
    return out
