"""An FM-index over a sequence of word numbers, in numpy arrays.

The sequence holds runs of positive numbers, each run ended by a 0.  Suffixes
end at their run's 0, and these order by position, so no match spans two runs.
"""

from __future__ import annotations

import numpy as np


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Start positions of the sequence's suffixes in order, by doubling the compared length."""
    ends = sequence == 0
    rank = np.where(ends, np.cumsum(ends) - 1, sequence.astype(np.int64) + ends.sum())
    length = 1
    while True:
        following = np.zeros_like(rank)
        following[:-length] = rank[length:] + 1
        # What follows a run's end must not count: ends are already told apart.
        key = rank * (len(rank) + int(sequence.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = steps
        if steps[-1] == len(rank) - 1:
            return order
        length *= 2


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit row for each bit of the symbols, highest first."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones = []
        for shift in reversed(range(self.bits)):
            bit = (symbols >> shift) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        self.size = len(symbols)

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ones in zip(reversed(range(self.bits)), self.ones):
            up = ones[at]
            at = np.where((symbol >> shift) & 1, self.size - ones[-1] + up, at - up)
        return at

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``."""
        return self._down(symbol, end) - self._down(symbol, np.zeros_like(end))


class FMIndex:
    """Counts and locates patterns by backward search; every ``sample``-th suffix position is kept."""

    def __init__(self, sequence: np.ndarray, sample: int = 8):
        sequence = sequence.astype(np.int64)
        order = suffix_array(sequence)
        before = sequence[order - 1]
        self.last = before
        self.ranks = WaveletMatrix(before)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        run_start = np.concatenate([[True], sequence[:-1] == 0])
        kept = (order % sample == 0) | run_start[order]
        self.sampled = np.where(kept, order, -1)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns``, the range of suffixes that begin with it."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        alive = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, column].astype(np.int64)
            known = symbol < len(self.smaller) - 1
            high[alive[~known]] = low[alive[~known]]
            alive, symbol = alive[known], symbol[known]
            low[alive] = self.smaller[symbol] + self.ranks.rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self.ranks.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in the given ranges: which range each is from, and its position."""
        count = high - low
        which = np.repeat(np.arange(len(low)), count)
        row = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        position = np.zeros(len(row), np.int64)
        steps, left = 0, np.arange(len(row))
        while len(left):
            found = self.sampled[row[left]] >= 0
            done = left[found]
            position[done] = self.sampled[row[done]] + steps
            left = left[~found]
            symbol = self.last[row[left]]
            row[left] = self.smaller[symbol] + self.ranks.rank(symbol, row[left])
            steps += 1
        return which, position
