"""An FM-index over a sequence of symbols, searched and located for many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text, and at the start of every run, a suffix position is kept.
SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; each 0 counts as a symbol of its own, so runs end comparisons."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
    reach = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-reach] = rank[reach:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        step = np.empty(len(text), np.int64)
        step[0] = 0
        np.not_equal(key[order[1:]], key[order[:-1]], out=step[1:], casting="unsafe")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(step)
        if int(rank[order[-1]]) == len(text) - 1:
            return order
        reach *= 2


class FmIndex:
    """Index of ``text``, runs of symbols above 0 that each end with a 0.

    The Burrows-Wheeler transform is held as a wavelet matrix: one level of prefix counts
    per bit of a symbol.
    """

    def __init__(self, text: np.ndarray) -> None:
        order = suffix_order(text)
        column = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        self.shifts = range(max(int(text.max()).bit_length(), 1) - 1, -1, -1)
        for shift in self.shifts:
            bit = (column >> shift) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        run_start = np.concatenate([[True], text[:-1] == 0])
        kept = (run_start | (np.arange(len(text)) % SAMPLE_EVERY == 0))[order]
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs in the transform before ``row``."""
        first = np.zeros(len(row), np.int64)
        for ones, zeros, shift in zip(self.ones, self.zeros, self.shifts):
            high = ((symbol >> shift) & 1).astype(bool)
            row = np.where(high, zeros + ones[row], row - ones[row])
            first = np.where(high, zeros + ones[first], first - ones[first])
        return row - first

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one symbol earlier."""
        symbol, at = np.zeros(len(row), np.int64), row
        for ones, zeros in zip(self.ones, self.zeros):
            high = ones[at + 1] > ones[at]
            symbol = symbol * 2 + high
            at = np.where(high, zeros + ones[at], at - ones[at])
        return self.before[symbol] + self._rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find all occurrences of equally long phrases: (phrase number, position in the text)."""
        number = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        low = np.zeros(len(number), np.int64)
        high = np.full(len(number), self.before[-1])
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[number, k]
            low = self.before[symbol] + self._rank(symbol, low)
            high = self.before[symbol] + self._rank(symbol, high)
            found = high > low
            number, low, high = number[found], low[found], high[found]
        count = high - low
        row = np.repeat(low - np.concatenate([[0], np.cumsum(count)])[:-1], count) + np.arange(count.sum())
        return np.repeat(number, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Walk back from each row to a kept suffix position."""
        position = np.zeros(len(row), np.int64)
        open_ = np.arange(len(row))
        steps = 0
        while len(open_):
            kept = self.kept[row + 1] > self.kept[row]
            position[open_[kept]] = self.positions[self.kept[row[kept]]] + steps
            open_, row = open_[~kept], self._previous(row[~kept])
            steps += 1
        return position
