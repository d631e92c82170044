"""A compressed full-text index over sequences of integers, searched in numpy for many patterns at once.

The index holds the Burrows-Wheeler transform of all sequences in a wavelet matrix. Suffixes are
sorted by as many of their first symbols as the longest pattern has.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Symbols by bits, from the highest: ``rank`` counts a symbol's occurrences in a prefix."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels, n = levels, len(symbols)
        self.words, self.before, self.zeros = [], [], []
        for level in reversed(range(levels)):
            bit = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(-n % 64 + 64, bool)), bitorder="little").view("<u8")
            self.words.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(n - int(bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """How often each symbol occurs before each of the ends."""
        positions = [np.zeros(len(symbol), np.int64), *ends]
        for i, (words, before, zeros) in enumerate(zip(self.words, self.before, self.zeros)):
            one = (symbol >> self.levels - 1 - i & 1).astype(bool)
            for k, at in enumerate(positions):
                word = at >> 6
                ones = before[word] + np.bitwise_count(words[word] & (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                positions[k] = np.where(one, zeros + ones, at - ones)
        return [at - positions[0] for at in positions[1:]]


class FMIndex:
    """``text``: symbols from 1 on, with a 0 after each sequence. ``owners``: a number for each position,
    of which ``least_owners`` finds the smallest among the occurrences of a pattern of up to ``longest`` symbols."""

    def __init__(self, text: np.ndarray, owners: np.ndarray, longest: int = 16):
        self.text = text
        rank, width = text.astype(np.int64), 1
        while width < longest or width == 1:
            # Ranks by 2 * width symbols, from those by width; past the end comes 0.
            pair = rank * (int(rank.max()) + 1) + np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))[: len(rank)]
            order = np.argsort(pair, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[0], np.diff(pair[order]) != 0]))
            width *= 2
        self.owners = owners[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.transform = WaveletMatrix(text[order - 1], max(1, int(text.max()).bit_length()))

    def least_owners(self, at: np.ndarray, length: int) -> np.ndarray:
        """For the pattern of ``length`` symbols at each position of the text, its smallest owner.

        Patterns are extended to the left a symbol at a time; one that only occurs at its own
        position is settled, so most leave after a few steps.
        """
        symbol = self.text[at + length - 1]
        low, high, left = self.starts[symbol], self.starts[symbol + 1], np.arange(len(at))
        out = np.full(len(at), -1, np.int64)
        for step in range(length - 2, -1, -1):
            symbol = self.text[at[left] + step]
            low, high = (self.starts[symbol] + x for x in self.transform.rank(symbol, low, high))
            alone = high - low == 1
            out[left[alone]] = self.owners[low[alone]]
            left, low, high = left[~alone], low[~alone], high[~alone]
        # Equal patterns have equal intervals and others are disjoint, so one pass finds all minima.
        low, first, which = np.unique(low, return_index=True, return_inverse=True)
        if len(low):
            bounds = np.column_stack([low, high[first]]).ravel()
            out[left] = np.minimum.reduceat(np.append(self.owners, self.owners[-1]), bounds)[::2][which]
        return out
