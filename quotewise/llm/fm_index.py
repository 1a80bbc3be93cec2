"""FM-index over a sequence of numbered words, for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in ascending order.

    ``text`` ends in 0. Each 0 ends a passage and counts as smaller than all words and than every later 0,
    so suffixes differ by the end of the first passage that ends in them. Suffixes are sorted by their
    first word, then by twice as many words in each turn; only those still tied are sorted again.
    """
    n = len(text)
    zeros = text == 0
    first = text.astype(np.int64)
    first[zeros] = np.arange(zeros.sum()) - zeros.sum()
    order = np.argsort(first, kind="stable")
    _, start, size = np.unique(first[order], return_index=True, return_counts=True)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(start, size)
    tied = order[np.repeat(size > 1, size)]
    step = 1
    while tied.size:
        key = rank[tied] * n + rank[np.minimum(tied + step, n - 1)]
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        place = np.arange(len(tied))
        new_key = np.concatenate(([True], key[1:] != key[:-1]))
        new_rank = np.concatenate(([True], np.diff(rank[tied]) != 0))
        key_start = np.maximum.accumulate(np.where(new_key, place, 0))
        rank_start = np.maximum.accumulate(np.where(new_rank, place, 0))
        rank[tied] += key_start - rank_start
        alone = new_key & np.concatenate((new_key[1:], [True]))
        tied = tied[~alone]
        step *= 2
    order[rank] = np.arange(n)
    return order


class FMIndex:
    """Finds where phrases occur in ``text``: an array of words 1, 2, ... in which 0 ends each passage."""

    def __init__(self, text: np.ndarray, sample: int = 16):
        order = suffix_order(text)
        before = text[order - 1]  # the word in front of each suffix
        self.size = len(text)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels = []
        row = before
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (row >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones, dtype=np.int32))), len(row) - int(ones.sum())))
            row = np.concatenate((row[ones == 0], row[ones == 1]))
        self.sampled = (order % sample == 0) | (before == 0)
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` suffixes follow ``word``."""
        low = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = (word >> bit) & 1 == 1
            at = np.where(up, zeros + ones[at], at - ones[at])
            low = np.where(up, zeros + ones[low], low - ones[low])
        return at - low

    def _step_back(self, at: np.ndarray) -> np.ndarray:
        """Places of the suffixes that are one word longer."""
        word, low = np.zeros_like(at), np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = ones[at + 1] > ones[at]
            word |= up.astype(word.dtype) << bit
            at = np.where(up, zeros + ones[at], at - ones[at])
            low = np.where(up, zeros + ones[low], low - ones[low])
        return self.smaller[word] + at - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``phrases``, start position) of all occurrences; each row is a phrase, all of one length."""
        start = np.zeros(len(phrases), dtype=np.int64)
        end = np.full(len(phrases), self.size, dtype=np.int64)
        for word in phrases.T[::-1]:
            known = word < len(self.smaller) - 1
            word = np.where(known, word, 0)
            start = np.where(known, self.smaller[word] + self._rank(word, start), 0)
            end = np.where(known, self.smaller[word] + self._rank(word, end), 0)
        count = np.maximum(end - start, 0)
        which = np.repeat(np.arange(len(phrases)), count)
        at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + start[which]
        steps = np.zeros_like(at)
        while (open_ := np.flatnonzero(~self.sampled[at])).size:
            at[open_] = self._step_back(at[open_])
            steps[open_] += 1
        return which, self.samples[self.sample_at[at]] + steps
