"""A suffix array over the words of one shard, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from poolsight.llm.arrays import lengths_to_offsets

# The token that terminates a suffix. It sorts first and never matches any token, including itself.
SENTINEL = 0


class SuffixArray:
    """The sorted suffixes of a token sequence. The sequence must end with SENTINEL."""

    def __init__(self, tokens: np.ndarray) -> None:
        self._tokens = tokens
        self._order = _sort_suffixes(tokens)

    def matches(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for every suffix of `patterns`, one token at a time.

        `patterns` must end with SENTINEL. For each match length, starting at 1, yields the length,
        the start positions in `patterns` that have a match of that length, and the suffix array
        rank range `[low, high)` of each match.
        """
        starts = np.arange(len(patterns))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self._order))
        length = 0
        while len(starts):
            targets = patterns[starts + length]
            low = self._first_at_least(targets, low, high, length)
            high = self._first_at_least(targets + 1, low, high, length)
            found = (targets != SENTINEL) & (low < high)
            starts = starts[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield length, starts, low, high

    def locations(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the start positions of the suffixes in each rank range, concatenated in order."""
        offsets = lengths_to_offsets(high - low)
        return self._order[
            np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
        ]

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find the lower bound in each range: the first rank whose token at `depth` is >= target.

        The suffixes in each range must share their first `depth` tokens.
        """
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_less = self._tokens[self._order[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only remaining ties."""
    order = np.argsort(tokens)
    keys = tokens[order]
    is_group_start = np.r_[True, (keys[1:] != keys[:-1]) | (keys[1:] == SENTINEL)]
    active = np.arange(len(tokens))
    rank = np.empty_like(active)
    prefix_length = 1
    while True:
        rank[order[active]] = np.maximum.accumulate(active * is_group_start)
        active = active[~(is_group_start & np.r_[is_group_start[1:], True])]
        if not len(active):
            return order
        tied = order[active]
        keys = rank[tied] * len(tokens) + rank[tied + prefix_length]
        key_order = np.argsort(keys)
        order[active], keys = tied[key_order], keys[key_order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        prefix_length *= 2
