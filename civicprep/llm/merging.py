"""Apply the merges of a BPE vocabulary to a batch of independent fragments."""

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

# Fragments up to this length are merged together in vectorized steps. Longer ones each use a heap.
MAX_SHORT_FRAGMENT_LENGTH = 24

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merges in rank order, each given as (left, right, merged) token ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._table = np.array(merges, np.int64).reshape(-1, 3)
        keys = self._table[:, 0] << 32 | self._table[:, 1]
        # A duplicate pair uses its last rank. The leading sentinel handles lookups below the smallest key.
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(-1, keys[order])
        self._key_ranks = np.append(_NO_MERGE_RANK, order)

    def apply(
        self, symbols: np.ndarray, is_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each fragment, lowest rank first, breaking ties from left to right.

        ``is_end`` marks each fragment's last symbol. Returns the ordered tokens and their start offsets in ``symbols``.
        """
        fragment_ids = np.cumsum(is_end) - is_end
        lengths = np.bincount(fragment_ids)
        short_idx = np.flatnonzero(lengths[fragment_ids] <= MAX_SHORT_FRAGMENT_LENGTH)
        tokens = np.full(len(symbols), -1)
        merged, offsets = self._merge_side_by_side(
            symbols[short_idx], is_end[short_idx], short_idx
        )
        tokens[offsets] = merged
        is_long = lengths > MAX_SHORT_FRAGMENT_LENGTH
        for end, length in zip(np.cumsum(lengths)[is_long], lengths[is_long]):
            tokens[end - length : end] = self._merge_by_heap(
                symbols[end - length : end].tolist()
            )
        offsets = np.flatnonzero(tokens >= 0)
        return tokens[offsets], offsets

    def _merge_side_by_side(
        self, symbols: np.ndarray, is_end: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ranks = np.full(len(symbols), _NO_MERGE_RANK)
        changed = np.flatnonzero(~is_end)
        while len(changed):
            keys = symbols[changed] << 32 | symbols[changed + 1]
            key_idx = np.searchsorted(self._keys, keys, "right") - 1
            ranks[changed] = np.where(
                self._keys[key_idx] == keys, self._key_ranks[key_idx], _NO_MERGE_RANK
            )

            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), np.flatnonzero(np.roll(is_end, 1))
            )
            left = best[best >> 32 != _NO_MERGE_RANK] & 0xFFFFFFFF
            symbols[left], is_end[left], ranks[left] = (
                self._table[ranks[left], 2],
                is_end[left + 1],
                _NO_MERGE_RANK,
            )
            keep_idx = np.delete(np.arange(len(symbols)), left + 1)
            symbols = symbols[keep_idx]
            is_end = is_end[keep_idx]
            ranks = ranks[keep_idx]
            offsets = offsets[keep_idx]
            merged_idx = left - np.arange(len(left))
            changed = np.concatenate([merged_idx - 1, merged_idx])
            changed = changed[~is_end[changed]]
        return symbols, offsets

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self._table.tolist())
        }

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one fragment, returning each token at the index of its first symbol and -1 elsewhere."""
        get_merge = self._by_pair.get
        n_symbols = len(symbols)
        heap = [
            (merge, i)
            for i, merge in enumerate(map(get_merge, pairwise(symbols)))
            if merge
        ]
        heapq.heapify(heap)
        # A single sentinel serves as the out-of-range neighbour at both ends.
        symbols = [*symbols, -1]
        next_idx = list(range(1, n_symbols + 2))
        prev_idx = list(range(-1, n_symbols))
        while heap:
            merge, i = heapq.heappop(heap)
            if get_merge((symbols[i], symbols[next_idx[i]])) != merge:
                continue
            symbols[i], symbols[next_idx[i]] = merge[1], -1
            next_idx[i] = next_idx[next_idx[i]]
            prev_idx[next_idx[i]] = i
            for left, right in ((prev_idx[i], i), (i, next_idx[i])):
                if merge := get_merge((symbols[left], symbols[right])):
                    heapq.heappush(heap, (merge, left))
        return symbols[:-1]
