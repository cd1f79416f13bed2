"""A suffix array over one shard of word ids, with vectorized search for many query suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wiresift.llm import arrays

# Word ids are positive. These sentinels terminate a shard text and a query item, and never match.
BREAK, ITEM_END = 0, -1


class SuffixArray:
    """The suffixes of `BREAK`-terminated ``words``, sorted by their first ``depth`` ids."""

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self.words = words
        self.order = np.flatnonzero(words != BREAK)
        # Prefix doubling. Each BREAK has a unique rank, so ties never cross a text boundary.
        rank = np.arange(len(words))
        tied_idx = np.arange(len(self.order))
        keys = words[self.order]
        prefix_length = 1
        while len(tied_idx):
            key_order = np.argsort(keys)
            self.order[tied_idx] = suffixes = self.order[tied_idx][key_order]
            if prefix_length >= depth:
                break
            is_run_start = arrays.run_starts(keys[key_order])
            rank[suffixes] = len(words) + np.maximum.accumulate(tied_idx * is_run_start)
            is_tied = arrays.has_adjacent_duplicate(is_run_start)
            tied_idx = tied_idx[is_tied]
            suffixes = suffixes[is_tied]
            keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
            prefix_length *= 2

    def maximal_matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield maximal exact matches in groups of ``(query starts, shard starts, length)``.

        A match starting at ``query[i]`` must span at least ``min_lengths[i]`` words. Each query
        suffix tracks the suffix array range matching its current prefix, and narrows it by binary
        search on the next word. Entries that leave the range match to exactly the current depth.
        """
        suffixes = np.flatnonzero(query != ITEM_END)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            targets = query[suffixes + depth]
            next_low = self._first_at_least(targets, depth, low, high)
            next_high = self._first_at_least(targets + 1, depth, next_low, high)
            meets_min_length = depth >= min_lengths[suffixes]
            for start, stop in ((low, next_low), (next_high, high)):
                counts = (stop - start) * meets_min_length
                query_starts = np.repeat(suffixes, counts)
                shard_starts = self.order[arrays.concat_ranges(start, counts)]
                is_left_maximal = (
                    self.words[shard_starts - 1] != query[query_starts - 1]
                )
                if is_left_maximal.any():
                    yield query_starts[is_left_maximal], shard_starts[
                        is_left_maximal
                    ], depth
            has_matches = next_low < next_high
            suffixes = suffixes[has_matches]
            low = next_low[has_matches]
            high = next_high[has_matches]
            depth += 1

    def _first_at_least(
        self, targets, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active_idx = np.flatnonzero(low < high)
        while len(active_idx):
            middle = (low[active_idx] + high[active_idx]) // 2
            below_target = self.words[self.order[middle] + depth] < targets[active_idx]
            low[active_idx[below_target]] = middle[below_target] + 1
            high[active_idx[~below_target]] = middle[~below_target]
            active_idx = active_idx[low[active_idx] < high[active_idx]]
        return low
