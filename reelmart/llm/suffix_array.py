"""A word-level suffix array over one shard of texts, with vectorized phrase search."""

import numpy as np

from reelmart.llm import arrays
from reelmart.llm.words import TokenizedTexts

# Sentinel for the end of a query and for out-of-vocabulary words. Sorts first and never matches.
NO_WORD = -1
WORDS_PER_COMPARISON = 8


class SuffixArray:
    """Sorted suffixes of the concatenated texts, each text terminated by a unique separator."""

    def __init__(self, words: TokenizedTexts):
        separators = len(words.vocabulary) + np.arange(len(words.counts))
        self.symbols = np.insert(words.ids, words.bounds[1:], separators)
        self.suffixes = sort_suffixes(self.symbols)
        self._text_starts = words.bounds + np.arange(len(words.bounds))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to its text index and its word offset within that text."""
        text_ids = np.searchsorted(self._text_starts, positions, side="right") - 1
        return text_ids, positions - self._text_starts[text_ids]

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and shard position of the longest match from each start in `query`."""
        insertion_point = self._search(
            query, starts, np.full(len(starts), len(query)), past_equal=False
        )
        prev_suffix, next_suffix = (
            self.suffixes.take(insertion_point + offset, mode="clip")
            for offset in (-1, 0)
        )
        prev_lcp, next_lcp = (
            self.shared_length(query, starts, suffix)
            for suffix in (prev_suffix, next_suffix)
        )
        positions = np.where(prev_lcp > next_lcp, prev_suffix, next_suffix)
        return np.maximum(prev_lcp, next_lcp), positions

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query phrase's first matching index in `suffixes` and its match count."""
        lower_bound = self._search(query, starts, lengths, past_equal=False)
        return (
            lower_bound,
            self._search(query, starts, lengths, past_equal=True) - lower_bound,
        )

    def shared_length(
        self, query: np.ndarray, starts: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length per (query start, shard position) pair."""
        lcp = (query[starts] == self.symbols[positions]).astype(np.int64)
        active = np.flatnonzero(lcp)
        lookahead = np.arange(WORDS_PER_COMPARISON)
        while len(active):
            offsets = lcp[active, None] + lookahead
            query_words = query.take(starts[active, None] + offsets, mode="clip")
            equal = query_words == self.symbols.take(
                positions[active, None] + offsets, mode="clip"
            )
            all_equal = equal.all(axis=1)
            lcp[active] += np.where(
                all_equal, WORDS_PER_COMPARISON, equal.argmin(axis=1)
            )
            active = active[all_equal]
        return lcp

    def _search(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            query_pos = starts[active]
            suffix_pos = self.suffixes[mid]
            lcp = self.shared_length(query, query_pos, suffix_pos)
            suffix_is_smaller = self.symbols[suffix_pos + lcp] < query[query_pos + lcp]
            go_right = np.where(lcp >= lengths[active], past_equal, suffix_is_smaller)
            low[active[go_right]] = mid[go_right] + 1
            high[active[~go_right]] = mid[~go_right]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]

    suffixes = np.arange(size)
    active = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(active):
        order = np.argsort(keys)
        suffixes[active] = sorted_suffixes = suffixes[active][order]
        is_group_start = arrays.is_run_start(keys[order])
        rank[sorted_suffixes] = np.maximum.accumulate(active * is_group_start)
        active = active[arrays.has_adjacent_duplicate(is_group_start)]
        tied_suffixes = suffixes[active]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes
