"""A suffix array over one shard of word ids, with vectorized multi-pattern search."""

import numpy as np

from stridelake.llm.arrays import run_bounds

# Sentinel id that terminates every text. It matches nothing, including itself.
BARRIER = -1

# Maximum number of words compared per iteration, subject to a minimum of one per pattern.
_WORDS_PER_ROUND = 1 << 20


class SuffixArray:
    """Lexicographically sorted suffixes of ``ids``, excluding those that start at ``BARRIER``.

    ``ids`` must end with ``BARRIER``. The array is built by prefix doubling, sorting only the groups that are still
    tied (Larsson and Sadakane, 2007).
    """

    def __init__(self, ids: np.ndarray):
        size = len(ids)
        self.ids = ids
        self.suffixes = np.flatnonzero(ids != BARRIER)
        ranks = np.arange(size)
        tied = np.arange(len(self.suffixes))
        keys = ids[self.suffixes]
        depth = 1
        while len(tied):
            order = np.argsort(keys)
            self.suffixes[tied] = tied_suffixes = self.suffixes[tied][order]
            bounds = run_bounds(keys[order])
            group_sizes = np.diff(bounds)
            # A sentinel keeps its position as its rank, which is unique and lower than any word's rank.
            ranks[tied_suffixes] = size + np.repeat(tied[bounds[:-1]], group_sizes)
            still_tied = np.repeat(group_sizes > 1, group_sizes)
            tied = tied[still_tied]
            tied_suffixes = tied_suffixes[still_tied]
            keys = ranks[tied_suffixes] * 2 * size + ranks[tied_suffixes + depth]
            depth = 2 * depth

    def _extend(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        suffixes: np.ndarray,
        known_lcp: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pattern and its suffix, resuming from ``known_lcp``."""
        lcp = known_lcp.copy()
        active = np.flatnonzero(known_lcp < lengths)
        width = 2
        while len(active):
            width = max(min(2 * width, _WORDS_PER_ROUND // len(active)), 1)
            offsets = lcp[active, None] + np.arange(width)
            suffix_words = self.ids.take(suffixes[active, None] + offsets, mode="clip")
            pattern_words = patterns.take(starts[active, None] + offsets, mode="clip")
            equal = (suffix_words == pattern_words) & (offsets < lengths[active, None])
            all_equal = equal.all(axis=1)
            lcp[active] += np.where(all_equal, width, equal.argmin(axis=1))
            active = active[all_equal]
        return lcp

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_matches: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion point and its LCP lengths with the suffixes before and at that index."""
        low, left_lcp, right_lcp = np.zeros((3, len(starts)), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            start = starts[active]
            length = lengths[active]
            suffix = self.suffixes[middle]
            lcp = self._extend(
                patterns,
                start,
                length,
                suffix,
                np.minimum(left_lcp[active], right_lcp[active]),
            )
            suffix_is_less = self.ids[suffix + lcp] < patterns.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, past_matches, suffix_is_less)
            low[active[go_right]], left_lcp[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], right_lcp[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, left_lcp, right_lcp

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of the longest matching prefix of each ``patterns[start:start + length]``."""
        insertion_idx, left_lcp, right_lcp = self._bisect(
            patterns, starts, lengths, past_matches=False
        )
        return (
            np.maximum(left_lcp, right_lcp),
            np.append(self.suffixes, 0)[insertion_idx - (left_lcp > right_lcp)],
        )

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open index range of the ``suffixes`` that start with each pattern."""
        return (
            self._bisect(patterns, starts, lengths, False)[0],
            self._bisect(patterns, starts, lengths, True)[0],
        )
