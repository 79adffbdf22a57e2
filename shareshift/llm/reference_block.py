"""Relative Lempel-Ziv parsing of passages against a reference block formed by concatenating them."""

from __future__ import annotations

import numpy as np

from shareshift.llm.spans import sizes_to_offsets


class ReferenceBlock:
    """Passages of word IDs, indexed by a suffix array.

    Passage ``i`` is ``words[offsets[i]:offsets[i + 1]]`` and represents ``copy_counts[i]`` identical passages.
    Each passage is followed by a unique separator, so matches never cross passage boundaries.
    """

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray
    ) -> None:
        passage_ids = np.arange(len(copy_counts))
        sizes = np.diff(offsets)
        self._starts = offsets[:-1] + passage_ids
        self._ends = offsets[1:] + passage_ids
        self._passage_at = np.repeat(passage_ids, sizes + 1)
        self._copies = copy_counts

        # Prefix doubling: _ranks[k] ranks the sequences of 2^k words, and equal sequences share a rank.
        self._ranks = [np.insert(words, offsets[1:], words.max() + 1 + passage_ids)]
        for level in range(int(sizes.max()).bit_length()):
            rank_pairs = self._ranks[-1].astype(np.int64) << 32 | np.roll(
                self._ranks[-1], -(2**level)
            )
            self._suffixes = np.argsort(rank_pairs)
            self._ranks.append(np.empty(len(rank_pairs), np.int32))
            self._ranks[-1][self._suffixes] = sizes_to_offsets(
                np.diff(rank_pairs[self._suffixes]) != 0
            )

    def repeats(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage ID, start and end of each range covered by matches of at least ``min_words`` words."""
        starts, lengths = self._factors(min_words)
        crossing_starts = self._across_boundaries(starts, lengths, min_words)
        starts = np.concatenate([starts, crossing_starts])
        lengths = np.concatenate([lengths, self._longest_match(crossing_starts)])
        is_long_enough = lengths >= min_words
        starts, ends = merge_ranges(
            starts[is_long_enough], (starts + lengths)[is_long_enough]
        )
        passage_ids = self._passage_at[starts]
        return (
            passage_ids,
            starts - self._starts[passage_ids],
            ends - self._starts[passage_ids],
        )

    def _factors(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Greedily factorize each passage from left to right until fewer than ``min_words`` words remain.

        A word that occurs nowhere else is a literal, represented as a factor of length 0.
        """
        positions = self._starts
        ends = self._ends
        starts = []
        lengths = []
        while len(positions):
            starts.append(positions)
            lengths.append(self._longest_match(positions))
            positions = positions + np.maximum(lengths[-1], 1)
            positions, ends = (
                positions[is_active := positions + min_words <= ends],
                ends[is_active],
            )
        return np.concatenate(starts), np.concatenate(lengths)

    def _across_boundaries(
        self, starts: np.ndarray, lengths: np.ndarray, min_words: int
    ) -> np.ndarray:
        """Return candidate starts for long matches that cross a factor boundary, which the greedy parse misses."""
        range_starts = starts + np.maximum(lengths - min_words + 1, 1)
        range_ends = np.minimum(
            starts + lengths, self._ends[self._passage_at[starts]] - min_words + 1
        )
        counts = np.maximum(range_ends - range_starts, 0)
        return np.repeat(
            range_starts - sizes_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())

    def _longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeat at each position; only adjacent suffixes need to be compared."""
        passage_ids = self._passage_at[positions]
        max_lengths = np.where(
            self._copies[passage_ids] > 1, self._ends[passage_ids] - positions, 0
        )
        for direction in (-1, 1):
            neighbors = self._suffixes.take(
                self._ranks[-1][positions] + direction, mode="wrap"
            )
            lcp_lengths = np.zeros(len(positions), np.int64)
            for level, ranks in reversed(list(enumerate(self._ranks[:-1]))):
                lcp_lengths += (
                    ranks[positions + lcp_lengths] == ranks[neighbors + lcp_lengths]
                ) * 2**level
            max_lengths = np.maximum(max_lengths, lcp_lengths)
        return max_lengths


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
