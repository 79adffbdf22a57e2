"""Viterbi segmentation of many words, reusing the computation for shared prefixes.

Iterating over sorted words is equivalent to a depth-first traversal of their trie. The search keeps
one lattice node per character on the current path, so moving to the next word discards the nodes
after the shared prefix and computes only the new ones.

A unigram model scores a path as the sum of its piece scores. BPE scores are merge priorities and
cannot be summed. However, a sequence of pieces is the BPE encoding of its text if and only if BPE
leaves every adjacent pair unchanged. BPE therefore uses the same search with a transition score of
0 for such pairs and minus infinity otherwise, which leaves exactly one path into each node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

UNKNOWN_PENALTY = 10.0
CACHE_SIZE = 2**17

# The best path to a position: its last piece, its score, a backpointer to the node before that piece,
# and the longest suffix of the text that is a proper prefix of some piece.
LatticeNode = tuple[str, float, "Column | None", str]
ROOT: LatticeNode = ("", 0.0, None, "")


class Lattice:
    """Viterbi search over one vocabulary. Out-of-vocabulary characters become single-character segments."""

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores = scores
        self._beginnings = {
            piece[:size] for piece in scores for size in range(len(piece))
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._endings = lru_cache(CACHE_SIZE)(self._find_endings)
        self._stay_apart = lru_cache(CACHE_SIZE)(self._merging_keeps)
        self._next_column = self._by_merges if merges else self._by_scores

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Words may be in any order, but sorted input is fastest."""
        path = [ROOT]
        prev_word = ""
        next_node = self._next_column
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for character in word[prefix_length:]:
                path.append(next_node(path, character))
            pieces, node, prev_word = [], path[-1], word
            while node[2]:
                pieces.append(node[0])
                node = node[2]
            yield pieces[::-1]

    def _by_scores(self, path: list[LatticeNode], character: str) -> LatticeNode:
        pieces, suffix = self._endings(path[-1][3] + character)
        best = (character, -math.inf, None, suffix)
        for piece in pieces:
            prev_node = path[-len(piece)]
            if (
                score := prev_node[1] + self._scores.get(piece, self._unknown_score)
            ) > best[1]:
                best = (piece, score, prev_node, suffix)
        return best

    def _by_merges(self, path: list[LatticeNode], character: str) -> LatticeNode:
        pieces, suffix = self._endings(path[-1][3] + character)
        for piece in pieces:
            prev_node = path[-len(piece)]
            # One candidate is always valid, so the last one (a single character) needs no check.
            if len(piece) == 1 or self._stay_apart(prev_node[0], piece):
                break
        return piece, 0.0, prev_node, suffix

    def _find_endings(self, text: str) -> tuple[list[str], str]:
        """Return the pieces ``text`` ends with, longest first, and its longest suffix that is a proper piece prefix."""
        suffixes = [text[start:] for start in range(len(text))]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        return pieces, next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )

    def _merging_keeps(self, left: str, right: str) -> bool:
        """Return whether running BPE on ``left + right`` produces exactly those two pieces."""
        get_score, neg_inf = self._scores.get, -math.inf
        symbols = list(left + right)
        boundary = len(left) - 1
        merge_scores = [
            get_score(first + second, neg_inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > neg_inf:
            if (i := merge_scores.index(best_score)) == boundary:
                return False
            boundary -= i < boundary
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], neg_inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], neg_inf)
        return symbols[-1] == right
