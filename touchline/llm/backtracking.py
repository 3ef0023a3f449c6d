"""Backtracking BPE tokenizer that reproduces score-based merging in a left-to-right search.

A token sequence is the BPE result if and only if every adjacent pair, re-encoded on its own, yields the
same two tokens. The search therefore takes the longest token at each position, tries shorter ones while
it is incompatible with the previous token, and backtracks when none is compatible. Only one valid sequence
can end at a given position, so failed positions are marked in a bitfield and never revisited. This keeps
the runtime linear in the text length, regardless of word length.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


def merge_by_score(text: str, scores: Mapping[str, float]) -> list[str]:
    """Split into characters, then repeatedly merge the highest-scoring adjacent pair, leftmost first on ties."""
    tokens = list(text)
    pair_scores = [
        scores.get(left + right, -math.inf) for left, right in pairwise(tokens)
    ]
    while pair_scores and (best_score := max(pair_scores)) > -math.inf:
        index = pair_scores.index(best_score)
        tokens[index] += tokens.pop(index + 1)
        del pair_scores[index]
        if index:
            pair_scores[index - 1] = scores.get(
                tokens[index - 1] + tokens[index], -math.inf
            )
        if index < len(pair_scores):
            pair_scores[index] = scores.get(
                tokens[index] + tokens[index + 1], -math.inf
            )
    return tokens


def index_pieces(
    scores: Mapping[str, float],
) -> tuple[ahocorasick.Automaton, dict[str, str]]:
    """Build an automaton of the tokens reachable by merging, and map each to its longest reachable proper prefix."""
    reachable = {
        token
        for token in scores
        if len(token) > 1 and merge_by_score(token, scores) == [token]
    }
    automaton = ahocorasick.Automaton()
    prefix_map = {}
    for token in sorted(reachable):
        automaton.add_word(token, token)
        prefixes = (token[:length] for length in range(len(token) - 1, 1, -1))
        prefix_map[token] = next(
            (prefix for prefix in prefixes if prefix in reachable), token[0]
        )
    automaton.make_automaton()
    return automaton, prefix_map


class BacktrackingTokenizer:
    """Tokenizer backed by the output of ``index_pieces``. Single characters are valid tokens even without a score."""

    def __init__(
        self,
        scores: Mapping[str, float],
        automaton: ahocorasick.Automaton,
        prefix_map: Mapping[str, str],
    ):
        @lru_cache(_PAIR_CACHE_SIZE)
        def is_compatible(left: str, right: str) -> bool:
            return merge_by_score(left + right, scores) == [left, right]

        self._automaton = automaton
        self._shorter = prefix_map
        self._compatible = is_compatible

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``, producing the same tokens as ``merge_by_score``."""
        prefix_map = self._shorter
        is_compatible = self._compatible
        longest_matches = self._longest_matches(text)
        tokens = []
        failed_bits = bytearray(len(text) // 8 + 1)
        position, token = 0, longest_matches[0]
        while token:
            end = position + len(token)
            if not failed_bits[end >> 3] >> (end & 7) & 1 and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_matches[end]
                continue
            while token not in prefix_map:
                failed_bits[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
            token = prefix_map[token]
        return tokens

    def _longest_matches(self, text: str) -> list[str]:
        """Return the longest token starting at each position, followed by an empty sentinel.

        The automaton yields longer matches later, so they overwrite shorter ones.
        """
        longest_matches = [*text, ""]
        if self._shorter:
            for end_index, token in self._automaton.iter(text):
                longest_matches[end_index + 1 - len(token)] = token
        return longest_matches
