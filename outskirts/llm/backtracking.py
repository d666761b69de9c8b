"""Left-to-right byte-pair encoding (BPE) by backtracking, without running merges over the full text.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is compatible, meaning that
encoding its concatenation returns the same two tokens. The encoder greedily takes the longest token compatible
with the previous one and backtracks when there is none. Each prefix has only one valid encoding, so a failed
position never needs to be retried and the running time is linear in the text length.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

PAIR_CACHE_SIZE = 2**17


class BacktrackingTokenizer:
    """Tokenizer for a BPE vocabulary, given as a mapping from token to merge score."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._are_compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        tokens = {
            token for token in scores if len(token) > 1 and self.merge(token) == [token]
        }
        self._next_shorter = {
            token: next(
                (
                    token[:end]
                    for end in range(len(token) - 1, 1, -1)
                    if token[:end] in tokens
                ),
                token[0],
            )
            for token in tokens
        }
        self._automaton = ahocorasick.Automaton()
        for token in tokens:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Run reference BPE on a short text: repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        tokens = list(text)
        while scores := [
            self._scores.get(left + right, -inf) for left, right in pairwise(tokens)
        ]:
            if (best_score := max(scores)) == -inf:
                break
            index = scores.index(best_score)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return tokens

    def split(self, text: str) -> list[str]:
        """Tokenize ``text`` with the same result as ``merge``. Each out-of-vocabulary character is its own token."""
        longest_match = [*text, None]
        if self._next_shorter:
            for last_index, (offset, token) in self._automaton.iter(text):
                longest_match[last_index - offset] = token
        are_compatible = self._are_compatible
        next_shorter = self._next_shorter
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, position, token = [], 0, longest_match[0]
        while token:
            end = position + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not tokens or are_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            elif not (token := next_shorter.get(token)):
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
        return tokens

    def _stay_apart(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]
