"""Fuzzy lookup of words in a lexicon: a Levenshtein automaton per word, intersected with a trie of the terms.

Each automaton stores its states as one bitmask per edit count (Wu and Manber, 1992), so transitions are vectorized
over all distinct words in a batch. A word is pruned from a trie branch once it has no active states.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from quayside.llm.blocks import concat_ranges

# Maximum word length whose states fit in 32 bits. Longer words are rare and use arbitrary-precision integers.
SHORT_WORD = 31
MAX_EDITS = 2
NO_MATCH = MAX_EDITS + 1


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: 0 under four characters, 1 under eight, otherwise 2."""
    return min(len(term) // 4, MAX_EDITS)


class TrieNode:
    """A trie node. `edits` is the edit limit of the term ending here, if any; `reach` is the subtree's highest limit."""

    def __init__(self):
        self.children: dict[int, TrieNode] = {}
        self.edits = self.reach = -1
        self.ends_stem = False


class Lexicon:
    """A trie of terms, matched within their `allowed_edits`, and stems, matched as exact word prefixes."""

    def __init__(self, terms: Iterable[str], stems: Iterable[str] = ()):
        self.terms = tuple(sorted(set(terms)))
        self.stems = tuple(sorted(set(stems)))
        self.root = TrieNode()
        self.longest = max(map(len, self.terms + self.stems), default=0)
        for term in self.terms:
            self._insert(term, allowed_edits(term)).edits = allowed_edits(term)
        for stem in self.stems:
            self._insert(stem, 0).ends_stem = True

    def _insert(self, entry: str, max_edits: int) -> TrieNode:
        if not entry:
            raise ValueError("An entry cannot be empty.")
        node = self.root
        for character in entry:
            node = node.children.setdefault(ord(character), TrieNode())
            node.reach = max(node.reach, max_edits)
        return node

    def distances(self, words: list[str]) -> np.ndarray:
        """Return each word's minimum edit distance to a term within that term's edit limit, or `NO_MATCH`."""
        # Truncation is safe: no automaton reads past this length, and a word this long cannot match any term.
        words = np.array([word[: self.longest + NO_MATCH] for word in words], object)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        min_distances = np.empty(len(words), np.int64)
        is_short = lengths <= SHORT_WORD
        for mask, dtype in ((is_short, np.uint32), (~is_short, object)):
            min_distances[mask] = self._walk(words[mask], lengths[mask], dtype)
        return min_distances

    def _walk(self, words: np.ndarray, lengths: np.ndarray, dtype: type) -> np.ndarray:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_indices = np.repeat(np.arange(len(words)), lengths)
        position_bits = 2 << concat_ranges(np.zeros_like(lengths), lengths).astype(
            dtype
        )
        accept_masks = 1 << lengths.astype(dtype)
        min_distances = np.full(len(words), NO_MATCH)

        @lru_cache(maxsize=64)
        def get_match_masks(code_point: int) -> np.ndarray:
            """Return each word's bitmask of the states entered by reading this character."""
            states = np.zeros(len(words), dtype)
            positions = np.flatnonzero(code_points == code_point)
            np.add.at(states, word_indices[positions], position_bits[positions])
            return states

        initial_states = [
            np.full(len(words), (2 << edits) - 1, dtype)
            for edits in range(MAX_EDITS + 1)
        ]
        stack = [
            (*edge, np.arange(len(words)), initial_states)
            for edge in self.root.children.items()
        ]
        while stack:
            code_point, node, active_indices, prev_states = stack.pop()
            match_masks = get_match_masks(code_point)[active_indices]
            states = [prev_states[0] << 1 & match_masks]
            for fewer_edits_state, state in zip(
                prev_states[: node.reach], prev_states[1:]
            ):
                states.append(
                    state << 1 & match_masks
                    | fewer_edits_state
                    | fewer_edits_state << 1
                    | states[-1] << 1
                )
            if len(still_active := np.flatnonzero(states[-1] != 0)):
                active_indices, states = active_indices[still_active], [
                    state[still_active] for state in states
                ]
                if node.ends_stem:
                    min_distances[active_indices[states[0] != 0]] = 0
                for edits in range(node.edits + 1):
                    np.minimum.at(
                        min_distances,
                        active_indices[
                            states[edits] & accept_masks[active_indices] != 0
                        ],
                        edits,
                    )
                stack += [
                    (*edge, active_indices, states) for edge in node.children.items()
                ]
        return min_distances
