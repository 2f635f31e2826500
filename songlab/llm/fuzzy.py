"""Fuzzy-match words against a lexicon by edit distance.

Each word is represented as a bit-parallel Levenshtein automaton, with one position bit vector per
edit count (Wu and Manber). The lexicon trie is traversed once for all words: each edge advances
the active automata, and a branch is pruned when none remain active.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from songlab.llm import arrays

# An automaton's positions must fit into 64 bits.
MAX_TERM_LENGTH = 60


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Short terms must match exactly, since a single edit can turn them into common words.
    """
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class Trie:
    """Trie node storing the term that ends here, if any, and its subtree's max edit distance."""

    term: str | None = None
    edits: int = 0
    children: dict[str, "Trie"] = field(default_factory=dict)

    @classmethod
    def of(cls, terms: Iterable[str]) -> "Trie":
        """Build a trie from terms of 1 to ``MAX_TERM_LENGTH`` characters."""
        root = cls()
        for term in terms:
            if not 0 < len(term) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term needs 1 to {MAX_TERM_LENGTH} characters: {term!r}"
                )
            path = [root]
            for char in term:
                path.append(path[-1].children.setdefault(char, cls()))
            for node in path:
                node.edits = max(node.edits, max_edit_distance(term))
            path[-1].term = term
        return root

    def matches(self, words: pa.Array) -> Iterator[tuple[int, str, int]]:
        """Yield (word index, term, edit distance) for each match within ``max_edit_distance``."""
        lengths = pc.utf8_length(words).to_numpy()
        eligible = np.flatnonzero(lengths <= MAX_TERM_LENGTH + self.edits)
        positions = _Positions(words.take(eligible), lengths[eligible])
        accept_masks = np.uint64(1) << lengths[eligible].astype(np.uint64)
        initial_states = [
            np.full(len(eligible), (2 << n) - 1, np.uint64)
            for n in range(self.edits + 1)
        ]
        for active, term, states in self._walk(
            positions, np.arange(len(eligible)), initial_states
        ):
            accepted = np.array([state & accept_masks[active] != 0 for state in states])
            for i in np.flatnonzero(accepted[max_edit_distance(term)]):
                yield int(eligible[active[i]]), term, int(accepted[:, i].argmax())

    def _walk(
        self, positions: "_Positions", active: np.ndarray, states: list
    ) -> Iterator[tuple]:
        """Traverse the trie depth-first, yielding (active, term, states) at each terminal node.

        Bit i of ``states[e]`` is set if the path is within e edits of the word's length-i prefix.
        """
        if self.term:
            yield active, self.term, states
        for char, child in self.children.items():
            char_masks = positions.of(char)[active]
            next_states = [(states[0] & char_masks) << 1]
            for prev_row, row in zip(states[: child.edits], states[1:]):
                next_states.append(
                    prev_row | ((row & char_masks) | prev_row | next_states[-1]) << 1
                )
            still_active = np.flatnonzero(next_states[-1])
            if len(still_active):
                yield from child._walk(
                    positions,
                    active[still_active],
                    [s[still_active] for s in next_states],
                )


class _Positions:
    """Cached per-word bitmasks of the positions at which a character occurs."""

    def __init__(self, words: pa.Array, lengths: np.ndarray):
        joined = arrays.from_binary(words, np.uint8)[0].tobytes().decode()
        self._letters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self._words = arrays.parent_indices(lengths)
        self._bits = np.uint64(1) << arrays.concat_ranges(0, lengths).view(np.uint64)
        self._n_words = len(lengths)
        self._known = {}

    def of(self, char: str) -> np.ndarray:
        if char not in self._known:
            indices = np.flatnonzero(self._letters == ord(char))
            self._known[char] = np.zeros(self._n_words, np.uint64)
            np.add.at(self._known[char], self._words[indices], self._bits[indices])
        return self._known[char]
