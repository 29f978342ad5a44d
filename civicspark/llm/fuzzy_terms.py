"""Fuzzy term matching using Levenshtein automata intersected with a trie of the terms.

A state is the set of trie nodes reachable from the characters read so far, each with its minimum
edit distance. States are built lazily and cached. After that, each character costs one table
lookup regardless of the number of terms, and each step is vectorised over all words in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NO_TERM = -1
ANY_ENDING = "*"

_DEAD, _START, _UNKNOWN = 0, 1, -1


class TermMatcher:
    """Matches whole words to terms, with a maximum edit distance per term.

    A term ending in ``ANY_ENDING`` is a prefix pattern: any suffix matches at no cost.
    With ``swaps``, a transposition of two adjacent characters counts as one edit instead of two.
    """

    def __init__(
        self, terms: Sequence[str], allowed_edits: Sequence[int], swaps: bool = False
    ) -> None:
        alphabet = sorted({ord(char) for term in terms for char in term})
        # Symbol 0 represents any character that does not appear in a term.
        self._symbol_of = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._allowed = allowed_edits
        self._children: list[dict[int, int]] = [{}]
        self._most_edits: dict[int, int] = {0: max(allowed_edits, default=0)}
        self._term_at: dict[int, int] = {}
        self._ending_of: dict[int, int] = {}
        self._swaps_at: dict[tuple[int, int], set[int]] = {}
        self._swap_end: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._add_term(term_id, term)
        if swaps:
            self._add_swaps()

        self._numbers: dict[frozenset, int] = {}
        self._states: list[dict[int, int]] = []
        self._outcomes: list[tuple[int, int]] = []
        self._table = np.full((64, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and index of the closest term for each word.

        Words are non-empty slices of ``code_points``. Ties go to the first term, and unmatched
        words get ``NO_TERM``.
        """
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START, np.int32)
        while len(word_ids):
            states = self._advance(
                states, self._symbol_of.take(code_points[positions], mode="clip")
            )
            positions = positions + 1
            at_end = positions == ends[word_ids]
            final_states[word_ids[at_end]] = states[at_end]
            active = np.flatnonzero(~at_end & (states != _DEAD))
            word_ids = word_ids[active]
            positions = positions[active]
            states = states[active]
        edits, term_ids = np.array(self._outcomes, np.int32).T
        return edits[final_states], term_ids[final_states]

    def _add_term(self, term_id: int, term: str) -> None:
        path = [0]
        for char in term.removesuffix(ANY_ENDING):
            path.append(
                self._follow(self._children[path[-1]], int(self._symbol_of[ord(char)]))
            )
        if term.endswith(ANY_ENDING):
            path.append(wildcard_node := self._follow(self._ending_of, path[-1]))
            self._ending_of[wildcard_node] = wildcard_node
        for node in path:
            self._most_edits[node] = max(
                self._most_edits.get(node, 0), self._allowed[term_id]
            )
        self._term_at.setdefault(path[-1], term_id)

    def _add_swaps(self) -> None:
        """Add a transposition path for every pair of consecutive trie edges."""
        for node in range(len(self._children)):
            for first, child in self._children[node].items():
                for second, target in self._children[child].items():
                    swap_node = len(self._children)
                    self._children.append({})
                    self._most_edits[swap_node] = self._most_edits[target]
                    self._swaps_at.setdefault((node, second), set()).add(swap_node)
                    self._swap_end[swap_node] = first, target

    def _follow(self, edges: dict[int, int], key: int) -> int:
        """Return the target node of an edge, creating it if it does not exist."""
        if edges.setdefault(key, len(self._children)) == len(self._children):
            self._children.append({})
        return edges[key]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._table[states, symbols]
        uncached = np.flatnonzero(next_states == _UNKNOWN)
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist())
        ):
            target = self._state_of(self._moves(state, symbol))
            self._table[state, symbol] = target
        next_states[uncached] = self._table[states[uncached], symbols[uncached]]
        return next_states

    def _moves(self, state: int, symbol: int) -> list[tuple[int, int]]:
        """Return the insertion, match, substitution and transposition transitions for a symbol."""
        moves = []
        for node, edits in self._states[state].items():
            if node in self._swap_end:
                expected, target = self._swap_end[node]
                if expected == symbol:
                    moves.append((target, edits))
                continue
            moves += [
                (swap_node, edits + 1)
                for swap_node in self._swaps_at.get((node, symbol), ())
            ]
            moves.append((node, edits + (self._ending_of.get(node) != node)))
            children = self._children[node]
            if edits < self._most_edits[node]:
                moves += [
                    (child, edits + (label != symbol))
                    for label, child in children.items()
                ]
            elif symbol in children:
                moves.append((children[symbol], edits))
        return moves

    def _state_of(self, moves: list[tuple[int, int]]) -> int:
        """Get or create the state for the epsilon closure of ``moves`` (deletions and wildcards)."""
        closure: dict[int, int] = {}
        while moves:
            node, edits = moves.pop()
            if edits < closure.get(node, self._most_edits[node] + 1):
                closure[node] = edits
                moves += [(child, edits + 1) for child in self._children[node].values()]
                moves.append((self._ending_of.get(node, node), edits))
        state_id = self._numbers.setdefault(
            frozenset(closure.items()), len(self._states)
        )
        if state_id == len(self._states):
            self._states.append(closure)
            self._outcomes.append(self._nearest_term(closure))
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return state_id

    def _nearest_term(self, closure: dict[int, int]) -> tuple[int, int]:
        matches = [
            (closure[node], self._term_at[node])
            for node in closure
            if node in self._term_at
        ]
        return min(
            (m for m in matches if m[0] <= self._allowed[m[1]]), default=(0, NO_TERM)
        )
