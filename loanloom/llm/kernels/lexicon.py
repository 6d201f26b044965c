"""Fuzzy word matching with Levenshtein automata intersected with a lexicon trie."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from loanloom.llm.common.words import code_points

STEM_WILDCARD = "*"
# Minimum term lengths that allow one edit and two edits, respectively.
EDIT_LENGTHS = (4, 8)
NO_TERM = -1
MAX_TABLE_CELLS = 8 << 20
_DEAD, _START, _UNBUILT = 0, 1, -1


def allowed_edits(term: str) -> int:
    """Return the maximum Levenshtein distance allowed for a term. Stems allow no edits."""
    return (
        0 if term.endswith(STEM_WILDCARD) else sum(len(term) >= n for n in EDIT_LENGTHS)
    )


class Trie:
    """A character trie. Each node's budget is the maximum edits allowed in its subtree."""

    def __init__(self, terms: Sequence[str]):
        self.children: list[dict[str, int]] = [{}]
        self.budgets = [max(map(allowed_edits, terms), default=0)]
        self.words: dict[int, int] = {}
        self.stems: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            node = 0
            for char in term.removesuffix(STEM_WILDCARD):
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budgets.append(0)
                self.budgets[node] = max(self.budgets[node], allowed_edits(term))
            (self.stems if term.endswith(STEM_WILDCARD) else self.words)[node] = term_id


class FuzzyLexicon:
    """A vectorized fuzzy matcher that uses one transition table lookup per character.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    distance. States are built lazily, and the table is reset once it exceeds ``MAX_TABLE_CELLS``.
    A term ending in ``STEM_WILDCARD`` is matched as a prefix.
    """

    def __init__(self, terms: Sequence[str]):
        self.terms, self._trie = terms, Trie(terms)
        self._letters = ["", *sorted({char for term in terms for char in term})]
        # Column 0 represents every character that does not occur in the lexicon.
        self._columns = np.zeros(
            max(map(ord, self._letters[1:]), default=0) + 2, np.int64
        )
        self._columns[[ord(char) for char in self._letters[1:]]] = range(
            1, len(self._letters)
        )
        self._start_afresh()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term id (or ``NO_TERM``) and edit distance.

        Ties resolve to the earlier term.
        """
        if self._table.size > MAX_TABLE_CELLS:
            self._start_afresh()
        char_codes, offsets = code_points(words)
        columns = self._columns.take(char_codes, mode="clip")
        lengths = np.diff(offsets)
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        # Beyond this length only stems can match, so further characters cannot change the result.
        for step in range(max(map(len, self.terms), default=0) + len(EDIT_LENGTHS) + 1):
            active = active[(states[active] != _DEAD) & (lengths[active] > step)]
            cells = (
                states[active] * len(self._letters) + columns[offsets[active] + step]
            )
            for cell in np.unique(cells[self._table[cells] == _UNBUILT]).tolist():
                state_id, column = divmod(cell, len(self._letters))
                next_state_id = self._follow(state_id, self._letters[column])
                self._table[cell] = next_state_id
            states[active] = self._table[cells]
        edits, term_ids = self._matches[states].T
        return term_ids, edits

    def _start_afresh(self) -> None:
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._table = np.full(len(self._letters), _UNBUILT, np.int32)
        self._matches = np.zeros((1, 2), np.int64)
        self._number([], NO_TERM)
        self._number([(0, 0)], NO_TERM)

    def _follow(self, state_id: int, char: str) -> int:
        positions, stem_id = self._states[state_id]
        next_positions = [(node, edits + 1) for node, edits in positions]
        for node, edits in positions:
            children = self._trie.children[node]
            if edits < self._trie.budgets[node]:
                next_positions += [
                    (child, edits + (label != char))
                    for label, child in children.items()
                ]
            elif char in children:
                next_positions.append((children[char], edits))
        return self._number(next_positions, stem_id)

    def _number(self, positions: list[tuple[int, int]], stem_id: int) -> int:
        """Get or create the state id for the closure of ``positions`` under character deletions."""
        trie, min_edits = self._trie, {}
        while positions:
            node, edits = positions.pop()
            if edits < min_edits.get(node, trie.budgets[node] + 1):
                min_edits[node] = edits
                if edits < trie.budgets[node]:
                    positions += [
                        (child, edits + 1) for child in trie.children[node].values()
                    ]
                if edits == 0:
                    stem_id = trie.stems.get(node, stem_id)
        state = tuple(sorted(min_edits.items())), stem_id
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._matches):
                self._matches = np.tile(self._matches, (2, 1))
                self._table = np.append(
                    self._table, np.full_like(self._table, _UNBUILT)
                )
            self._matches[state_id] = min(self._accepted(*state), default=(0, NO_TERM))
        return self._numbers[state]

    def _accepted(self, positions: tuple, stem_id: int) -> Iterable[tuple[int, int]]:
        if stem_id != NO_TERM:
            yield 0, stem_id
        for node, edits in positions:
            term_id = self._trie.words.get(node)
            if term_id is not None and edits <= allowed_edits(self.terms[term_id]):
                yield edits, term_id
