"""A lexicon trie intersected with Levenshtein automata, compiled to one table over bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EXACT, MISSPELLED = 1, 2


class Term(NamedTuple):
    """A word, or a stem that any ending may follow; ``edits`` is the number of misspelled characters allowed."""

    text: str
    stem: bool = False
    edits: int = 0


class Place(NamedTuple):
    """Where a reader may be: a trie node, edits left and used, and bytes left of a character being skipped."""

    node: int
    left: int
    used: int
    skip: int = 0


class Matcher:
    """Matches whole words against all terms at once.

    ``step[state, byte]`` is the next state and ``outcome[state]`` what a word that ends
    there is: 0, EXACT or MISSPELLED. State 0 matches nothing any more.
    """

    def __init__(self, terms: list[Term]) -> None:
        self._children: list[dict[int, int]] = []
        self._word: set[int] = set()
        self._stem: set[int] = set()
        roots = {edits: self._node() for edits in sorted({t.edits for t in terms})}
        for term in terms:
            node = roots[term.edits]
            for byte in term.text.encode():
                if byte not in self._children[node]:
                    self._children[node][byte] = self._node()
                node = self._children[node][byte]
            (self._stem if term.stem else self._word).add(node)
        start = self._settle({Place(root, edits, 0) for edits, root in roots.items()})
        self._compile(start)

    def _node(self) -> int:
        self._children.append({})
        return len(self._children) - 1

    def _next_characters(self, node: int) -> list[int]:
        """The nodes one whole character further."""
        found = []
        for byte, child in self._children[node].items():
            ends = [child]
            for _ in range(_length(byte) - 1):
                ends = [c for n in ends for c in self._children[n].values()]
            found += ends
        return found

    def _settle(self, places: set[Place]) -> frozenset[Place]:
        """Add the places reached by leaving out characters of a term."""
        todo = list(places)
        while todo:
            place = todo.pop()
            if place.left and not place.skip:
                for node in self._next_characters(place.node):
                    further = Place(node, place.left - 1, place.used + 1)
                    if further not in places:
                        places.add(further)
                        todo.append(further)
        return frozenset(places)

    def _read(self, places: frozenset[Place], byte: int) -> frozenset[Place]:
        found = set()
        for place in places:
            if place.node in self._stem and not place.skip:
                found.add(place)
            if place.skip:
                if 0x80 <= byte < 0xC0:
                    found.add(place._replace(skip=place.skip - 1))
                continue
            if byte in self._children[place.node]:
                found.add(place._replace(node=self._children[place.node][byte]))
            if place.left and not 0x80 <= byte < 0xC0:
                spent = Place(place.node, place.left - 1, place.used + 1, _length(byte) - 1)
                found.add(spent)
                found.update(spent._replace(node=node) for node in self._next_characters(place.node))
        return self._settle(found)

    def _outcome(self, places: frozenset[Place]) -> int:
        used = [p.used for p in places if not p.skip and (p.node in self._word or p.node in self._stem)]
        return 0 if not used else MISSPELLED if min(used) else EXACT

    def _compile(self, start: frozenset[Place]) -> None:
        known = {b for children in self._children for b in children}
        others = [next((b for b in group if b not in known), None) for group in (range(128), range(0x80, 0xC0), range(0xC0, 0xE0), range(0xE0, 0xF0), range(0xF0, 0xF8))]
        number = {frozenset(): 0, start: 1}
        states, rows = [frozenset(), start], []
        while len(rows) < len(states):
            places = states[len(rows)]
            row = np.zeros(256, np.int32)
            for byte in [*(b for b in others if b is not None), *known] if places else []:
                after = self._read(places, byte)
                if after not in number:
                    number[after] = len(states)
                    states.append(after)
                row[byte] = number[after]
            rows.append(row)
        self.step = np.array(rows)
        for group, other in zip((range(128), range(0x80, 0xC0), range(0xC0, 0xE0), range(0xE0, 0xF0), range(0xF0, 0xF8)), others):
            for byte in group:
                if other is not None and byte not in known:
                    self.step[:, byte] = self.step[:, other]
        self.outcome = np.array([self._outcome(places) for places in states], np.int8)

    def match(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The outcome of every word ``data[start:end]``."""
        found = np.zeros(len(start), np.int8)
        word, state, at = np.arange(len(start)), np.ones(len(start), np.int32), start
        while len(word):
            state = self.step[state, data[at]]
            at = at + 1
            over = at == end[word]
            found[word[over]] = self.outcome[state[over]]
            going = ~over & (state > 0)
            word, state, at = word[going], state[going], at[going]
        return found


def _length(byte: int) -> int:
    """Bytes of the UTF-8 character that starts with ``byte``."""
    return 1 if byte < 0xC0 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
