"""Fuzzy look-up of words in a lexicon: Levenshtein automata run along the lexicon's trie.

A state of the automaton is the set of trie nodes that the letters read so far
can have reached, each with the edits spent on the way. States and their
transitions are made when first met and kept, so most words cost one dictionary
look-up per letter and end at the empty state after a few letters.
"""

from __future__ import annotations

from dataclasses import dataclass

KNOWN_WORDS = 300_000


@dataclass(frozen=True)
class Term:
    """A listed word, or the ``stem`` of words, with its weight and the edits allowed in a match."""

    text: str
    weight: float
    stem: bool = False
    edits: int = 0


class Lexicon(dict):
    """Maps a word to its best match, ``(term, edits)``, or None; answers are kept up to a bounded number."""

    def __init__(self, terms: list[Term]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[Term | None] = [None]
        self.allowed = [0]
        for term in terms:
            node = 0
            self.allowed[0] = max(self.allowed[0], term.edits)
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], term.edits)
            if self.ends[node] is None or self.ends[node].weight < term.weight:
                self.ends[node] = term
        self.start = self._closed({0: 0})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def __missing__(self, word: str) -> tuple[Term, int] | None:
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.moves.clear()
        found = self[word] = self._match(word)
        return found

    def _match(self, word: str) -> tuple[Term, int] | None:
        state, best = self.start, None
        for letter in word:
            move = (state, letter)
            if move not in self.moves:
                self.moves[move] = self._step(state, letter)
            state = self.moves[move]
            if not state:
                return best
            best = self._best(state, best, stems=True)
        return self._best(state, best, stems=False)

    def _best(self, state: frozenset, best, stems: bool):
        for node, edits in state:
            term = self.ends[node]
            if term and term.stem == stems and edits <= term.edits and (best is None or (-edits, term.weight) > (-best[1], best[0].weight)):
                best = (term, edits)
        return best

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached: dict[int, int] = {}
        for node, edits in state:
            options = [(node, edits + 1), *((child, edits + (l != letter)) for l, child in self.children[node].items())]
            for to, spent in options:
                if spent <= self.allowed[to] and spent < reached.get(to, 99):
                    reached[to] = spent
        return self._closed(reached)

    def _closed(self, reached: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving letters of the lexicon out."""
        waiting = list(reached)
        while waiting:
            node = waiting.pop()
            for child in self.children[node].values():
                if reached[node] + 1 <= self.allowed[child] and reached[node] + 1 < reached.get(child, 99):
                    reached[child] = reached[node] + 1
                    waiting.append(child)
        return frozenset(reached.items())
