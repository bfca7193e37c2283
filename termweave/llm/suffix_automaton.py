"""A generalised suffix automaton: a compact automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions, stored in ``ends`` as (sequence index, stop).

    These are the suffixes of the state's longest substring (of length ``longest``) that are longer than those of the
    state its suffix ``link`` points to.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.link]
        for sequence_idx, sequence in enumerate(sequences):
            for state, stop in self.matching_statistics(sequence):
                for suffix in self.suffixes(state):
                    self.ends[suffix].append((sequence_idx, stop))

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest matching substring that ends at it."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and each state along its suffix links, excluding the root."""
        while state != ROOT:
            yield state
            state = self.link[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add({}, ROOT, self.longest[last] + 1)
        while last >= ROOT and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= ROOT:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1
