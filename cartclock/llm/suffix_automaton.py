"""Generalised suffix automaton: the smallest automaton that recognises all substrings of several token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Built incrementally (Blumer et al., 1985). Each state represents the substrings with the same end positions."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_idx, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(
                self.matching_statistics(sequence), start=1
            ):
                while state:
                    self._ends[state].append((sequence_idx, end))
                    state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest suffix ending there that occurs in any sequence."""
        transitions, state, length = self._moves, 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence, end) to the length of the longest match suffix ending there, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        while state and length >= min_length:
            for end_position in self._ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self._links[state]
            length = self._lengths[state]
        return match_lengths

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._lengths[last] + 1)
        state = last
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone
