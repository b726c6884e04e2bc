"""A generalised suffix automaton over word ids (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Automaton that matches any substring of the given items and tracks which ones are windows.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

        self.items_of: dict[int, set[int]] = {}
        """Maps each window's state to the indices of the items that contain the window."""
        self._window = window
        self._window_below = [_ROOT] * len(self._moves)
        self._mark_windows(items)

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each word."""
        transitions, state, length = self._moves, _ROOT, 0
        for word in words:
            while state != _ROOT and word not in transitions[state]:
                state = self._link[state]
                length = self._longest[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def occurrences(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, state)`` for every window that occurs in ``words``."""
        for end, (state, match_length) in enumerate(self.matches(words), 1):
            while state != _ROOT:
                length = min(self._window, self._longest[state])
                if length <= match_length and state in self.items_of:
                    yield end - length, end, state
                state = self._window_below[state]

    def _extend(self, state: int, word: int) -> int:
        if word in self._moves[state]:
            return self._split(state, word)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state != -1 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state != -1:
            self._link[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: int) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``word``."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state != -1 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _mark_windows(self, items: Sequence[Sequence[int]]) -> None:
        """Record each window's items and link every state to its longest suffix that is a window."""
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__
        )
        window_states = list(range(len(self._moves)))
        for state in states_by_length:
            if self._longest[self._link[state]] >= self._window:
                window_states[state] = window_states[self._link[state]]
        for item_index, item in enumerate(items):
            for state, length in self.matches(item):
                if length >= min(self._window, len(item)):
                    self.items_of.setdefault(window_states[state], set()).add(
                        item_index
                    )
        for state in states_by_length:
            link = self._link[state]
            self._window_below[state] = (
                link if link in self.items_of else self._window_below[link]
            )
