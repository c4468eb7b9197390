"""A suffix automaton over a set of strings: every substring is a path from the start."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """States are integers, 0 the start.  ``edges`` has the next state by ``(state, symbol)``."""

    def __init__(self, strings: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for string in strings:
            last = 0
            for symbol in string:
                last = self._extend(last, symbol)

    def _copy(self, state: int, length: int) -> int:
        self.next.append(self.next[state].copy())
        self.link.append(self.link[state])
        self.longest.append(length)
        return len(self.next) - 1

    def _redirect(self, state: int, symbol: str, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(symbol) == old:
            self.next[state][symbol] = new
            state = self.link[state]

    def _extend(self, last: int, symbol: str) -> int:
        """Add ``symbol`` after the string that ends in ``last``; the state of the longer string."""
        length = self.longest[last] + 1
        there = self.next[last].get(symbol)
        if there is not None:
            if self.longest[there] == length:
                return there
            twin = self._copy(there, length)
            self.link[there] = twin
            self._redirect(last, symbol, there, twin)
            return twin
        self.next.append({})
        self.link.append(0)
        self.longest.append(length)
        new, state = len(self.next) - 1, last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            there = self.next[state][symbol]
            if self.longest[there] == self.longest[state] + 1:
                self.link[new] = there
            else:
                twin = self._copy(there, self.longest[state] + 1)
                self.link[there] = self.link[new] = twin
                self._redirect(state, symbol, there, twin)
        return new

    def step(self, state: int, length: int, symbol: str) -> tuple[int, int]:
        """The longest suffix of what was matched plus ``symbol`` that is a substring: its state and its length."""
        while symbol not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.longest[state]
        return self.next[state][symbol], length + 1

    def ending(self, values: dict[str, int]):
        """A function of ``(state, length)`` giving ``(length, value)`` of the strings that end the match, longest first."""
        own: dict[int, list[tuple[int, int]]] = {}
        for string, value in values.items():
            state = 0
            for symbol in string:
                state = self.next[state][symbol]
            own.setdefault(state, []).append((len(string), value))
        chain: dict[int, tuple[tuple[int, int], ...]] = {-1: ()}
        for state in sorted(range(len(self.link)), key=self.longest.__getitem__):
            here, rest = own.get(state), chain[self.link[state]]
            chain[state] = (*sorted(here, reverse=True), *rest) if here else rest

        def found(state: int, length: int) -> tuple[tuple[int, int], ...]:
            ends = chain[state]
            if ends and ends[0][0] > length:
                return tuple(x for x in ends if x[0] <= length)
            return ends

        return found

    def phrases(self, string: str) -> int:
        """How many longest matches, each started where the one before ended, make up ``string``; an unknown symbol is one."""
        count, state, edges = 0, 0, self.next
        start = edges[0]
        for symbol in string:
            following = edges[state].get(symbol)
            if following is None:
                if state:
                    count += 1
                    following = start.get(symbol)
                if following is None:
                    count, following = count + 1, 0
            state = following
        return count + (state > 0)
