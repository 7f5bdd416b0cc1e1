"""A suffix automaton over the words of many items.

It recognises every run of words that occurs in some item.  Reading a text
word by word gives, at each word, the longest run ending there that an item
contains, in constant time per word on average.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Items are (id, words).  A window is ``window`` consecutive words of an item, or all words of a shorter item."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window, self.ids = window, []
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.holders: dict[int, list[int]] = {}  # state of a full window -> items that contain it
        self.short: dict[int, list[tuple[int, int]]] = {}  # state -> (length, item) of short items
        for k, (name, words) in enumerate(items):
            self.ids.append(name)
            for state, length in self.read(words):
                if length >= window and k not in (known := self.holders.setdefault(self._window_state(state), []))[-1:]:
                    known.append(k)
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), k))
        self.short_above = self._nearest_short() if self.short else None

    def _new(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the runs that end ``state``'s runs with ``word``."""
        copy = self._new(dict(self.steps[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        target = self.steps[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._new({}, 0, self.length[last] + 1), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.steps[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words, from one that matched at least as many."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _nearest_short(self) -> list[int]:
        """For each state, itself or the closest state along its links that ends a short item; 0 if none."""
        above = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above[state] = state if state in self.short else above[self.link[state]]
        return above

    def read(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the state and the length of the longest run ending there that an item contains."""
        steps, link, longest = self.steps, self.link, self.length
        state = length = 0
        for word in words:
            to = steps[state].get(word)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = steps[state].get(word)
            if to is None:
                length = 0
            else:
                state, length = to, length + 1
            yield state, length

    def hits(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, list[int]]]:
        """(position, hit words that end there, items) for each word that ends a window."""
        steps, link, longest, window, above = self.steps, self.link, self.length, self.window, self.short_above
        state = length = 0
        for at, word in enumerate(words):
            to = steps[state].get(word)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = steps[state].get(word)
            if to is None:
                length = 0
                continue
            state, length = to, length + 1
            if length >= window or above and above[state]:
                covered, items = self._ended(state, length)
                if covered:
                    yield at, covered, items

    def _ended(self, state: int, length: int) -> tuple[int, list[int]]:
        covered, items = 0, []
        if length >= self.window:
            covered, items = self.window, list(self.holders[self._window_state(state)])
        short = self.short_above[state] if self.short_above else 0
        while short:
            for size, item in self.short[short]:
                if size <= length:
                    covered = max(covered, size)
                    items.append(item)
            short = self.short_above[self.link[short]]
        return covered, items
