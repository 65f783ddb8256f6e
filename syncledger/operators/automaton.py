"""Regular expressions over a sequence of events, run in pieces that can be put together.

An expression becomes a deterministic automaton. Its runs over a sequence are described by the
earliest start of each state they can be in, so a stretch of events can be summed up without knowing what came
before it: what would follow from each single state. That is a small table, whatever the stretch's length.
"""

from __future__ import annotations

from collections.abc import Sequence
from re import _parser as expressions

# The runs in progress: state -> where its longest run began.
Runs = dict[int, object]


class Automaton:
    """A deterministic automaton for an expression whose characters are events of ``alphabet``."""

    def __init__(self, expression: str, alphabet: str):
        self.alphabet = alphabet
        self.free: list[list[int]] = [[]]  # moves without an event
        self.by: list[list[tuple[frozenset[str], int]]] = [[]]
        end = self._add(expressions.parse(expression), 0)
        start = self._closure({0})
        numbers, self.steps, self.accepts = {start: 0}, [], []
        for states in (order := [start]):
            self.accepts.append(end in states)
            step = {}
            for event in alphabet:
                reached = self._closure({t for s in states for events, t in self.by[s] if event in events})
                if reached and reached not in numbers:
                    numbers[reached] = len(numbers)
                    order.append(reached)
                if reached:
                    step[event] = numbers[reached]
            self.steps.append(step)

    def _new(self) -> int:
        self.free.append([])
        self.by.append([])
        return len(self.free) - 1

    def _closure(self, states: set[int]) -> frozenset[int]:
        reached, waiting = set(states), list(states)
        while waiting:
            for state in self.free[waiting.pop()]:
                if state not in reached:
                    reached.add(state)
                    waiting.append(state)
        return frozenset(reached)

    def _events(self, kind: str, value) -> frozenset[str]:
        """The events that one character of the expression stands for."""
        if kind == "ANY":
            return frozenset(self.alphabet)
        if kind == "IN":
            negated = bool(value) and str(value[0][0]) == "NEGATE"
            listed = frozenset().union(*(self._events(str(k), v) for k, v in value[negated:]))
            return frozenset(self.alphabet) - listed if negated else listed
        if kind == "RANGE":
            return frozenset(e for e in self.alphabet if value[0] <= ord(e) <= value[1])
        if kind in ("LITERAL", "NOT_LITERAL"):
            return frozenset(e for e in self.alphabet if (ord(e) == value) == (kind == "LITERAL"))
        raise ValueError(f"not supported in a rule: {kind.lower()}")

    def _add(self, parts, start: int) -> int:
        """Add the states of a parsed expression after ``start``; the state at its end."""
        for kind, value in parts:
            kind = str(kind)
            if kind == "SUBPATTERN":
                start = self._add(value[3], start)
            elif kind == "BRANCH":
                end = self._new()
                for branch in value[1]:
                    self.free[self._add(branch, start_of := self._new())].append(end)
                    self.free[start].append(start_of)
                start = end
            elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
                least, most, repeated = value
                for _ in range(least):
                    start = self._add(repeated, start)
                if most is expressions.MAXREPEAT:
                    loop = self._new()
                    self.free[start].append(loop)
                    self.free[self._add(repeated, loop)].append(loop)
                    start = loop
                else:
                    end = self._new()
                    self.free[start].append(end)
                    for _ in range(most - least):
                        start = self._add(repeated, start)
                        self.free[start].append(end)
                    start = end
            else:
                end = self._new()
                self.by[start].append((self._events(kind, value), end))
                start = end
        return start

    def advance(self, runs: Runs, events: str, places: Sequence) -> tuple[list[tuple[object, int]], Runs]:
        """Read ``events``, which stand at ``places`` (in ascending order), from ``runs`` on.

        Returns the matches, as (place of the first event, index of the last), and the runs left. A match is
        the first stretch to end that fits the whole expression, and the longest with that end; reading goes on behind it.
        """
        matches = []
        for k, event in enumerate(events):
            following: Runs = {}
            for state, start in (*runs.items(), (0, places[k])):
                state = self.steps[state].get(event)
                if state is not None and (state not in following or start < following[state]):
                    following[state] = start
            ended = [start for state, start in following.items() if self.accepts[state]]
            if ended:
                matches.append((min(ended), k))
                following = {}
            runs = following
        return matches, runs

    def summary(self, events: str, places: Sequence) -> list[tuple[int | None, Runs]]:
        """For each single state to begin in, and at the end for none: the first match's end, and the runs left.

        A run from before the stretch keeps the place None.
        """
        before = (-1,)
        found = []
        for runs in (*({state: before} for state in range(len(self.steps))), {}):
            matches, left = self.advance(runs, events, places)
            found.append((matches[0][1] if matches else None, {s: None if p == before else p for s, p in left.items()}))
        return found

    def follow(self, runs: Runs, summary: list[tuple[int | None, Runs]]) -> Runs:
        """The runs left after a stretch that was entered with ``runs``."""
        options = [(end, left) for end, left in (*(summary[state] for state in runs), summary[-1]) if end is not None]
        if options:  # after the first match only later events count
            return min(options, key=lambda option: option[0])[1]
        following = dict(summary[-1][1])
        for state, start in runs.items():
            for reached, place in summary[state][1].items():
                if place is None and (reached not in following or start < following[reached]):
                    following[reached] = start
        return following
