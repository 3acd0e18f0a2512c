"""Byte automata for many patterns at once.

Patterns are written as regular expressions of bytes: literals, ``[...]`` sets, groups, ``|``, ``?``, ``*``, ``+`` and
``{least,most}``.  They are compiled together into one deterministic automaton by subset construction, which is then
minimised; bytes that no pattern tells apart share a column of the transition table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# More states than this mean that the patterns count too far at the same time.
MAX_STATES = 20_000

_ANY = frozenset(range(256))


@dataclass(frozen=True)
class _Sequence:
    parts: tuple


@dataclass(frozen=True)
class _Choice:
    options: tuple


@dataclass(frozen=True)
class _Repeat:
    part: object
    least: int
    most: int | None


class _Parser:
    """Turns an expression into byte sets, sequences, choices and repeats."""

    def __init__(self, pattern: str, any_case: bool):
        self._rest = list(pattern)[::-1]
        self._any_case = any_case

    def parse(self):
        made = self._choice()
        if self._rest:
            raise ValueError(f"unexpected {self._rest[-1]!r}")
        return made

    def _next_is(self, char: str) -> bool:
        if self._rest and self._rest[-1] == char:
            self._rest.pop()
            return True
        return False

    def _choice(self):
        options = [self._sequence()]
        while self._next_is("|"):
            options.append(self._sequence())
        return _Choice(tuple(options))

    def _sequence(self):
        parts = []
        while self._rest and self._rest[-1] not in "|)":
            part = self._atom()
            if self._next_is("?"):
                part = _Repeat(part, 0, 1)
            elif self._next_is("*"):
                part = _Repeat(part, 0, None)
            elif self._next_is("+"):
                part = _Repeat(part, 1, None)
            elif self._next_is("{"):
                least, comma, most = self._until("}").partition(",")
                part = _Repeat(part, int(least), int(most) if most else None if comma else int(least))
            parts.append(part)
        return _Sequence(tuple(parts))

    def _until(self, end: str) -> str:
        taken = ""
        while not self._next_is(end):
            taken += self._rest.pop()
        return taken

    def _atom(self):
        if self._next_is("("):
            inner = self._choice()
            if not self._next_is(")"):
                raise ValueError("missing )")
            return inner
        if self._next_is("["):
            return self._set()
        return self._either_case({self._byte()})

    def _byte(self) -> int:
        char = self._rest.pop()
        if char == "\\":
            char = self._rest.pop()
            if char == "x":
                return int(self._rest.pop() + self._rest.pop(), 16)
        return ord(char)

    def _set(self) -> frozenset[int]:
        others = self._next_is("^")
        found: set[int] = set()
        while not self._next_is("]"):
            low = high = self._byte()
            if self._rest[-1] == "-" and self._rest[-2] != "]":
                self._rest.pop()
                high = self._byte()
            found.update(range(low, high + 1))
        chosen = self._either_case(found)
        return _ANY - chosen if others else chosen

    def _either_case(self, found: set[int]) -> frozenset[int]:
        if self._any_case:
            found = found | {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
        return frozenset(found)


@dataclass
class _Network:
    """A nondeterministic automaton: per state its free moves and its moves by byte set."""

    free: list[list[int]] = field(default_factory=list)
    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, part, start: int, backwards: bool) -> int:
        """Append a part after ``start`` and return where it ends."""
        if isinstance(part, frozenset):
            end = self.state()
            self.moves[start].append((part, end))
            return end
        if isinstance(part, _Sequence):
            for inner in part.parts[::-1] if backwards else part.parts:
                start = self.add(inner, start, backwards)
            return start
        end = self.state()
        if isinstance(part, _Choice):
            for option in part.options:
                self.free[self.add(option, self._after(start), backwards)].append(end)
            return end
        for _ in range(part.least):
            start = self.add(part.part, start, backwards)
        if part.most is None:
            self.free[start].append(end)
            self.free[self.add(part.part, end, backwards)].append(end)
            return end
        for _ in range(part.most - part.least):
            self.free[start].append(end)
            start = self.add(part.part, start, backwards)
        self.free[start].append(end)
        return end

    def _after(self, start: int) -> int:
        fresh = self.state()
        self.free[start].append(fresh)
        return fresh

    def closure(self, states: set[int]) -> frozenset[int]:
        """The states with all that free moves reach from them."""
        found, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``columns`` maps a byte to its column; ``moves[state, column]`` is the next state, from state 0 on.

    ``accepts`` holds per state one bit for each pattern that ends there.
    """

    columns: bytes
    moves: np.ndarray
    accepts: np.ndarray

    def rows(self) -> list:
        """The table for walking it in Python: each row holds the next rows by column, and last its accept bits."""
        rows: list[list] = [[] for _ in self.accepts]
        for row, targets, bits in zip(rows, self.moves.tolist(), self.accepts.tolist()):
            row += [rows[target] for target in targets]
            row.append(bits)
        return rows


def compile_patterns(patterns: list[tuple[str, bool]], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """One minimal automaton for several patterns, each given with whether letters match in either case.

    ``backwards`` reads every pattern from its end to its start; ``anywhere`` lets a match begin at any byte.
    """
    network = _Network()
    start = network.state()
    last = {}
    for number, (pattern, any_case) in enumerate(patterns):
        first = network.state()
        network.free[start].append(first)
        last[network.add(_Parser(pattern, any_case).parse(), first, backwards)] = 1 << number
    sets = sorted({allowed for moves in network.moves for allowed, _ in moves}, key=sorted)
    kinds: dict[tuple, int] = {}
    columns = bytes(kinds.setdefault(tuple(b in allowed for allowed in sets), len(kinds)) for b in range(256))
    sample = [columns.index(column) for column in range(len(kinds))]
    known = {network.closure({start}): 0}
    todo, moves = list(known), []
    for states in todo:
        leaving = [move for state in states for move in network.moves[state]]
        row = []
        for byte in sample:
            reached = {target for allowed, target in leaving if byte in allowed}
            after = network.closure(reached | {start} if anywhere else reached)
            if after not in known:
                if len(known) == MAX_STATES:
                    raise ValueError(f"the patterns need more than {MAX_STATES} states")
                known[after] = len(known)
                todo.append(after)
            row.append(known[after])
        moves.append(row)
    accepts = [sum(last.get(state, 0) for state in states) for states in todo]
    return _minimised(columns, np.array(moves), np.array(accepts))


def _minimised(columns: bytes, moves: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no text can tell apart: split by accept bits, then by successors until nothing splits."""
    block = np.unique(accepts, return_inverse=True)[1]
    while True:
        _, first, finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_index=True, return_inverse=True)
        if len(first) == block.max() + 1:
            break
        block = finer.ravel()
    # Number the blocks by their first state, so that the start stays state 0.
    order = np.argsort(np.argsort(first))
    kept = np.sort(first)
    return Automaton(columns, order[finer.ravel()][moves[kept]], accepts[kept])
