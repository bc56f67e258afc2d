"""Compile many small regular expressions into one minimal automaton over bytes.

The patterns become position automata side by side, the subset construction
joins them into one deterministic automaton that looks for all of them from
every byte, and partition refinement minimises it.  The result is a transition
array over byte classes; each accepting state names the patterns that end there.

Supported: literals, escapes (``\\d``, ``\\xHH``, escaped punctuation), classes
with ranges and negation, groups, ``|``, ``?``, ``*``, ``+``, ``{m}`` and ``{m,n}``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache, cached_property

DIGITS = frozenset(b"0123456789")
ANY = frozenset(range(256))


@dataclass
class Moves:
    """Nondeterministic automaton: byte moves and silent moves by state."""

    on_bytes: list[list[tuple[frozenset, int]]] = field(default_factory=list)
    silent: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.on_bytes.append([])
        self.silent.append([])
        return len(self.silent) - 1


class Pattern:
    """A parsed pattern: nested tuples of ("set" | "seq" | "any of" | "repeat", ...)."""

    def __init__(self, text: str, ignore_case: bool = False) -> None:
        self.text, self.at, self.ignore_case = text, 0, ignore_case
        self.tree = self._choice()
        if self.at != len(text):
            raise ValueError(f"unbalanced pattern at {self.at}: {text}")

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _next(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _choice(self) -> tuple:
        options = [self._sequence()]
        while self._peek() == "|":
            self.at += 1
            options.append(self._sequence())
        return ("any of", options) if len(options) > 1 else options[0]

    def _sequence(self) -> tuple:
        parts = []
        while self._peek() not in ("", "|", ")"):
            part = self._atom()
            while self._peek() in ("?", "*", "+", "{") and self._peek():
                part = ("repeat", part, *self._bounds())
            parts.append(part)
        return ("seq", parts)

    def _bounds(self) -> tuple[int, int | None]:
        sign = self._next()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        body = self.text[self.at : self.text.index("}", self.at)]
        self.at += len(body) + 1
        low, comma, high = body.partition(",")
        return int(low), (int(high) if high else None) if comma else int(low)

    def _atom(self) -> tuple:
        char = self._next()
        if char == "(":
            inner = self._choice()
            if self._peek() != ")":
                raise ValueError(f"missing ) in {self.text}")
            self.at += 1
            return inner
        if char == "[":
            return ("set", self._class())
        return ("set", self._cased(self._escape() if char == "\\" else frozenset(char.encode())))

    def _escape(self) -> frozenset:
        char = self._next()
        if char == "d":
            return DIGITS
        if char == "x":
            self.at += 2
            return frozenset([int(self.text[self.at - 2 : self.at], 16)])
        return frozenset(char.encode())

    def _class(self) -> frozenset:
        negated = self._peek() == "^"
        self.at += negated
        found: set[int] = set()
        while (char := self._next()) != "]":
            held = self._escape() if char == "\\" else frozenset(char.encode())
            if self._peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self.at += 1
                end = self._next()
                last = min(self._escape()) if end == "\\" else ord(end)
                held = frozenset(range(min(held), last + 1))
            found |= held
        return ANY - self._cased(found) if negated else self._cased(found)

    def _cased(self, found) -> frozenset:
        if not self.ignore_case:
            return frozenset(found)
        chars = bytes(found)
        return frozenset(chars + chars.lower() + chars.upper())


def _add(moves: Moves, node: tuple, start: int) -> int:
    """Add ``node`` from state ``start``; returns the state it ends in."""
    kind, value, *bounds = node
    if kind == "set":
        end = moves.state()
        moves.on_bytes[start].append((value, end))
        return end
    if kind == "seq":
        for part in value:
            start = _add(moves, part, start)
        return start
    if kind == "any of":
        end = moves.state()
        for part in value:
            begin = moves.state()
            moves.silent[start].append(begin)
            moves.silent[_add(moves, part, begin)].append(end)
        return end
    low, high = bounds
    for _ in range(low):
        start = _add(moves, value, start)
    if high is None:
        loop = moves.state()
        moves.silent[start].append(loop)
        moves.silent[_add(moves, value, loop)].append(loop)
        return loop
    end = moves.state()
    moves.silent[start].append(end)
    for _ in range(high - low):
        start = _add(moves, value, start)
        moves.silent[start].append(end)
    return end


def reverse(node: tuple) -> tuple:
    """The pattern that matches the same texts read backwards."""
    kind, value, *bounds = node
    if kind == "set":
        return node
    if kind == "repeat":
        return (kind, reverse(value), *bounds)
    parts = [reverse(part) for part in value]
    return (kind, parts[::-1] if kind == "seq" else parts)


def shortest_end(node: tuple) -> tuple:
    """The pattern without the free repetition at its end: a search need only see where a match is first complete."""
    kind, value, *bounds = node
    if kind == "seq" and value:
        return (kind, [*value[:-1], shortest_end(value[-1])])
    if kind == "repeat" and bounds[0]:
        return (kind, value, bounds[0], bounds[0])
    return node


def _byte_classes(moves: Moves) -> tuple[bytes, list[int]]:
    """Bytes that no move tells apart share a class: (class of each byte, one byte of each class)."""
    sets = {held for state in moves.on_bytes for held, _ in state}
    kinds: dict[tuple, int] = {}
    members: list[int] = []
    table = bytearray(256)
    for byte in range(256):
        key = tuple(byte in held for held in sets)
        if key not in kinds:
            kinds[key] = len(members)
            members.append(byte)
        table[byte] = kinds[key]
    return bytes(table), members


@dataclass
class Automaton:
    """``rows[state][byte class]`` is the next state; states from ``accepting`` on end a pattern."""

    classes: bytes
    rows: list[list[int]]
    start: int
    accepting: int
    ends: dict[int, tuple[int, ...]]

    @cached_property
    def dead(self) -> int | None:
        """The state, if any, from which nothing is ever accepted."""
        return next((k for k, row in enumerate(self.rows[: self.accepting]) if set(row) == {k}), None)


def compile_patterns(trees: list[tuple], search: bool) -> Automaton:
    """One minimal automaton for all patterns; ``search`` lets a match begin at any byte."""
    moves = Moves()
    begin = moves.state()
    final: dict[int, int] = {}
    for number, tree in enumerate(trees):
        own = moves.state()
        moves.silent[begin].append(own)
        final[_add(moves, tree, own)] = number
    classes, members = _byte_classes(moves)
    kinds_of = {held: {classes[byte] for byte in held} for state in moves.on_bytes for held, _ in state}

    @cache
    def silently(state: int) -> frozenset:
        stack, seen = [state], {state}
        while stack:
            new = [s for s in moves.silent[stack.pop()] if s not in seen]
            seen.update(new)
            stack += new
        return frozenset(seen)

    @cache
    def closure(states: frozenset) -> frozenset:
        return frozenset().union(*map(silently, states))

    first = silently(begin)
    numbers, order, rows = {first: 0}, [first], []
    again = {begin} if search else set()
    for states in order:
        reached = [set(again) for _ in members]
        for held, end in (move for s in states for move in moves.on_bytes[s]):
            for kind in kinds_of[held]:
                reached[kind].add(end)
        row = []
        for target in map(closure, map(frozenset, reached)):
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row.append(numbers[target])
        rows.append(row)
    ends = [tuple(sorted({final[s] for s in states if s in final})) for states in order]
    return _minimised(classes, rows, ends)


def _minimised(classes: bytes, rows: list[list[int]], ends: list[tuple[int, ...]]) -> Automaton:
    """Merge states that accept alike after every continuation."""
    group = [sorted(set(ends)).index(e) for e in ends]
    while True:
        kinds: dict[tuple, int] = {}
        finer = [kinds.setdefault((group[s], *(group[t] for t in row)), len(kinds)) for s, row in enumerate(rows)]
        if len(kinds) == len(set(group)):
            break
        group = finer
    member = {g: s for s, g in reversed(list(enumerate(group)))}
    order = sorted(member, key=lambda g: (bool(ends[member[g]]), member[g]))
    place = {g: k for k, g in enumerate(order)}
    return Automaton(
        classes=classes,
        rows=[[place[group[t]] for t in rows[member[g]]] for g in order],
        start=place[group[0]],
        accepting=next((k for k, g in enumerate(order) if ends[member[g]]), len(order)),
        ends={k: ends[member[g]] for k, g in enumerate(order) if ends[member[g]]},
    )
