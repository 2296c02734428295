"""A minimal deterministic automaton that scans for many regular expressions in one pass over the bytes.

The expressions are read backwards: an automaton that runs from the end of a text
to its beginning is in an accepting state exactly where a match of some rule
begins. Built by subset construction over all rules together, then minimised, it
becomes one flat transition array.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

ANY = frozenset(range(256))
_CATEGORIES = {
    op.CATEGORY_DIGIT: frozenset(b"0123456789"),
    op.CATEGORY_SPACE: frozenset(b" \t\n\r\f\v"),
    op.CATEGORY_WORD: frozenset(b for b in range(128) if chr(b).isalnum() or b == 95),
}


class _Fragments:
    """A non-deterministic automaton: byte edges and empty edges between numbered states."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[set[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append(set())
        return len(self.edges) - 1

    def add_backwards(self, tree, start: int, fold: bool) -> int:
        """Append what the parsed expression matches, last byte first; returns the end state."""
        for kind, value in reversed(list(tree)):
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN, op.ANY):
                end = self.state()
                self.edges[start].append((_bytes_of(kind, value, fold), end))
                start = end
            elif kind is op.SUBPATTERN:
                _, added, _, inner = value
                start = self.add_backwards(inner, start, fold or bool(added & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.empty[self.add_backwards(choice, start, fold)].add(end)
                start = end
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
                least, most, inner = value
                for _ in range(least):
                    start = self.add_backwards(inner, start, fold)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[start].add(loop)
                    self.empty[self.add_backwards(inner, loop, fold)].add(loop)
                    start = loop
                else:
                    end = self.state()
                    self.empty[start].add(end)
                    for _ in range(most - least):
                        start = self.add_backwards(inner, start, fold)
                        self.empty[start].add(end)
                    start = end
            else:
                raise ValueError(f"a rule may not use {kind}")
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            fresh = self.empty[todo.pop()] - found
            found |= fresh
            todo += fresh
        return frozenset(found)


def _bytes_of(kind, value, fold: bool) -> frozenset[int]:
    if kind is op.ANY:
        return ANY - {10}
    parts = [(kind, value)] if kind is not op.IN else value
    found: set[int] = set()
    negated = False
    for part, what in parts:
        if part is op.NEGATE:
            negated = True
        elif part is op.RANGE:
            found.update(range(what[0], what[1] + 1))
        elif part is op.CATEGORY:
            found |= _CATEGORIES[what]
        else:
            negated |= part is op.NOT_LITERAL
            found.add(what)
    if fold:
        found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
    return ANY - found if negated else frozenset(found)


@dataclass(frozen=True)
class Scanner:
    """``table[state + byte]`` is the next state; states from ``accepting`` on report the rules in ``rules``."""

    table: list[int]
    accepting: int
    rules: dict[int, tuple[int, ...]]

    def match_starts(self, data: bytes) -> dict[int, list[int]]:
        """Per rule, every position where a match begins, last position first."""
        found: dict[int, list[int]] = {}
        table, accepting = self.table, self.accepting
        state, place = 0, len(data)
        for byte in reversed(data):
            place -= 1
            state = table[state + byte]
            if state >= accepting:
                for rule in self.rules[state]:
                    found.setdefault(rule, []).append(place)
        return found


def compile_scanner(expressions: list[bytes]) -> Scanner:
    """Compile the expressions into one minimal backward automaton.

    Look-around, back-references and anchors are refused; so is an expression that matches nothing at all.
    """
    nfa = _Fragments()
    root = nfa.state()
    ends = {}
    for rule, expression in enumerate(expressions):
        start = nfa.state()
        nfa.empty[root].add(start)
        ends[nfa.add_backwards(parser.parse(expression), start, False)] = rule
    begin = nfa.closure({root})
    if any(state in ends for state in begin):
        raise ValueError("a rule matches the empty text")

    # Subset construction; a match may begin anywhere, so the start states stay in every subset.
    subsets, rows, todo = {begin: 0}, [], [begin]
    for subset in todo:
        targets: list[set[int]] = [set() for _ in ANY]
        for state in subset:
            for members, end in nfa.edges[state]:
                for byte in members:
                    targets[byte].add(end)
        row, known = [], {}
        for target in map(frozenset, targets):
            if target not in known:
                following = nfa.closure(set(target)) | begin
                if following not in subsets:
                    subsets[following] = len(todo)
                    todo.append(following)
                known[target] = subsets[following]
            row.append(known[target])
        rows.append(row)
    accepts = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in todo]

    # Minimisation: split groups of states until all members of a group lead to the same groups.
    group, count = accepts, len(set(accepts))
    while True:
        keys = [(group[k], *(group[t] for t in row)) for k, row in enumerate(rows)]
        numbers = {key: n for n, key in enumerate(dict.fromkeys(keys))}
        group = [numbers[key] for key in keys]
        if len(numbers) == count:
            break
        count = len(numbers)
    sample = {g: k for k, g in reversed(list(enumerate(group)))}
    order = sorted(sample, key=lambda g: (bool(accepts[sample[g]]), g != group[0], g))
    number = {g: 256 * n for n, g in enumerate(order)}
    table = [number[group[t]] for g in order for t in rows[sample[g]]]
    rules = {number[g]: accepts[sample[g]] for g in order if accepts[sample[g]]}
    return Scanner(table, min(rules), rules)
