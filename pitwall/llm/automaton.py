"""Regular expressions over bytes, compiled to minimal deterministic automata.

The patterns are ASCII: literals, ``\\x20`` and other escapes, classes, groups, ``|``, and
the repeats ``? * + {m} {m,} {m,n}``. An automaton is a table of rows, one per state; a row
holds the next row for each class of bytes that no pattern tells apart, and last a bit
mask of the patterns that accept in that state. Rows refer to each other directly, so a
scan is one ``row[byte_class]`` per byte.
"""

from __future__ import annotations

import re
from collections import defaultdict

_REPEAT = re.compile(r"\{(\d+)(,?)(\d*)\}")


class _Parser:
    """Pattern text -> nested tuples: set, cat, alt, rep."""

    def __init__(self, pattern: str, either_case: bool):
        self.text, self.at, self.either_case = pattern, 0, either_case

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def parse(self):
        tree = self.alternatives()
        if self.at != len(self.text):
            raise ValueError(f"unexpected {self.peek()!r} at {self.at} in {self.text!r}")
        return tree

    def alternatives(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.at += 1
            options.append(self.sequence())
        return ("alt", options)

    def sequence(self):
        items = []
        while self.peek() not in ("", "|", ")"):
            item = self.atom()
            while (mark := self.peek()) and mark in "?*+{":
                if mark == "{":
                    found = _REPEAT.match(self.text, self.at)
                    low = int(found[1])
                    high = int(found[3]) if found[3] else (None if found[2] else low)
                    self.at = found.end()
                else:
                    low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
                    self.at += 1
                item = ("rep", item, low, high)
            items.append(item)
        return ("cat", items)

    def atom(self):
        if self.peek() == "(":
            self.at += 1
            inner = self.alternatives()
            self.at += 1
            return inner
        if self.peek() == "[":
            self.at += 1
            members: set[int] = set()
            while self.peek() != "]":
                low = high = self.byte()
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.at += 1
                    high = self.byte()
                members.update(range(low, high + 1))
            self.at += 1
            return self.bytes(members)
        return self.bytes({self.byte()})

    def byte(self) -> int:
        char = self.text[self.at]
        self.at += 1
        if char == "\\":
            char = self.text[self.at]
            self.at += 1
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        return ord(char)

    def bytes(self, members: set[int]):
        if self.either_case:
            members = {ord(c) for b in members for c in (chr(b).lower(), chr(b).upper())}
        return ("set", frozenset(members))


def parse(pattern: str, either_case: bool = False):
    return _Parser(pattern, either_case).parse()


def mirrored(tree):
    """The tree of the same language read from right to left."""
    kind = tree[0]
    if kind == "cat":
        return ("cat", [mirrored(x) for x in reversed(tree[1])])
    if kind == "alt":
        return ("alt", [mirrored(x) for x in tree[1]])
    if kind == "rep":
        return ("rep", mirrored(tree[1]), *tree[2:])
    return tree


class _Nfa:
    def __init__(self):
        self.free: list[list[int]] = []
        self.reads: dict[int, tuple[frozenset, int]] = {}

    def state(self) -> int:
        self.free.append([])
        return len(self.free) - 1

    def add(self, tree, start: int) -> int:
        """Adds the tree from ``start`` on; returns the state after it."""
        kind = tree[0]
        if kind == "set":
            begin, end = self.state(), self.state()
            self.free[start].append(begin)
            self.reads[begin] = (tree[1], end)
            return end
        if kind == "cat":
            for item in tree[1]:
                start = self.add(item, start)
            return start
        if kind == "alt":
            end = self.state()
            for option in tree[1]:
                self.free[self.add(option, start)].append(end)
            return end
        _, item, low, high = tree
        for _ in range(low):
            start = self.add(item, start)
        end = self.state()
        if high is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(item, loop)].append(loop)
            self.free[loop].append(end)
            return end
        self.free[start].append(end)
        for _ in range(high - low):
            start = self.add(item, start)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)


class Automaton:
    """The minimal automaton of several trees; pattern i sets bit i of a row's last field.

    With ``anywhere`` a pattern may begin at any byte, so a state accepts where some match
    ends; otherwise patterns begin at the first byte only.
    """

    def __init__(self, trees: list, anywhere: bool):
        nfa = _Nfa()
        root = nfa.state()
        ends = {nfa.add(tree, root): 1 << i for i, tree in enumerate(trees)}
        groups = defaultdict(list)
        sets = sorted({s for s, _ in nfa.reads.values()}, key=sorted)
        for byte in range(256):
            groups[tuple(byte in s for s in sets)].append(byte)
        samples = [members[0] for members in groups.values()]
        self.classes = bytes(next(i for i, m in enumerate(groups.values()) if b in m) for b in range(256))

        first = nfa.closure([root])
        number, table, masks = {first: 0}, [], []
        todo = [first]
        for states in todo:                                   # grows while it is read
            masks.append(sum({ends[s] for s in states if s in ends}))
            row = []
            for byte in samples:
                after = {nfa.reads[s][1] for s in states if s in nfa.reads and byte in nfa.reads[s][0]}
                target = nfa.closure(after | ({root} if anywhere else set()))
                if target not in number:
                    number[target] = len(number)
                    todo.append(target)
                row.append(number[target])
            table.append(row)

        block, count = masks, len(set(masks))
        while True:                                           # refine until no block splits
            signs: dict[tuple, int] = {}
            block = [signs.setdefault((block[s], *(block[t] for t in table[s])), len(signs))
                     for s in range(len(table))]
            if len(signs) == count:
                break
            count = len(signs)
        self.rows: list[list] = [[] for _ in range(count)]
        for state, b in enumerate(block):
            if not self.rows[b]:
                self.rows[b].extend([self.rows[block[t]] for t in table[state]] + [masks[state]])
        self.start = self.rows[block[0]]

    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that begins at ``at``; -1 if there is none."""
        row, classes, end = self.start, self.classes, -1
        if row[-1]:
            end = at
        for i in range(at, len(data)):
            row = row[classes[data[i]]]
            if row[-1]:
                end = i + 1
            elif row is row[0] and all(x is row for x in row[:-1]):
                break                                         # no way out: nothing can match any more
        return end
