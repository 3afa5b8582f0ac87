"""A compressed radix trie (Patricia trie) over byte strings with an owner per string."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

#: Bytes that a node takes besides its label, roughly.
NODE_BYTES = 300


@dataclass(slots=True)
class Tally:
    """What is known of one string: the smallest rank seen, rows with that rank, and all rows."""

    rank: tuple
    first_rows: int
    rows: int

    def add(self, other: Tally) -> None:
        if other.rank == self.rank:
            self.first_rows += other.first_rows
        elif other.rank < self.rank:
            self.rank, self.first_rows = other.rank, other.first_rows
        self.rows += other.rows


@dataclass(slots=True)
class _Node:
    label: bytes
    tally: Tally | None = None
    children: dict[int, _Node] = field(default_factory=dict)


class RadixTrie:
    """Strings with a tally each.  Above ``budget`` bytes, ``overflow`` gives up the largest subtree."""

    def __init__(self, budget: int) -> None:
        self.budget = budget
        self.root = _Node(b"")
        self.sizes: dict[int, int] = {}

    def insert(self, key: bytes, tally: Tally) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.sizes[key[0]] = self.sizes.get(key[0], 0) + len(key) - at + NODE_BYTES
            elif not key.startswith(child.label, at):
                child = node.children[key[at]] = self._split(child, key, at)
                self.sizes[key[0]] += NODE_BYTES
            node, at = child, at + len(child.label)
        if node.tally is None:
            node.tally = tally
        else:
            node.tally.add(tally)

    @staticmethod
    def _split(child: _Node, key: bytes, at: int) -> _Node:
        """Put a node above ``child`` for what its label shares with ``key`` from ``at``."""
        low, high = 1, len(child.label) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if key.startswith(child.label[:middle], at):
                low = middle
            else:
                high = middle - 1
        above = _Node(child.label[:low])
        child.label = child.label[low:]
        above.children[child.label[0]] = child
        return above

    def overflow(self) -> Iterator[tuple[bytes, Tally]]:
        """Remove and yield the largest subtrees until the rest fits the budget."""
        while sum(self.sizes.values()) > self.budget:
            largest = max(self.sizes, key=self.sizes.get)
            del self.sizes[largest]
            yield from self._strings(self.root.children.pop(largest))

    def drain(self) -> Iterator[tuple[bytes, Tally]]:
        """Remove and yield all strings."""
        root, self.root, self.sizes = self.root, _Node(b""), {}
        yield from self._strings(root)

    @staticmethod
    def _strings(top: _Node) -> Iterator[tuple[bytes, Tally]]:
        waiting = [(top, b"")]
        while waiting:
            node, before = waiting.pop()
            key = before + node.label
            if node.tally is not None:
                yield key, node.tally
            waiting += [(child, key) for child in node.children.values()]
