"""A Patricia trie of byte strings whose terminal nodes track the smallest identifier for each string."""

from collections.abc import Iterator

import numpy as np

# Approximate Python memory overhead in bytes, for one string's nodes and for one stored identifier.
STRING_OVERHEAD = 600
IDENTIFIER_OVERHEAD = 40


class Terminal:
    """A distinct string with its ``identifiers``, the ``smallest`` non-None one, and its total number of ``copies``."""

    def __init__(self, key: bytes):
        self.key = key
        self.identifiers: list[int | None] = []
        self.smallest: int | None = None
        self.copies = 0


class _Node:
    """The node for prefix ``key[:depth]``. Edge labels reference a range of a stored string to avoid copying."""

    def __init__(self, key: bytes, depth: int, children: dict | None = None):
        self.key = key
        self.depth = depth
        self.children: dict[int, _Node] = children or {}
        self.terminal: Terminal | None = None


class PatriciaTrie:
    """A radix trie with nodes only where strings diverge or end. ``size`` is its estimated memory usage in bytes."""

    def __init__(self):
        self._root = _Node(b"", 0)
        self.size = 0

    def insert(self, key: bytes, identifier: int | None, copies: int = 1) -> None:
        """Insert a string, treating it as a duplicate only after a full byte-by-byte comparison."""
        node = self._root
        while node.depth < len(key):
            next_byte = key[node.depth]
            child = node.children.get(next_byte)
            if child is None:
                child = node.children[next_byte] = _Node(key, len(key))
            elif (
                split_depth := _first_difference(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                child = node.children[next_byte] = _Node(
                    key, split_depth, {child.key[split_depth]: child}
                )
            node = child
        if node.terminal is None:
            node.terminal = Terminal(key)
            self.size += len(key) + STRING_OVERHEAD
        terminal = node.terminal
        terminal.identifiers.append(identifier)
        terminal.copies += copies
        if identifier is not None and (
            terminal.smallest is None or identifier < terminal.smallest
        ):
            terminal.smallest = identifier
        self.size += IDENTIFIER_OVERHEAD

    def spill_before(self, max_key: bytes) -> Iterator[Terminal]:
        """Remove and yield the terminals that sort before ``max_key``, which must be the largest key inserted."""
        node = self._root
        while node.depth < len(max_key):
            next_node = node.children.pop(max_key[node.depth])
            yield from _iter_terminals(node)
            node = next_node
        self._root = _Node(max_key, 0, {max_key[0]: node}) if max_key else node
        self.size = (
            len(max_key)
            + STRING_OVERHEAD
            + IDENTIFIER_OVERHEAD * len(node.terminal.identifiers)
        )

    def spill_all(self) -> Iterator[Terminal]:
        """Clear the trie and return an iterator over the removed terminals."""
        root, self._root, self.size = self._root, _Node(b"", 0), 0
        return _iter_terminals(root)


def _iter_terminals(subtree: _Node) -> Iterator[Terminal]:
    stack = [subtree]
    while stack:
        node = stack.pop()
        stack.extend(node.children.values())
        if node.terminal:
            yield node.terminal


def _first_difference(left: bytes, right: bytes, start: int, end: int) -> int:
    """Return the first index in ``start:end`` where the strings differ or ``left`` ends, or ``end`` if there is none."""
    end = min(end, len(left))
    differs = (
        np.frombuffer(left, np.uint8)[start:end]
        != np.frombuffer(right, np.uint8)[start:end]
    )
    offset = int(differs.argmax())
    return start + offset if differs[offset] else end
