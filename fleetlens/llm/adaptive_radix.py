"""An adaptive radix tree of byte strings (Leis, Kemper and Neumann, 2013).

Each node branches on one byte and stores its children in the smallest of four layouts that fits: sorted
lists of 4 or 16, an index into 48 slots, or a direct 256-slot array. Path compression stores non-branching
bytes in the ``path`` of the node below them.
"""

from bisect import bisect
from collections.abc import Iterator


class Node4:
    """Layout for up to 4 children, sorted by key byte."""

    __slots__ = ("_children", "_labels")
    capacity = 4

    def __init__(self):
        self._labels, self._children = bytearray(), []

    def __len__(self) -> int:
        return len(self._children)

    def get(self, label: int) -> "Node | None":
        index = self._labels.find(label)
        return self._children[index] if index >= 0 else None

    def add(self, label: int, child: "Node") -> None:
        index = bisect(self._labels, label)
        self._labels.insert(index, label)
        self._children.insert(index, child)

    def in_order(self) -> list["Node"]:
        return self._children


class Node16(Node4):
    """Layout for up to 16 children, sorted by key byte."""

    __slots__ = ()
    capacity = 16


class Node48:
    """Layout for up to 48 children in insertion order, with a 1-based child index for each key byte."""

    __slots__ = ("_children", "_places")
    capacity = 48

    def __init__(self):
        self._places, self._children = bytearray(256), []

    def __len__(self) -> int:
        return len(self._children)

    def get(self, label: int) -> "Node | None":
        return self._children[self._places[label] - 1] if self._places[label] else None

    def add(self, label: int, child: "Node") -> None:
        self._children.append(child)
        self._places[label] = len(self._children)

    def in_order(self) -> list["Node"]:
        return [self._children[index - 1] for index in self._places if index]


class Node256:
    """Layout for up to 256 children, indexed directly by key byte."""

    __slots__ = ("_slots",)
    capacity = 256

    def __init__(self):
        self._slots = [None] * self.capacity

    def __len__(self) -> int:
        return self.capacity - self._slots.count(None)

    def get(self, label: int) -> "Node | None":
        return self._slots[label]

    def add(self, label: int, child: "Node") -> None:
        self._slots[label] = child

    def in_order(self) -> list["Node"]:
        return [child for child in self._slots if child is not None]


NEXT_LAYOUT = {Node4: Node16, Node16: Node48, Node48: Node256}


class Node:
    """Tree node, indexed by the first byte of its ``path`` from the parent. Has a ``value`` if a key ends here."""

    __slots__ = ("children", "path", "value")

    def __init__(self, path: bytes, value: object = None):
        self.path = path
        self.value = value
        self.children = Node4()

    def adopt(self, child: "Node") -> None:
        """Add a child, growing to the next layout if the current one is full."""
        if len(self.children) == self.children.capacity:
            siblings, self.children = (
                self.children.in_order(),
                NEXT_LAYOUT[type(self.children)](),
            )
            for sibling in siblings:
                self.children.add(sibling.path[0], sibling)
        self.children.add(child.path[0], child)

    def split(self, prefix_length: int) -> None:
        """Split the path at ``prefix_length``, moving the suffix, value and children to a single new child."""
        suffix_node = Node(self.path[prefix_length:], self.value)
        suffix_node.children, self.children = self.children, suffix_node.children
        self.path, self.value = self.path[:prefix_length], None
        self.adopt(suffix_node)


class AdaptiveRadixTree:
    """A map from byte strings to non-None values. Keys may be prefixes of other keys."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        """Insert a key or overwrite its existing value."""
        node, offset = self.root, 0
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                node.adopt(child := Node(key[offset:]))
            elif not key.startswith(child.path, offset):
                child.split(
                    common_prefix_length(
                        child.path, key[offset : offset + len(child.path)]
                    )
                )
            node, offset = child, offset + len(child.path)
        node.value = value

    def aligned_prefixes(self, width: int) -> Iterator[tuple[int, bytes, object]]:
        """Yield every prefix aligned to ``width``-byte symbols in byte order, starting with the empty prefix.

        Each item is (symbol count, last symbol, value), where the value is None unless the prefix is a key.
        Branches inside a symbol yield nothing, and a compressed path may yield several prefixes.
        """
        yield 0, b"", self.root.value
        stack = [(self.root, b"", 0)]
        while stack:
            node, partial_symbol, depth = stack.pop()
            path = partial_symbol + node.path
            for end in range(width, len(path) + 1, width):
                depth += 1
                yield depth, path[end - width : end], (
                    node.value if end == len(path) else None
                )
            partial_symbol = path[len(path) - len(path) % width :]
            stack.extend(
                (child, partial_symbol, depth)
                for child in reversed(node.children.in_order())
            )


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
