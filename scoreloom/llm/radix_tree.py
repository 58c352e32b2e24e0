"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013).

Each node stores its children in the smallest of four layouts that fits. With path compression,
nodes exist only where keys diverge or end, and a node reads its path from any key in its subtree.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field


class SortedLayout:
    """Node4/Node16 layout: up to 4 or 16 children, with a parallel sorted array of key bytes."""

    __slots__ = ("capacity", "_bytes", "_children")

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self._bytes = bytearray()
        self._children: list[Node] = []

    def get(self, byte: int) -> "Node | None":
        """Return the child for ``byte``, or None if there is none."""
        index = self._bytes.find(byte)
        return self._children[index] if index >= 0 else None

    def adding(self, byte: int, child: "Node") -> "Layout":
        """Add a child and return the layout holding it: this one, or the next size up if full."""
        if len(self._children) == self.capacity:
            larger = SortedLayout(16) if self.capacity < 16 else IndexedLayout()
            return _copy_children(self, larger).adding(byte, child)
        index = bisect_left(self._bytes, byte)
        self._bytes.insert(index, byte)
        self._children.insert(index, child)
        return self

    def items(self) -> list[tuple[int, "Node"]]:
        """Return the ``(byte, child)`` pairs in ascending byte order."""
        return list(zip(self._bytes, self._children))


class IndexedLayout:
    """Node48 layout: up to 48 children, indexed by 256 one-byte slot numbers. Slot 0 is empty."""

    __slots__ = ("_slots", "_children")
    capacity = 48

    def __init__(self):
        self._slots = bytearray(256)
        self._children: list[Node | None] = [None]

    def get(self, byte: int) -> "Node | None":
        return self._children[self._slots[byte]]

    def adding(self, byte: int, child: "Node") -> "Layout":
        if len(self._children) > self.capacity:
            return _copy_children(self, DirectLayout()).adding(byte, child)
        self._slots[byte] = len(self._children)
        self._children.append(child)
        return self

    def items(self) -> list[tuple[int, "Node"]]:
        return [
            (byte, self._children[slot])
            for byte, slot in enumerate(self._slots)
            if slot
        ]


class DirectLayout:
    """Node256 layout: an array of children indexed directly by byte."""

    __slots__ = ("_children",)
    capacity = 256

    def __init__(self):
        self._children: list[Node | None] = [None] * self.capacity

    def get(self, byte: int) -> "Node | None":
        return self._children[byte]

    def adding(self, byte: int, child: "Node") -> "Layout":
        self._children[byte] = child
        return self

    def items(self) -> list[tuple[int, "Node"]]:
        return [(byte, child) for byte, child in enumerate(self._children) if child]


Layout = SortedLayout | IndexedLayout | DirectLayout


@dataclass(slots=True, eq=False)
class Node:
    """A node for the prefix ``key[:depth]``. ``value`` is set if a key ends at this node."""

    key: bytes
    depth: int
    value: int | None = None
    children: Layout = field(default_factory=SortedLayout)


class RadixTree:
    """Maps byte strings to integers. A key may be empty or a prefix of another key."""

    def __init__(self):
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: int) -> None:
        """Insert or update a key, creating at most two nodes."""
        node = self.root
        while node.depth < len(key):
            child = node.children.get(key[node.depth])
            if child is None:
                child = Node(key, len(key))
                node.children = node.children.adding(key[node.depth], child)
            edge = slice(node.depth, min(child.depth, len(key)))
            match_depth = node.depth + common_prefix_length(key[edge], child.key[edge])
            if match_depth < child.depth:
                suffix_node = Node(child.key, child.depth, child.value, child.children)
                child.depth, child.value = match_depth, None
                child.children = SortedLayout().adding(
                    child.key[match_depth], suffix_node
                )
            node = child
        node.value = value

    def aligned_prefixes(self, width: int) -> Iterator[tuple[int, bytes, int | None]]:
        """Yield each prefix whose length is a multiple of ``width``, in lexicographic order.

        The empty prefix comes first. Each tuple holds the output index of the parent prefix (-1 for
        none), the last ``width`` bytes, and the value if the prefix is a key. Most prefixes fall
        inside compressed paths, and nodes at unaligned depths get no entry of their own.
        """
        yield -1, b"", self.root.value
        last_index, stack = 0, [(self.root, 0, 0)]
        while stack:
            node, parent_depth, parent_index = stack.pop()
            for end in range(
                parent_depth - parent_depth % width + width, node.depth + 1, width
            ):
                value = node.value if end == node.depth else None
                yield parent_index, node.key[end - width : end], value
                parent_index = last_index = last_index + 1
            stack += [
                (child, node.depth, parent_index)
                for _, child in node.children.items()[::-1]
            ]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _copy_children(source: Layout, target: Layout) -> Layout:
    for byte, child in source.items():
        target = target.adding(byte, child)
    return target
