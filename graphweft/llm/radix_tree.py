"""An adaptive radix tree over byte strings.

See Leis, Kemper and Neumann, "The adaptive radix tree: ARTful indexing for main-memory databases" (ICDE
2013). A node branches on one byte and grows into a larger layout as it gains children. Paths are
compressed: a node exists only where keys diverge or a key ends.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class Node:
    """Represents the first `depth` bytes of `key`; `values` holds the values of the keys that end here."""

    __slots__ = ("key", "depth", "children", "values")

    def __init__(self, key: bytes, depth: int):
        self.key, self.depth = key, depth
        self.children: Layout16 | Layout48 | Layout256 = Layout4()
        self.values: list[Any] = []

    def link(self, child: "Node") -> None:
        """Attach `child` under its next key byte, replacing any existing child for that byte."""
        byte = child.key[self.depth]
        if self.children.is_full() and self.children.get(byte) is None:
            larger_layout = self.children.next_layout()
            for existing_child in self.children.nodes():
                larger_layout.put(existing_child.key[self.depth], existing_child)
            self.children = larger_layout
        self.children.put(byte, child)


class Layout256:
    """Stores children in an array indexed directly by key byte."""

    def __init__(self) -> None:
        self._nodes: list[Node | None] = [None] * 256

    def is_full(self) -> bool:
        return False

    def get(self, byte: int) -> Node | None:
        return self._nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        self._nodes[byte] = node

    def nodes(self) -> list[Node]:
        return list(filter(None, self._nodes))


class Layout48:
    """Maps each key byte to a child slot index, where slot 0 means no child."""

    next_layout = Layout256

    def __init__(self) -> None:
        self._slots = bytearray(256)
        self._nodes: list[Node | None] = [None]

    def is_full(self) -> bool:
        return len(self._nodes) > 48

    def get(self, byte: int) -> Node | None:
        return self._nodes[self._slots[byte]]

    def put(self, byte: int, node: Node) -> None:
        if not self._slots[byte]:
            self._slots[byte] = len(self._nodes)
            self._nodes.append(None)
        self._nodes[self._slots[byte]] = node

    def nodes(self) -> list[Node]:
        return [self._nodes[slot] for slot in self._slots if slot]


class Layout16:
    """Stores sorted key bytes and their children in parallel arrays."""

    __slots__ = ("_bytes", "_nodes")
    capacity, next_layout = 16, Layout48

    def __init__(self) -> None:
        self._bytes = bytearray()
        self._nodes: list[Node | None] = [None] * self.capacity

    def is_full(self) -> bool:
        return len(self._bytes) == self.capacity

    def get(self, byte: int) -> Node | None:
        slot = self._bytes.find(byte)
        return self._nodes[slot] if slot >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        slot = bisect_left(self._bytes, byte)
        if byte not in self._bytes:
            self._bytes.insert(slot, byte)
            self._nodes[slot + 1 :] = self._nodes[slot:-1]
        self._nodes[slot] = node

    def nodes(self) -> list[Node]:
        return self._nodes[: len(self._bytes)]


class Layout4(Layout16):
    """The smallest layout, which every node starts with."""

    __slots__ = ()
    capacity, next_layout = 4, Layout16


class RadixTree:
    """Maps byte strings to lists of values. One key may be a prefix of another."""

    def __init__(self) -> None:
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: Any) -> None:
        node = self.root
        while node.depth < len(key):
            child = node.children.get(key[node.depth])
            if child is None:
                child = Node(key, len(key))
                node.link(child)
            elif (
                common_prefix_len := find_first_mismatch(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                split_node = Node(child.key, common_prefix_len)
                split_node.link(child)
                node.link(split_node)
                child = split_node
            node = child
        node.values.append(value)

    def top_down(self) -> Iterator[tuple[Node | None, Node]]:
        """Yield all (parent, node) pairs in pre-order, sorted by key. Iterative, so tree depth is not limited."""
        stack: list[tuple[Node | None, Node]] = [(None, self.root)]
        while stack:
            parent, node = stack.pop()
            yield parent, node
            stack += [(node, child) for child in reversed(node.children.nodes())]


def find_first_mismatch(key: bytes, other_key: bytes, start: int, stop: int) -> int:
    """Return the first index from `start` where `key` ends or differs from `other_key`, or `stop` if there is none."""
    stop = min(stop, len(key))
    diff_bits = int.from_bytes(key[start:stop]) ^ int.from_bytes(other_key[start:stop])
    return stop - (diff_bits.bit_length() + 7) // 8
