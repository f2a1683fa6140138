"""An adaptive radix tree over byte strings: nodes grow with their number of children, and paths
without branches are kept as one piece."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

#: Children up to which a node keeps sorted branch bytes, and up to which an index of one byte each.
SORTED, INDEXED = 16, 48
_FREE = 255


class Node:
    """``path`` leads here from the parent, branch byte included; ``entry`` is the number of the key
    that ends here, or None."""

    __slots__ = ("path", "entry", "branches", "children")

    def __init__(self, path: bytes, entry: int | None = None):
        self.path, self.entry = path, entry
        self.branches: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.branches is None:
            return self.children[byte]
        if len(self.branches) == 256:
            at = self.branches[byte]
            return None if at == _FREE else self.children[at]
        at = bisect_left(self.branches, byte)
        return self.children[at] if at < len(self.branches) and self.branches[at] == byte else None

    def put(self, node: Node) -> None:
        """Add a child, or put it in the place of the one with the same branch byte."""
        byte = node.path[0]
        if self.branches is None:
            self.children[byte] = node
        elif len(self.branches) == 256:
            if self.branches[byte] != _FREE:
                self.children[self.branches[byte]] = node
            elif len(self.children) < INDEXED:
                self.branches[byte] = len(self.children)
                self.children.append(node)
            else:
                self.children = [None if at == _FREE else self.children[at] for at in self.branches]
                self.branches = None
                self.children[byte] = node
        else:
            at = bisect_left(self.branches, byte)
            if at < len(self.branches) and self.branches[at] == byte:
                self.children[at] = node
            elif len(self.branches) < SORTED:
                self.branches.insert(at, byte)
                self.children.insert(at, node)
            else:
                index = bytearray([_FREE]) * 256
                for place, branch in enumerate(self.branches):
                    index[branch] = place
                self.branches = index
                self.put(node)

    def in_order(self) -> Iterator[Node]:
        if self.branches is not None and len(self.branches) == 256:
            return (self.children[at] for at in self.branches if at != _FREE)
        return (node for node in self.children if node is not None)


def common(a: bytes, b: bytes) -> int:
    """How many bytes two strings begin with in common."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def insert(root: Node, key: bytes, entry: int) -> None:
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(Node(key[at:], entry))
            return
        if not key.startswith(below.path, at):
            shared = common(below.path, key[at : at + len(below.path)])
            upper = Node(below.path[:shared])
            below.path = below.path[shared:]
            upper.put(below)
            node.put(upper)
            below = upper
        node, at = below, at + len(below.path)
    node.entry = entry
