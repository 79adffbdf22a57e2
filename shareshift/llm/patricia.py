"""A compressed radix (Patricia) trie over byte strings that frees memory by spilling one subtree at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BYTES_PER_KEY = 400


class _Node:
    """A trie node. ``label`` is the compressed incoming edge, and ``count`` is 0 unless a key ends here."""

    __slots__ = ("label", "children", "least", "count")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children = {}
        self.least = None
        self.count = 0


class PatriciaTrie:
    """Maps each distinct key to its minimum inserted value and its occurrence count."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self._subtree_bytes: dict[bytes, int] = {}
        self.bytes_held = 0

    def insert(self, key: bytes, value: tuple, count: int = 1) -> None:
        node, pos = self._root, 0
        while pos < len(key):
            child = node.children.get(key[pos])
            if child is None:
                child = node.children[key[pos]] = _Node(key[pos:])
            elif not key.startswith(child.label, pos):
                child = node.children[key[pos]] = _split_node(
                    child, _common_prefix_length(child.label, memoryview(key)[pos:])
                )
            node, pos = child, pos + len(child.label)
        if not node.count:
            self._subtree_bytes[key[:1]] = (
                self._subtree_bytes.get(key[:1], 0) + len(key) + BYTES_PER_KEY
            )
            self.bytes_held += len(key) + BYTES_PER_KEY
        node.least = min(node.least, value) if node.count else value
        node.count += count

    def spill(self, target_bytes: int = 0) -> Iterator[tuple[bytes, tuple, int]]:
        """Evict subtrees, largest first, and yield their entries until at most ``target_bytes`` remain."""
        while self.bytes_held > target_bytes:
            subtree_key = max(self._subtree_bytes, key=self._subtree_bytes.get)
            self.bytes_held -= self._subtree_bytes.pop(subtree_key)
            if not subtree_key:
                yield b"", self._root.least, self._root.count
                self._root.count = 0
                continue
            stack = [(b"", self._root.children.pop(subtree_key[0]))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                if node.count:
                    yield key, node.least, node.count
                stack += [(key, child) for child in node.children.values()]


def _split_node(node: _Node, size: int) -> _Node:
    """Move the first ``size`` bytes of ``node``'s label to a new parent node and return the parent."""
    parent = _Node(node.label[:size])
    node.label = node.label[size:]
    parent.children[node.label[0]] = node
    return parent


def _common_prefix_length(first: bytes, second: memoryview) -> int:
    size = min(len(first), len(second))
    mismatches = np.frombuffer(first, np.uint8, size) != np.frombuffer(
        second, np.uint8, size
    )
    return int(mismatches.argmax()) if mismatches.any() else size
