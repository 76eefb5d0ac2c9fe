"""Signature trees for set similarity joins within one task (Deppisch, 1986; Mamoulis, Cheung and Lian, 2003).

A leaf stores one set as a bitmap of its tokens. An inner node stores the bitwise OR of its children's bitmaps and the
range of their set sizes. Any two nodes thus give an upper bound on the overlap of the sets below them, and a dual-tree
traversal prunes every pair of nodes whose bound is too low.

Each token shared by at least two of the task's sets gets a dedicated bit, and all other tokens are omitted. Bitmaps
therefore have no collisions, and the bound for two leaves is their exact overlap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(slots=True)
class Node:
    """A subtree of sets, with their OR-combined ``bitmap``, their size range and the index of the ``first`` set."""

    bitmap: int
    smallest: int
    largest: int
    first: int
    children: tuple["Node", ...] = ()
    is_connected: bool = True

    def max_overlap(self, other: "Node") -> int:
        """Return an upper bound on the overlap between any set under this node and any set under ``other``."""
        return min(
            (self.bitmap & other.bitmap).bit_count(), self.largest, other.largest
        )


def _build_leaves(sets: Sequence[np.ndarray]) -> Iterator[Node]:
    """Yield one leaf per set. More frequent tokens get higher bits, so sorting by bitmap clusters similar sets."""
    _, token_indices, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    n_bits = np.count_nonzero(token_counts > 1)
    token_to_bit = np.empty(len(token_counts), np.int64)
    token_to_bit[np.argsort(token_counts, kind="stable")] = np.arange(
        n_bits - len(token_counts), n_bits
    )
    for set_index, bits in enumerate(
        np.split(
            token_to_bit[token_indices],
            np.cumsum([len(token_set) for token_set in sets[:-1]]),
        )
    ):
        mask = np.zeros(n_bits, bool)
        mask[bits[bits >= 0]] = True
        bitmap = int.from_bytes(
            np.packbits(mask, bitorder="little").tobytes(), "little"
        )
        yield Node(bitmap, len(bits), len(bits), set_index)


def _build_subtree(nodes: Sequence[Node]) -> Node:
    if len(nodes) == 1:
        return nodes[0]
    left = _build_subtree(nodes[: len(nodes) // 2])
    right = _build_subtree(nodes[len(nodes) // 2 :])
    size_range = min(left.smallest, right.smallest), max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap,
        *size_range,
        left.first,
        (left, right),
        is_connected=False
    )


def build_tree(sets: Sequence[np.ndarray]) -> Node:
    """Build a balanced signature tree from two or more non-empty arrays of distinct tokens."""
    return _build_subtree(
        sorted(_build_leaves(sets), key=lambda leaf: (leaf.bitmap, leaf.smallest))
    )


class ConnectedComponents:
    """Union-find over set indices. Sets with the same value in ``labels`` start in the same component."""

    def __init__(self, labels: Sequence[int]) -> None:
        root_by_label: dict[int, int] = {}
        self._parents = [
            root_by_label.setdefault(label, index) for index, label in enumerate(labels)
        ]

    def _root(self, node: Node) -> int:
        parents, index = self._parents, node.first
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    def _is_connected(self, node: Node) -> bool:
        node.is_connected = node.is_connected or self.covers(*node.children)
        return node.is_connected

    def covers(self, node_a: Node, node_b: Node) -> bool:
        """Return whether all sets under both nodes are in the same component."""
        return (
            self._root(node_a) == self._root(node_b)
            and self._is_connected(node_a)
            and self._is_connected(node_b)
        )

    def connect(self, node_a: Node, node_b: Node) -> None:
        """Merge the components of two leaves."""
        self._parents[self._root(node_a)] = self._root(node_b)


def find_similar_sets(
    root: Node, min_percent: int, known: ConnectedComponents | None = None
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of every pair of sets with a Jaccard similarity of at least ``min_percent``.

    With ``known``, yield only pairs that merge two components: for near duplicates, about one per set in linear time.
    """
    for child in root.children:
        yield from find_similar_sets(child, min_percent, known)
    stack = [root.children] if root.children else []
    while stack:
        node_a, node_b = stack.pop()
        overlap = node_a.max_overlap(node_b)
        min_union_size = (
            max(node_a.smallest, overlap) + max(node_b.smallest, overlap) - overlap
        )
        if 100 * overlap < min_percent * min_union_size or (
            known and known.covers(node_a, node_b)
        ):
            continue
        if node_a.children or node_b.children:
            stack += [
                (left, right)
                for left in node_a.children or (node_a,)
                for right in node_b.children or (node_b,)
            ]
            continue
        if known:
            known.connect(node_a, node_b)
        yield node_a.first, node_b.first, overlap
