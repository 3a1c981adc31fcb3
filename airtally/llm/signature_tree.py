"""Set similarity join within a single task, using a dual-tree traversal of signature trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np


@dataclass
class Node:
    """Summary of the sets in a subtree: the OR of their bitmaps, their size range and their maximum bit count."""

    bitmap: int
    min_size: int
    max_size: int
    max_bits: int
    member: int
    children: tuple[Node, ...] = ()
    in_one_class: bool = False


class DisjointSets:
    """Union-find over the members 0, 1, ... Members with the same label start in the same component."""

    def __init__(self, labels: Sequence[int]) -> None:
        root_by_label: dict[int, int] = {}
        self._parents = [
            root_by_label.setdefault(label, member)
            for member, label in enumerate(labels)
        ]

    def find(self, member: int) -> int:
        """Return the root of the component containing ``member``."""
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def unite(self, left: int, right: int) -> None:
        """Merge the components of two members."""
        self._parents[self.find(left)] = self.find(right)

    def hold_together(self, *nodes: Node) -> bool:
        """Return whether all sets under ``nodes`` belong to the same component."""
        if len({self.find(node.member) for node in nodes}) > 1:
            return False
        for node in nodes:
            node.in_one_class = node.in_one_class or self.hold_together(*node.children)
            if not node.in_one_class:
                return False
        return True


def build_leaves(
    tokens: np.ndarray, offsets: np.ndarray, sizes: Sequence[int]
) -> list[Node]:
    """Build a leaf for each set from its full size and the tokens it may share with other sets.

    Each token shared by at least two of these sets gets its own bit, so the AND of two leaf bitmaps is their exact
    intersection. The most frequent tokens get the highest bits, so sorting by bitmap places similar sets together.
    """
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    n_bits = np.count_nonzero(counts > 1)
    bit_indices = (
        np.argsort(np.argsort(counts, kind="stable")) - (len(counts) - n_bits)
    )[codes]
    leaves = []
    for member, ((start, stop), size) in enumerate(
        zip(pairwise(offsets.tolist()), sizes, strict=True)
    ):
        member_bits = bit_indices[start:stop]
        flags = np.zeros(n_bits, bool)
        flags[member_bits[member_bits >= 0]] = True
        bitmap = int.from_bytes(
            np.packbits(flags, bitorder="little").tobytes(), "little"
        )
        leaves.append(Node(bitmap, size, size, bitmap.bit_count(), member))
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced binary tree from one or more leaves."""
    level = sorted(leaves, key=lambda leaf: leaf.bitmap)
    while len(level) > 1:
        parents = [
            _merge_nodes(left, right) for left, right in zip(level[::2], level[1::2])
        ]
        level = parents + level[2 * len(parents) :]
    return level[0]


def find_similar_pairs(
    left_tree: Node, right_tree: Node, threshold: Fraction, known: DisjointSets | None
) -> Iterator[tuple[int, int]]:
    """Yield pairs of members, one from each tree, whose Jaccard similarity is at least ``threshold``.

    A self-join yields each pair once. A node pair is pruned if the upper bound on its overlap is too small, or if all
    of its sets are already in the same ``known`` component. A caller that unions pairs as they are yielded therefore
    processes near-duplicates in linear time.
    """
    stack = [(left_tree, right_tree)]
    while stack:
        left, right = stack.pop()
        if not _may_reach(left, right, threshold) or (
            known and known.hold_together(left, right)
        ):
            continue
        if left is right:
            if left.children:
                first, second = left.children
                stack += [(first, second), (second, second), (first, first)]
        elif left.children or right.children:
            stack += [
                (a, b)
                for a in left.children or [left]
                for b in right.children or [right]
            ]
        else:
            yield left.member, right.member


def _may_reach(left: Node, right: Node, threshold: Fraction) -> bool:
    """Return whether the upper bound on Jaccard similarity meets ``threshold``. The check is exact for two leaves."""
    numerator, denominator = threshold.as_integer_ratio()
    if denominator * min(left.max_size, right.max_size) < numerator * max(
        left.min_size, right.min_size
    ):
        return False
    max_overlap = min(
        left.max_bits, right.max_bits, (left.bitmap & right.bitmap).bit_count()
    )
    return denominator * max_overlap >= numerator * (
        left.min_size + right.min_size - max_overlap
    )


def _merge_nodes(left: Node, right: Node) -> Node:
    return Node(
        bitmap=left.bitmap | right.bitmap,
        min_size=min(left.min_size, right.min_size),
        max_size=max(left.max_size, right.max_size),
        max_bits=max(left.max_bits, right.max_bits),
        member=left.member,
        children=(left, right),
    )
