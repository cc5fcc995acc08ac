"""Signature trees for finding similar pairs among the small number of sets within one task.

Each node stores the bitwise OR of its sets' bitmaps and the range of their sizes. Two trees are
traversed together, and a node pair is pruned as soon as its overlap upper bound is too small.

There are two kinds of bitmap. Hashed bitmaps use a few bits per shingle, are cheap to shuffle and
filter out dissimilar pairs. Exact bitmaps assign a dedicated bit to every shingle shared by at
least two sets, so the bound for two leaves equals their actual overlap.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.blocks import Ragged


@dataclass
class Node:
    """A tree node. `member` is the index of a leaf's set, or of any set under an inner node.

    For each set, `most_shingles` bounds the number of shingles in its bitmap, and `collisions`
    bounds how far that number exceeds its count of set bits.
    """

    bitmap: int
    smallest: int
    largest: int
    most_shingles: int
    collisions: int
    member: int
    children: tuple["Node", ...] = ()
    connected: bool = False


def _make_leaf(bits: np.ndarray, size: int, num_shingles: int, member: int) -> Node:
    bitmap = int.from_bytes(bits.tobytes(), "little")
    return Node(
        bitmap,
        size,
        size,
        num_shingles,
        num_shingles - bitmap.bit_count(),
        member,
        connected=True,
    )


def build_exact_leaves(sets: Ragged) -> list[Node]:
    """Build a leaf with an exact bitmap for each set."""
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bits = sets.holding(np.cumsum(is_shared)[shingle_ids] - 1).where(
        is_shared[shingle_ids]
    )
    leaves = []
    for member, size in enumerate(sets.sizes.tolist()):
        member_bits = bits[member]
        flags = np.zeros(member_bits.max(initial=-1) + 1, bool)
        flags[member_bits] = True
        leaves.append(
            _make_leaf(
                np.packbits(flags, bitorder="little"), size, len(member_bits), member
            )
        )
    return leaves


def build_hashed_bitmaps(sets: Ragged) -> list[bytes]:
    """Build bitmaps with two to four bits per shingle. Power-of-two widths allow folding."""
    widths = 2 ** np.ceil(np.log2(np.maximum(2 * sets.sizes, 64))).astype(np.int64)
    flags = Ragged.of_sizes(np.zeros(widths.sum(), bool), widths)
    set_ids = sets.owners
    flags.values[
        flags.bounds[set_ids] + (sets.values.view(np.int64) & widths[set_ids] - 1)
    ] = True
    return [np.packbits(flags[member]).tobytes() for member in range(len(sets))]


def has_candidate_match(
    bitmaps: list[bytes], sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return a mask of the sets that may match another set, based on their hashed bitmaps."""
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    has_match = np.zeros(len(sizes), bool)

    def make_folded_leaf(member: int, width: int) -> Node:
        chunks = np.frombuffer(bitmaps[member], np.uint8).reshape(-1, width)
        size = int(sizes[member])
        return _make_leaf(np.bitwise_or.reduce(chunks), size, size, member)

    for width in set(widths.tolist()):
        eligible = (widths >= width) & (
            threshold_pct * sizes <= 100 * sizes[widths == width].max()
        )
        tree = build_tree(
            [
                make_folded_leaf(member, width)
                for member in np.flatnonzero(eligible).tolist()
            ]
        )
        roots = find_connected_components(tree, tree, threshold_pct, len(sizes))
        has_match |= np.bincount(roots)[roots] > 1
    return has_match


def build_tree(leaves: list[Node]) -> Node:
    """Build a binary tree from the leaves.

    Bits are in hash order, so sorting by bitmap acts as MinHash and makes similar sets siblings.
    """
    level = sorted(leaves, key=lambda leaf: (leaf.bitmap, leaf.smallest))
    while len(level) > 1:
        unpaired = level[-1:] if len(level) % 2 else []
        level = [*map(_make_parent, level[::2], level[1::2]), *unpaired]
    return level[0]


def _make_parent(left: Node, right: Node) -> Node:
    return Node(
        left.bitmap | right.bitmap,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max(left.most_shingles, right.most_shingles),
        max(left.collisions, right.collisions),
        left.member,
        (left, right),
    )


def similar_pairs(
    first: Node,
    second: Node,
    threshold_pct: int,
    skip: Callable[[Node, Node], bool] | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield member pairs and their overlap where Jaccard similarity reaches `threshold_pct`.
    Pass the same tree twice for a self-join. Node pairs for which `skip` is true are pruned.
    """
    stack = [(first, second)]
    while stack:
        a, b = stack.pop()
        if a is b:
            if a.children:
                left, right = a.children
                stack += [(left, right), (right, right), (left, left)]
            continue
        overlap = (a.bitmap & b.bitmap).bit_count() + min(a.collisions, b.collisions)
        overlap = min(overlap, a.most_shingles, b.most_shingles)
        min_union = max(a.smallest, overlap) + max(b.smallest, overlap) - overlap
        if 100 * overlap < threshold_pct * min_union or (skip and skip(a, b)):
            continue
        if not b.children or (
            a.children and a.largest - a.smallest > b.largest - b.smallest
        ):
            a, b = b, a
        if b.children:
            stack += [(child, a) for child in b.children]
        else:
            yield a.member, b.member, overlap


def find_connected_components(
    first: Node, second: Node, threshold_pct: int, num_members: int
) -> np.ndarray:
    """Label each member with the lowest member index in its connected component.

    Runs union-find over the similar pairs between the two trees. Nodes known to be connected are
    skipped, so the cost of a near-duplicate group is roughly linear in its size, not quadratic.
    """
    parents = list(range(num_members))

    def find_root(member: int) -> int:
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    def in_same_component(a: Node, b: Node) -> bool:
        return (
            find_root(a.member) == find_root(b.member)
            and is_connected(a)
            and is_connected(b)
        )

    def is_connected(node: Node) -> bool:
        node.connected = node.connected or in_same_component(*node.children)
        return node.connected

    for member_a, member_b, _ in similar_pairs(
        first, second, threshold_pct, in_same_component
    ):
        low, high = sorted((find_root(member_a), find_root(member_b)))
        parents[high] = low
    return np.array([find_root(member) for member in range(num_members)])
