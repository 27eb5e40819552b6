"""Build trie nodes from sorted sequences, using union-find over the common prefixes of adjacent sequences.

A *path* is a sequence of turns, each encoded in :data:`TURN_BYTES` bytes: a fingerprint followed by the size
of the turn's text. An *edge* connects two paths that are adjacent in bytewise order, and its depth is the
length of their longest common prefix (LCP). Edges are processed deepest first, and each one that merges two
components either creates a node at its depth or adds to the node that is already there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

FINGERPRINT_BYTES, SIZE_BYTES = 16, 4
TURN_BYTES = FINGERPRINT_BYTES + SIZE_BYTES

# Depth of a boundary edge to a neighbour in another task, which may be deeper than any local edge.
_UNKNOWN_DEPTH = float("inf")


class Component(NamedTuple):
    """A partially aggregated trie node at ``path``, covering the members and children found so far.

    ``n_leaves`` and ``saved_bytes`` are summed over the subtrees of these children. Components with the
    same path are merged by summing their counts.
    """

    path: bytes
    conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_bytes: int


class Branch(NamedTuple):
    """A finalized ``node``, together with the chain of single-child nodes between it and its ``parent``.

    Both are identified by the SHA-256 of their path. ``saved_bytes`` has one value for each depth after the
    parent's, up to the node's own ``depth``.
    """

    node: bytes
    parent: bytes | None
    depth: int
    conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_bytes: list[int]


def contract_components(
    components: Sequence[Component], complete: bool
) -> Iterator[Branch | Component]:
    """Merge ``components``, which must be sorted by path, and yield every branch that can be finalized.

    If ``complete`` is false, the neighbours at both ends are unknown, and an edge is deferred whenever a
    deeper edge adjacent to its components is. The remaining components are yielded too. They form the contracted
    forest, which has at most two components per depth and can be contracted again with adjacent forests.
    """
    if not components:
        return
    nodes = (
        [Component(b"", None, 0, 0, 0, 0), *components]
        if complete
        else list(components)
    )
    boundary_depth = -1 if complete else _UNKNOWN_DEPTH
    # Edge n precedes node n. A component is a contiguous range of nodes, and its leader is the first of them.
    depths = [
        boundary_depth,
        *(
            _common_prefix_turns(left.path, right.path)
            for left, right in pairwise(nodes)
        ),
        boundary_depth,
    ]
    leaders = list(range(len(nodes)))
    range_ends = list(range(1, len(nodes) + 1))

    def find(node: int) -> int:
        while leaders[node] != node:
            leaders[node] = node = leaders[leaders[node]]
        return node

    for edge in sorted(range(1, len(nodes)), key=depths.__getitem__, reverse=True):
        left, right, depth = find(edge - 1), find(edge), depths[edge]
        if max(depths[left], depths[range_ends[right]]) > depth:
            continue
        to_merge = []
        for component in (nodes[left], nodes[right]):
            if len(component.path) > depth * TURN_BYTES:
                yield (child := _finalize_branch(component, depth))
                component = _make_parent_component(
                    child, component.path[: depth * TURN_BYTES]
                )
            to_merge.append(component)
        nodes[left], leaders[right], range_ends[left] = (
            _merge_components(*to_merge),
            left,
            range_ends[right],
        )

    if complete:
        yield _finalize_branch(nodes[0], None)
    else:
        yield from (
            nodes[node] for node, leader in enumerate(leaders) if node == leader
        )


def _common_prefix_turns(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return (8 * length - diff_bits.bit_length()) // (8 * TURN_BYTES)


def _finalize_branch(node: Component, parent_depth: int | None) -> Branch:
    """Build the branch ending at ``node``, whose children must all be merged. ``parent_depth`` is None for the root."""
    path = node.path
    depth = len(node.path) // TURN_BYTES
    parent, saved_bytes = None, [node.saved_bytes]
    if parent_depth is not None:
        parent = hashlib.sha256(path[: parent_depth * TURN_BYTES]).digest()
        turn_ends = range(len(path), parent_depth * TURN_BYTES, -TURN_BYTES)
        savings = (
            (node.n_convs - 1) * int.from_bytes(path[end - SIZE_BYTES : end])
            for end in turn_ends
        )
        saved_bytes = [node.saved_bytes + total for total in accumulate(savings)][::-1]
    counts = node.conv_id, node.n_convs, node.n_children, node.n_leaves or 1
    return Branch(hashlib.sha256(path).digest(), parent, depth, *counts, saved_bytes)


def _make_parent_component(child: Branch, path: bytes) -> Component:
    return Component(
        path, child.conv_id, child.n_convs, 1, child.n_leaves, child.saved_bytes[0]
    )


def _merge_components(left: Component, right: Component) -> Component:
    min_conv_id = min(
        (
            component.conv_id
            for component in (left, right)
            if component.conv_id is not None
        ),
        default=None,
    )
    return Component(
        left.path,
        min_conv_id,
        *(a + b for a, b in zip(left[2:], right[2:], strict=True)),
    )
