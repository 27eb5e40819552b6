"""Small in-memory SHA-256 Merkle trees that cache intermediate hash states. All digests are lowercase hex."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class ProofStep(NamedTuple):
    """One level of a Merkle proof: a node's index (``slot``) among its parent's children, and its sibling digests."""

    slot: int
    siblings: Sequence[bytes]


class ParentNode:
    """An internal node that hashes its children and caches the hash state (midstate) preceding each child."""

    __slots__ = ("children", "digest", "midstates", "steps")

    def __init__(self, children: Sequence[bytes]):
        self.children = children
        self.midstates = []
        state = hashlib.sha256()
        for child in children:
            self.midstates.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.steps = [
            ProofStep(slot, [*children[:slot], *children[slot + 1 :]])
            for slot in range(len(children))
        ]

    def digest_with(self, slot: int, replacement: bytes) -> bytes:
        """Return the digest with the child at ``slot`` replaced, without rehashing the preceding children."""
        state = self.midstates[slot].copy()
        state.update(replacement)
        for sibling in self.children[slot + 1 :]:
            state.update(sibling)
        return state.hexdigest().encode()


# The path from a node up to the root, as (ancestor, child slot) pairs.
Path = list[tuple[ParentNode, int]]


def build_parent_levels(
    digests: Sequence[bytes], fan_out: int, min_levels: int
) -> list[list[ParentNode]]:
    """Build parent levels by hashing consecutive groups of up to ``fan_out`` nodes until one node remains.

    The last block of a larger tree may reduce to one node early. That node is then hashed alone up to ``min_levels``.
    """
    levels = []
    while len(digests) > 1 or len(levels) < min_levels:
        levels.append(
            [
                ParentNode(digests[start : start + fan_out])
                for start in range(0, len(digests), fan_out)
            ]
        )
        digests = [parent.digest for parent in levels[-1]]
    return levels


def get_root_digest(digests: Sequence[bytes], levels: list[list[ParentNode]]) -> bytes:
    return levels[-1][0].digest if levels else digests[0]


def build_path_from_proof(digest: bytes, proof: Iterable[ProofStep]) -> Path:
    """Rebuild a node's ancestors from its proof. Hash states cannot be serialised between tasks, but digests can."""
    path = []
    for slot, siblings in proof:
        parent = ParentNode([*siblings[:slot], digest, *siblings[slot:]])
        path.append((parent, slot))
        digest = parent.digest
    return path


def build_leaf_paths(levels: list[list[ParentNode]], root_path: Path) -> list[Path]:
    """Return the path of each leaf under ``levels``, in order. ``root_path`` is the path of the subtree's root."""
    paths = [root_path]
    for level in reversed(levels):
        parent_paths = zip(level, paths, strict=True)
        paths = [
            [(parent, slot), *path]
            for parent, path in parent_paths
            for slot in range(len(parent.children))
        ]
    return paths


def recompute_root(digest: bytes, path: Path) -> bytes:
    """Recompute the root with ``digest`` replacing the node at the start of ``path``."""
    for parent, slot in path:
        digest = parent.digest_with(slot, digest)
    return digest
