"""Sparse TF-IDF vectors of character n-grams, and spherical k-means clustering of those vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ODD_CONSTANT = np.uint32(0x9E3779B1)

# Chunk size in code points. A text's n-grams use about 60 times its size in memory, so they are built in chunks.
_STRETCH = 2**16


class SparseVector(NamedTuple):
    """A sparse vector, stored as the distinct indices (``slots``) and ``values`` of its non-zero entries."""

    slots: np.ndarray
    values: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity with each column of ``centroids``. All vectors must be L2-normalised."""
        return self.values @ centroids.take(self.slots, axis=0)


@dataclass(frozen=True)
class NgramFeatureSpace:
    """Feature hashing of n-grams of 1 to ``longest`` code points into ``2 ** slot_bits`` dimensions."""

    longest: int = 4
    slot_bits: int = 17

    @property
    def size(self) -> int:
        return 2**self.slot_bits

    def counts(self, texts: pa.Array) -> Iterator[SparseVector]:
        """Yield the n-gram counts of each full text. A null text yields an empty vector."""
        for text in texts.to_pylist():
            if len(text or "") <= _STRETCH:
                yield SparseVector(
                    *np.unique(self._slots(text or "", 0), return_counts=True)
                )
            else:
                chunk_indices = (
                    self._slots(text, start) for start in range(0, len(text), _STRETCH)
                )
                totals = sum(
                    np.bincount(indices, minlength=self.size)
                    for indices in chunk_indices
                )
                yield SparseVector(np.flatnonzero(totals), totals[totals > 0])

    def unit_vectors(self, texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
        """Yield L2-normalised TF-IDF vectors, weighting each n-gram by ``(1 + ln count) * idf``.

        Sublinear term frequency scaling dampens the effect of repetitive text.
        """
        for indices, counts in self.counts(texts):
            values = (1 + np.log(counts, dtype=np.float32)) * idf.take(indices)
            yield SparseVector(indices, values / (np.linalg.norm(values) or 1))

    def _slots(self, text: str, start: int) -> np.ndarray:
        """Return the feature index of each n-gram that begins in the chunk at ``start``, even if it ends beyond it."""
        code_points = np.frombuffer(
            text[start : start + _STRETCH + self.longest - 1].encode("utf-32-le"),
            np.uint32,
        )
        ngram_hashes = [code_points * _ODD_CONSTANT]
        for offset in range(1, self.longest):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _ODD_CONSTANT
            )
        return np.concatenate(
            [hashes[:_STRETCH] for hashes in ngram_hashes]
        ) >> np.uint32(32 - self.slot_bits)


def cluster(
    vectors: Sequence[SparseVector], num_clusters: int, size: int
) -> np.ndarray:
    """Run spherical k-means, returning up to ``num_clusters`` unit centroids as the columns of a ``size``-row matrix.

    Clusters are initialised by sorting the vectors from least to most similar to the global mean and
    splitting them into equal-sized groups. Random initialisation would waste clusters on individual
    outliers. Iteration stops when the total cosine similarity no longer improves.
    """

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        _, assignments = np.unique(assignments, return_inverse=True)
        sums = np.zeros((size, assignments.max() + 1), np.float32)
        for (indices, values), cluster_id in zip(vectors, assignments, strict=True):
            sums[indices, cluster_id] += values
        return sums / np.linalg.norm(sums, axis=0)

    def compute_similarities(centroids: np.ndarray) -> np.ndarray:
        return np.array([vector.cosines(centroids) for vector in vectors])

    similarity_to_mean = compute_similarities(
        compute_centroids(np.zeros(len(vectors), int))
    )[:, 0]
    centroids, best_score = (
        compute_centroids(
            similarity_to_mean.argsort(kind="stable").argsort()
            * num_clusters
            // len(vectors)
        ),
        0.0,
    )
    while (
        score := (similarities := compute_similarities(centroids))
        .max(axis=1)
        .sum(dtype=float)
    ) > best_score:
        centroids, best_score = compute_centroids(similarities.argmax(axis=1)), score
    return centroids
