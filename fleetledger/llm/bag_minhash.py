"""Word-shingle multisets (bags) and their BagMinHash signatures.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018. The probability that two
signatures match in a given component equals the weighted Jaccard similarity of their bags.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetledger.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    counts_to_offsets,
    hash_ngrams,
    ragged_indices,
    random_bits,
    splitmix64,
    hash_words,
)

# Target number of points per step. When few Poisson processes remain active, each samples several points.
_POINTS_PER_STEP = 2**14
_MAX_POINTS_PER_PROCESS = 256


@dataclass(frozen=True)
class ShingleBags:
    """Shingle hashes for a batch of texts, including duplicates.

    The hashes of text ``t`` are ``shingles[bounds[t]:bounds[t + 1]]``, in sorted order.
    """

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleBags:
        """Build one bag per text. Texts that are empty or shorter than a shingle produce a single shingle."""
        tokens = TokenizedTexts.of(texts)
        token_ids, vocabulary = tokens.numbered()
        padded_offsets = tokens.bounds + shingle_words * np.arange(len(tokens.bounds))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        rows, positions = ragged_indices(tokens.counts)
        padded[padded_offsets[rows] + positions] = hash_words(vocabulary)[token_ids]

        sizes = np.maximum(tokens.counts - shingle_words + 1, 1)
        rows, positions = ragged_indices(sizes)
        shingles = hash_ngrams(padded, shingle_words)[padded_offsets[rows] + positions]
        offsets = counts_to_offsets(sizes)
        for start, stop in pairwise(offsets):
            shingles[start:stop].sort()
        return cls(shingles, offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and count of each distinct shingle in each text."""
        is_run_start = np.append(True, self.shingles[1:] != self.shingles[:-1])
        is_run_start[self.bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        text_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)[run_starts]
        return (
            text_indices,
            self.shingles[run_starts],
            np.diff(run_starts, append=len(is_run_start)),
        )

    def occurrences(self) -> np.ndarray:
        """Hash each (shingle, occurrence number) pair, reducing multiset intersection to set intersection."""
        return random_bits(self.shingles, ragged_indices(self.weighted()[2])[1])

    def parities(self) -> pa.Array:
        """Return a parity sketch per bag, in which each shingle occurrence flips one bit.

        The sketch size is a power of two, with two to four bits per shingle and at least 64 bits.
        """
        uint64_counts = 1 << np.frexp((self.sizes - 1) // 32)[1].astype(np.int64)
        offsets = counts_to_offsets(uint64_counts)
        text_indices = ragged_indices(self.sizes)[0]
        bit_indices = 64 * offsets[text_indices] + (
            self.occurrences().view(np.int64) & (64 * uint64_counts[text_indices] - 1)
        )
        sketches = np.packbits(
            np.bincount(bit_indices, minlength=64 * offsets[-1]) & 1, bitorder="little"
        )
        return to_binary_array(sketches, 8 * offsets).cast(pa.binary())


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Return the row-wise weighted Jaccard similarity: sum of minimum shingle counts over sum of maximum counts."""
    pairs = zip(
        *(np.split(bags.occurrences(), bags.bounds[1:-1]) for bags in (left, right)),
        strict=True,
    )
    intersection_sizes = np.array(
        [len(np.intersect1d(one, other, assume_unique=True)) for one, other in pairs]
    )
    return intersection_sizes / (left.sizes + right.sizes - intersection_sizes)


def least_difference(one: bytes, other: bytes) -> int:
    """Return a lower bound on the number of shingles in which two bags differ.

    The bound is the Hamming distance between their :meth:`ShingleBags.parities` sketches. The longer
    sketch is XOR-folded to the size of the shorter, which is equivalent to building it with fewer bits.
    """
    combined = one + other
    width = min(len(one), len(other))
    diff_bits = 0
    for start in range(0, len(combined), width):
        diff_bits ^= int.from_bytes(combined[start : start + width])
    return diff_bits.bit_count()


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``num_components`` hashes for each bag, one per row.

    Weights are counts, so integer levels discretise them exactly. Each shingle has a unit-rate Poisson
    process per weight level, and a bag uses the levels up to that shingle's weight. Every point is
    assigned to a random component, and each component keeps its earliest point.

    Levels are not simulated individually. They form a binary hierarchy over the ranges (0, 1],
    (1, 2], (2, 4], ..., each simulated as one process with the combined rate of its levels. A point's
    level is chosen with one random bit per bisection. Points arrive in ascending order, so a process
    stops once it passes the latest point in its bag's signature; in a long text most stop after one point.
    """
    text_indices, shingles, weights = bags.weighted()
    shingle_indices, tiers = ragged_indices(np.frexp(weights - 1)[1] + 1)
    lower_bounds = (1 << tiers) >> 1
    text_indices, seeds, used_levels = (
        text_indices[shingle_indices],
        random_bits(shingles[shingle_indices], tiers),
        weights[shingle_indices] - lower_bounds,
    )
    rates, last_times = np.maximum(lower_bounds, 1), np.zeros(len(seeds))

    min_times = np.full(len(bags.sizes) * num_components, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    num_sampled = 0
    while len(seeds):
        num_points = min(
            max(_POINTS_PER_STEP // len(seeds), 1), _MAX_POINTS_PER_PROCESS
        )
        points = random_bits(
            seeds, np.arange(num_sampled, num_sampled + num_points)[:, None]
        )
        times = (
            last_times
            - np.cumsum(np.log(((points >> np.uint64(11)) + 0.5) * 2.0**-53), axis=0)
            / rates
        )
        mixed_bits = (splitmix64(points) >> np.uint64(1)).view(np.int64)
        is_accepted = (mixed_bits & (rates - 1)) < used_levels
        flat_indices = (
            text_indices * num_components + ((mixed_bits >> 31) * num_components >> 32)
        )[is_accepted]
        arrival_times = times[is_accepted]
        np.minimum.at(min_times, flat_indices, arrival_times)
        is_min = arrival_times == min_times[flat_indices]
        signatures[flat_indices[is_min]] = points[is_accepted][is_min]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_components).max(axis=1)[text_indices]
        )
        text_indices, seeds, used_levels, rates, last_times = (
            state[active]
            for state in (text_indices, seeds, used_levels, rates, times[-1])
        )
        num_sampled += num_points
    return signatures.reshape(-1, num_components)


def compute_band_hashes(
    bags: ShingleBags, num_bands: int, band_width: int
) -> np.ndarray:
    """Compute LSH band hashes: one row per bag, with one hash per ``band_width`` signature components."""
    hashes = hash_ngrams(
        compute_signatures(bags, num_bands * band_width).ravel(), band_width
    )
    return hashes[::band_width].reshape(-1, num_bands)
