"""Pivot selection and parameter tuning for a permutation index.

Embeddings often share a common direction, so even unrelated ones have high cosine similarity.
Pivots are therefore centred on the sample mean. The distance between matching vectors after
centring depends on the data, so the index is evaluated on synthetic pairs exactly at the similarity
threshold, and tuned to use just enough posting lists per vector to reach the target recall.
"""

import math
from dataclasses import dataclass

import numpy as np

# Number of sample vectors held out to evaluate the index.
NUM_PROBES = 512

# Minimum distance between pivots, in match radii. Noise would dominate the ranking of closer ones.
_PIVOT_SPACING = 2.5
_FEWEST_POSTED, _MOST_POSTED = 4, 32
_SIGNATURE_LENGTH_FACTOR = 3
_MAX_SHARED_PIVOTS = 5
# Once at most this fraction of pairs collide in posting lists, more pivots are not worth the cost.
_SELECTIVITY_THRESHOLD = 0.05


@dataclass(frozen=True)
class Pivots:
    """Pivot ``points``, stored as unit vectors relative to ``centre``.

    A vector is added to the posting lists of its ``posted`` nearest pivots, and its signature has
    three times as many pivots. A candidate pair shares a posting list and has at least ``shared``
    signature pivots in common.
    """

    centre: np.ndarray
    points: np.ndarray
    posted: int
    shared: int

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each unit vector's nearest pivots, nearest first."""
        length = min(_SIGNATURE_LENGTH_FACTOR * self.posted, len(self.points))
        vectors = vectors[:, : len(self.centre)].astype(np.float32)
        distances = (
            self.points @ self.centre - vectors @ self.points[:, : vectors.shape[1]].T
        )
        nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def candidate_pivot_counts(num_vectors: int, max_pivots: int) -> list[int]:
    """Return the pivot counts to evaluate for ``num_vectors`` vectors, in ascending order."""
    return sorted(
        {min(factor * math.isqrt(num_vectors), max_pivots) for factor in (4, 8, 16)}
    )


def fit_pivots(
    sample: np.ndarray, counts: list[int], threshold: float, recall: float
) -> Pivots:
    """Fit the most selective index that reaches ``recall`` on pairs at cosine ``threshold``.

    ``sample`` must hold unit vectors in random order. If no index beats an all-pairs comparison,
    as with very few vectors or a single cluster of near-duplicates, the result has a single pivot,
    which makes every pair a candidate.
    """
    dim = sample.shape[1]
    best_index = Pivots(np.zeros(dim, np.float32), np.zeros((1, dim), np.float32), 1, 1)
    best_collision_rate = 1.0
    if len(sample) < 4 * _FEWEST_POSTED**2:
        return best_index
    probes, candidates = np.split(sample, [min(NUM_PROBES, len(sample) // 2)])
    neighbours = _synthesize_neighbours(probes, threshold)
    centre = sample.mean(axis=0).astype(np.float32)
    median_distance = np.median(1 - (probes * np.roll(probes, 1, axis=0)).sum(axis=1))
    max_similarity = 1 - min(_PIVOT_SPACING**2 * (1 - threshold), median_distance / 2)
    for count in counts:
        points = _l2_normalize(
            _select_spaced_pivots(candidates[:count].astype(np.float32), max_similarity)
            - centre
        )
        compute_signatures = Pivots(centre, points, _MOST_POSTED, 1).signatures
        probe_signatures = compute_signatures(probes)
        if params := _most_selective_params(
            probe_signatures, compute_signatures(neighbours), recall
        ):
            list_sizes = np.bincount(probe_signatures[:, : params[0]].ravel())
            collision_rate = (list_sizes * (list_sizes - 1)).sum() / (
                len(probe_signatures) * (len(probe_signatures) - 1)
            )
            if collision_rate < best_collision_rate:
                best_index = Pivots(centre, points, *params)
                best_collision_rate = collision_rate
        if best_collision_rate <= _SELECTIVITY_THRESHOLD:
            break
    return best_index


def _most_selective_params(
    probe_signatures: np.ndarray, neighbour_signatures: np.ndarray, recall: float
) -> tuple[int, int] | None:
    """Return the smallest ``posted``, then the largest ``shared``, reaching ``recall``, or None."""
    matches = probe_signatures[:, :, None] == neighbour_signatures[:, None, :]
    for posted in range(_FEWEST_POSTED, _MOST_POSTED + 1):
        signature_length = _SIGNATURE_LENGTH_FACTOR * posted
        collides = matches[:, :posted, :posted].any(axis=(1, 2))
        overlap = collides * matches[:, :signature_length, :signature_length].sum(
            axis=(1, 2)
        )
        if shared := int(np.quantile(overlap, 1 - recall, method="lower")):
            return posted, min(shared, _MAX_SHARED_PIVOTS)
    return None


def _synthesize_neighbours(probes: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each probe by ``arccos(cosine)``, in a direction along which the data varies."""
    direction = np.roll(probes, 1, axis=0) - np.roll(probes, 2, axis=0)
    orthogonal = _l2_normalize(
        direction - (direction * probes).sum(axis=1, keepdims=True) * probes
    )
    return cosine * probes + math.sqrt(1 - cosine**2) * orthogonal


def _select_spaced_pivots(candidates: np.ndarray, max_similarity: float) -> np.ndarray:
    num_selected = 0
    for candidate in candidates:
        if not (candidates[:num_selected] @ candidate > max_similarity).any():
            candidates[num_selected], num_selected = candidate, num_selected + 1
    return candidates[:num_selected]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-30)
    )
