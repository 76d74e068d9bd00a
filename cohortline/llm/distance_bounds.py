"""Nearest-centroid search, based on Drake and Hamerly, "Accelerated k-means with adaptive distance
bounds" (2012).

Each point tracks its ``b`` nearest centroids with ascending lower bounds on their distances, plus
an outer bound for all others. When centroids move, the bounds decrease by the drift. The first
bound that exceeds the distance to the assigned centroid prunes all centroids from that rank on.
Bounds are used only for pruning; the remaining candidates are compared by exact integer distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Relative tolerance for square roots, well above floating-point rounding error.
_SLACK = 2.0**-36

# Shrink ``b`` while it still covers this fraction of the points resolved without a full search.
_SETTLED_SHARE = 0.99


@dataclass(frozen=True)
class Points:
    """Integer points, each with the index of its codebook in ``codebooks``."""

    coordinates: np.ndarray
    books: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def of_vectors(cls, vectors: np.ndarray, codebooks: np.ndarray) -> Points:
        """Split vectors into subvectors, using a dtype that fits a vector's total squared error."""
        num_subspaces, _, dim = codebooks.shape
        max_diff = sum(
            np.abs(array, dtype=float).max(initial=0) for array in (vectors, codebooks)
        )
        dtype = np.int64 if num_subspaces * dim * max_diff**2 < 2**62 else object
        codebook_ids = np.tile(np.arange(num_subspaces), len(vectors))
        return cls(
            vectors.reshape(-1, dim).astype(dtype),
            codebook_ids,
            codebooks.astype(dtype),
        )

    def ranked(
        self, rows: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return centroid ids and squared distances for ``rows``, sorted by distance, then id."""
        centroids = np.sort(centroids, axis=1)
        flat_indices = self.books[rows, None] * self.codebooks.shape[1] + centroids
        diffs = self.codebooks.reshape(-1, self.codebooks.shape[2]).take(
            flat_indices, axis=0
        )
        diffs -= self.coordinates[rows, None]
        sq_dists = np.einsum("pew,pew->pe", diffs, diffs)
        order = np.argsort(sq_dists, axis=1, kind="stable")
        return np.take_along_axis(centroids, order, 1), np.take_along_axis(
            sq_dists, order, 1
        )


@dataclass
class Bounds:
    """Each point's ``b`` centroids (assigned first) and ``b + 1`` lower bounds (outer last)."""

    closest: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, num_points: int, num_bounds: int) -> Bounds:
        """Create all-zero bounds, which prune nothing."""
        return cls(
            np.zeros((num_points, num_bounds), np.uint8),
            np.zeros((num_points, num_bounds + 1)),
        )

    def loosened(
        self, codebook_ids: np.ndarray, drift: np.ndarray, num_bounds: int
    ) -> Bounds:
        """Return bounds adjusted for centroid drift, tracking at most ``num_bounds`` centroids.

        Bounds are kept non-decreasing, so the first dropped bound can serve as the outer bound.
        """
        deltas = np.column_stack(
            [
                drift[codebook_ids[:, None], self.closest],
                drift.max(axis=1)[codebook_ids],
            ]
        )
        lower = _suffix_minimum(np.maximum(self.lower - deltas, 0))
        return Bounds(self.closest[:, :num_bounds].copy(), lower[:, : num_bounds + 1])

    def assign(self, points: Points) -> tuple[np.ndarray, np.ndarray]:
        """Move each point's nearest centroid first and tighten bounds using the computed distances.

        Returns each point's squared distance to that centroid and its search depth: the number of
        bounds that failed to prune. A depth of ``b + 1`` means the full codebook was searched.
        """
        num_bounds = self.closest.shape[1]
        k = points.codebooks.shape[1]
        errors = points.ranked(np.arange(len(self.closest)), self.closest[:, :1])[1][
            :, 0
        ]
        depths = (self.lower <= _float_sqrt(errors)[:, None] * (1 + _SLACK)).sum(axis=1)
        self.lower[:, 0] = _float_sqrt(errors) * (1 - _SLACK)
        for depth in np.unique(depths[depths > 1]).tolist():
            rows = np.flatnonzero(depths == depth)
            candidates = (
                self.closest[rows, :depth]
                if depth <= num_bounds
                else np.arange(k)[None]
            )
            centroids, sq_dists = points.ranked(rows, candidates)
            errors[rows] = sq_dists[:, 0]
            self.closest[rows, :depth] = centroids[:, :num_bounds]
            sq_bounds = sq_dists.take(np.arange(depth), axis=1, mode="clip")
            self.lower[rows, :depth] = _float_sqrt(sq_bounds) * (1 - _SLACK)
        self.lower = _suffix_minimum(self.lower)
        return errors, depths


def compute_centroid_drift(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return an upper bound on how far each centroid in each codebook has moved."""
    return _float_sqrt(((after.astype(object) - before) ** 2).sum(axis=2)) * (
        1 + _SLACK
    )


def initial_bound_count(num_centroids: int) -> int:
    """Return the initial ``b``: a quarter of the codebook size."""
    return max(num_centroids // 4, 1)


def next_bound_count(depth_counts: np.ndarray, num_centroids: int) -> int:
    """Choose the next ``b`` from the depth histogram, at least an eighth of the codebook size."""
    resolved = np.cumsum(depth_counts[:-1])
    return max(
        int(np.searchsorted(resolved, _SETTLED_SHARE * resolved[-1])),
        num_centroids // 8,
        1,
    )


def _float_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(values.astype(float))


def _suffix_minimum(lower: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
