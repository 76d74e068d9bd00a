"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element draws an exponentially distributed value for each register. A register stores the
minimum over the set, quantized to a power of the base. The sketch of a union is therefore the
element-wise maximum of the two sketches, and the probability that a register matches between two
sets is at least their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from cohortline.llm.arrays import GOLDEN_GAMMA, mix64

REGISTER_DTYPE = np.dtype("<u2")

_BISECTIONS = 16


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters and operations. The defaults support sets of up to 10**19 elements."""

    size: int = 256
    base: float = 1.001
    rate: float = 20.0

    def registers(self, elements: np.ndarray) -> np.ndarray:
        """Compute the sketch of a set of 64-bit hashes. The empty set yields all zeros.

        Each element generates ascending values with exponentially distributed gaps, each assigned
        to a random register. Sampling stops once the element can no longer lower any minimum, so a
        large set costs about one draw per element.
        """
        minima = np.full(self.size, np.inf)
        states = elements
        last_values = np.zeros(len(elements))
        num_draws = math.ceil(
            self.size * (math.log(self.size) + 2) / max(len(elements), 1)
        )
        increments = np.arange(1, num_draws + 1, dtype=np.uint64) * GOLDEN_GAMMA
        while len(states):
            bits = mix64(increments[:, None] + states)
            uniform = ((bits >> np.uint64(20)).astype(np.int64) + 0.5) / 2.0**44
            values = last_values - np.log(uniform).cumsum(axis=0) / (
                self.rate * self.size
            )
            register_indices = (bits & np.uint64(2**20 - 1)).astype(
                np.int64
            ) * self.size >> 20
            np.minimum.at(minima, register_indices.ravel(), values.ravel())
            is_active = values[-1] < minima.max()
            states = states[is_active] + increments[-1]
            last_values = values[-1, is_active]
        levels = np.floor(1 - np.log(minima) / math.log(self.base))
        return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two sketches into the sketch of their sets' union."""
        return np.maximum(left, right)

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum likelihood estimate of Jaccard similarity for each pair of rows.

        Sets must be non-empty. The likelihood models the counts of greater, lesser and equal
        registers, given both set sizes. It is concave, so its maximum is found by bisection on the
        sign of its derivative.
        """
        greater = (left > right).sum(axis=1)
        lesser = (left < right).sum(axis=1)
        unequal = np.stack([greater, lesser])
        equal = self.size - greater - lesser
        relative_sizes = np.stack([left_sizes, right_sizes]) / (
            left_sizes + right_sizes
        )
        low = np.zeros(len(left))
        high = relative_sizes.min(axis=0) / relative_sizes.max(axis=0)
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            log_arg = 1 - (relative_sizes - relative_sizes[::-1] * mid) * (
                1 - 1 / self.base
            )
            probabilities = -np.log(log_arg) / math.log(self.base)
            gradient_terms = (
                equal / (1 - probabilities.sum(axis=0)) - unequal / probabilities
            )
            is_increasing = (gradient_terms * relative_sizes[::-1] / log_arg).sum(
                axis=0
            ) > 0
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def banding(self, similarity: float, false_negative_rate: float) -> tuple[int, int]:
        """Return the LSH band count and width that meet ``false_negative_rate`` at ``similarity``.

        Prefers the widest bands, then the fewest.
        """
        for band_width in range(self.size, 0, -1):
            for num_bands in range(1, self.size // band_width + 1):
                if (1 - similarity**band_width) ** num_bands <= false_negative_rate:
                    return num_bands, band_width
        raise ValueError(
            f"{self.size} registers are too few for a similarity of {similarity}"
        )

    def least_estimate(self, similarity: float, false_negative_rate: float) -> float:
        """Return a binomial tail lower bound on the estimate for a pair with this ``similarity``.

        The estimate falls below the bound with probability at most ``false_negative_rate``.
        """
        cdf = 0.0
        for equal in range(self.size + 1):
            combinations = math.comb(self.size, equal)
            cdf += (
                combinations
                * similarity**equal
                * (1 - similarity) ** (self.size - equal)
            )
            if cdf > false_negative_rate:
                break
        return (equal - 1) / self.size
