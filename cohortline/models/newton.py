"""Exact maximum-likelihood estimation for small models, using one Spark aggregation per step."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null

# Spark ML optimizers require an iteration limit. With this value they stop only on convergence.
UNLIMITED_ITERATIONS = 2**31 - 1

_COEFFICIENTS = "_coefficients"
_MAX_STEP_LENGTH = 5.0
_TOLERANCE = 1e-6

# A negligible relative improvement after a large step means the likelihood has no finite maximum.
_MIN_IMPROVEMENT = 1e-13
_LARGE_STEP_THRESHOLD = 0.1


class NoSingleMaximumWarning(UserWarning):
    """A fit did not converge because the data do not determine unique, finite coefficients."""


@dataclass(frozen=True)
class Likelihood:
    """Per-row contributions to a concave log-likelihood, its gradient and its negative Hessian."""

    value: Column
    gradient: Sequence[Column]
    curvature: Sequence[Sequence[Column]]


def coefficient(index: int) -> Column:
    """Return a coefficient's value in the current iteration, for use in a ``Likelihood``."""
    return F.col(_COEFFICIENTS)[index]


def maximize_likelihood(df: DataFrame, likelihood: Likelihood) -> list[float]:
    """Find the maximum-likelihood coefficients using Newton's method with step halving.

    Iterates until the step size is below the tolerance. If there is no unique finite maximum (e.g.
    perfect separation or a constant predictor), warns and returns the best estimate so far.
    """

    def sum_terms(terms: Sequence[Column]) -> Column:
        return F.array(*[fill_null(F.sum(term), 0.0) for term in terms])

    agg_exprs = [
        sum_terms([likelihood.value]),
        sum_terms(likelihood.gradient),
        F.array(*map(sum_terms, likelihood.curvature)),
    ]
    best_coefs = np.zeros(len(likelihood.gradient))
    best_value = -np.inf
    step = np.zeros_like(best_coefs)
    while True:
        trial_df = df.withColumn(_COEFFICIENTS, F.lit((best_coefs + step).tolist()))
        (value,), gradient, neg_hessian = trial_df.agg(*agg_exprs).first()
        has_plateaued = abs(value - best_value) < _MIN_IMPROVEMENT * (1 + abs(value))
        if has_plateaued and np.abs(step).max() > _LARGE_STEP_THRESHOLD:
            warnings.warn("a coefficient grows without end", NoSingleMaximumWarning)
            return best_coefs.tolist()
        if value >= best_value:
            best_coefs, best_value = best_coefs + step, value
            step, _, rank, _ = np.linalg.lstsq(neg_hessian, gradient, rcond=1e-12)
            step /= max(1.0, np.abs(step).max() / _MAX_STEP_LENGTH)
        else:
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            if rank < len(best_coefs):
                warnings.warn("a coefficient is undetermined", NoSingleMaximumWarning)
            return (best_coefs + step).tolist()
