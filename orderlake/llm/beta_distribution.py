"""Beta distribution quantiles, which Spark SQL does not provide."""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Use a normal approximation when both shape parameters exceed this; otherwise the term count below is sufficient.
_NORMAL_APPROX_THRESHOLD = 1000
_CONTINUED_FRACTION_TERMS = 60
_BISECTION_STEPS = 24


def _beta_cdf(
    x: np.ndarray, alpha: np.ndarray, beta: np.ndarray, log_normalizer: np.ndarray
) -> np.ndarray:
    """Evaluate the regularised incomplete beta function by continued fraction, using symmetry for convergence."""
    use_symmetry = x > (alpha + 1) / (alpha + beta + 2)
    x, a, b = np.where(use_symmetry, [1 - x, beta, alpha], [x, alpha, beta])
    fraction = np.ones_like(x)
    for m in reversed(range(_CONTINUED_FRACTION_TERMS)):
        fraction = (
            1
            + (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)) / fraction
        )
        fraction = (
            1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
        )
    tail = np.exp(a * np.log(x) + b * np.log1p(-x) - log_normalizer) / (a * fraction)
    return np.where(use_symmetry, 1 - tail, tail)


def _compute_quantiles(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    mean = alpha / (alpha + beta)
    quantiles = mean + NormalDist().inv_cdf(probability) * np.sqrt(
        mean * (1 - mean) / (alpha + beta + 1)
    )
    needs_bisection = np.minimum(alpha, beta) <= _NORMAL_APPROX_THRESHOLD
    alpha, beta, x = (
        alpha[needs_bisection],
        beta[needs_bisection],
        np.full(needs_bisection.sum(), 0.5),
    )
    log_normalizer = np.array(
        [
            math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
            for a, b in zip(alpha, beta)
        ]
    )
    for step in range(2, 2 + _BISECTION_STEPS):
        x += (
            np.where(_beta_cdf(x, alpha, beta, log_normalizer) < probability, 1, -1)
            * 0.5**step
        )
    quantiles[needs_bisection] = x
    return quantiles


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the inverse CDF of the beta distribution at `probability`. Both shape parameters must be positive."""

    @F.arrow_udf("double")
    def quantile_udf(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        return pa.array(
            _compute_quantiles(alphas.to_numpy(), betas.to_numpy(), probability)
        )

    return quantile_udf(alpha.cast("double"), beta.cast("double"))
