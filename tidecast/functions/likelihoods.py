"""Negative log-likelihoods, including their normalising constants.

Each argument is referenced several times, so pass plain columns rather than complex expressions.
"""

import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values")

HALF_LOG_TWO_PI = 0.5 * math.log(2 * math.pi)
_STIRLING_SHIFT = 8


def log_gamma(x: Values, log: Callable[[Values], Values] = F.log) -> Values:
    """Compute ln Γ(x) for x > 0, accurate to about 1e-11. Pass ``log=numpy.log`` to use it on arrays.

    Spark has no log-gamma built-in. This evaluates Stirling's series at x + 8, then shifts back with the
    recurrence Γ(x + 1) = x Γ(x).
    """
    y = x + _STIRLING_SHIFT
    inv_y = 1 / y
    inv_y_sq = inv_y * inv_y
    series = inv_y * (
        1 / 12 - inv_y_sq * (1 / 360 - inv_y_sq * (1 / 1260 - inv_y_sq / 1680))
    )
    shift_correction = math.prod((x + k) * inv_y for k in range(_STIRLING_SHIFT))
    return (x - 0.5) * log(y) - y + HALF_LOG_TWO_PI + series - log(shift_correction)


def gaussian_nll(actual: Column, mean: Column, stddev: Column) -> Column:
    """Return the Gaussian negative log-likelihood, for real-valued data."""
    return (
        HALF_LOG_TWO_PI
        + F.log(stddev)
        + F.pow(F.try_divide(actual - mean, stddev), 2) / 2
    )


def student_t_nll(
    actual: Column, location: Column, scale: Column, dof: float = 3.0
) -> Column:
    """Return the Student's t negative log-likelihood, for heavy-tailed real-valued data."""
    log_normaliser = (
        math.lgamma(dof / 2) - math.lgamma((dof + 1) / 2) + math.log(dof * math.pi) / 2
    )
    z_squared = F.pow(F.try_divide(actual - location, scale), 2)
    return log_normaliser + F.log(scale) + (dof + 1) / 2 * F.log1p(z_squared / dof)


def negative_binomial_nll(actual: Column, mean: Column, dispersion: Column) -> Column:
    """Return the negative binomial NLL, for counts with variance ``mean + dispersion * mean²``."""
    size = 1 / dispersion
    odds = dispersion * mean
    log_binomial_coef = (
        log_gamma(actual + size) - log_gamma(size) - log_gamma(actual + 1)
    )
    return (actual + size) * F.log1p(odds) - actual * F.log(odds) - log_binomial_coef


def beta_nll(actual: Column, alpha: Column, beta: Column) -> Column:
    """Return the beta negative log-likelihood, for proportions strictly between 0 and 1."""
    log_normaliser = log_gamma(alpha) + log_gamma(beta) - log_gamma(alpha + beta)
    return log_normaliser - (alpha - 1) * F.log(actual) - (beta - 1) * F.log1p(-actual)


def absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error, for point forecasts with no uncertainty estimate."""
    return F.abs(actual - predicted)


def pinball_loss(actual: Column, quantile: Column, level: Column) -> Column:
    """Return the pinball (quantile) loss, which is minimised by the true quantile at ``level``."""
    return F.greatest(level * (actual - quantile), (level - 1) * (actual - quantile))
