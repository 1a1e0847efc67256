"""Tail probabilities for test statistics. Spark has none built in; these run on aggregated rows only."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.types import DoubleType

# Above this threshold, log-gamma differences lose precision and a corrected normal approximation is more accurate.
_NORMAL_APPROX_DEGREES = 1e6
_CONTINUED_FRACTION_TERMS = 500
_NEWTON_STEPS = 100


def t_p_value(t: Column, degrees: Column) -> Column:
    """Return the two-sided p-value of Student's t, or null unless the degrees of freedom are positive."""

    @arrow_udf(DoubleType())
    def two_sided_p_value(statistic: pa.Array, dof: pa.Array) -> pa.Array:
        return pa.array(
            _t_two_sided_p_value(_to_numpy(statistic), _to_numpy(dof)), from_pandas=True
        )

    return two_sided_p_value(t.cast("double"), _positive_or_null(degrees))


def t_critical(degrees: Column, confidence: float = 0.95) -> Column:
    """Return the two-sided critical value of Student's t, or null unless the degrees of freedom are positive."""

    @arrow_udf(DoubleType())
    def critical_value(dof: pa.Array) -> pa.Array:
        unique_dof, inverse_indices = np.unique(_to_numpy(dof), return_inverse=True)
        return pa.array(
            _invert_t_p_value(1 - confidence, unique_dof)[inverse_indices],
            from_pandas=True,
        )

    return critical_value(_positive_or_null(degrees))


def normal_cdf(z: np.ndarray | float) -> np.ndarray:
    """Evaluate the standard normal CDF with NumPy, for use on executors."""
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(-np.asarray(z) / math.sqrt(2))


def _positive_or_null(degrees: Column) -> Column:
    return when(degrees > 0, degrees.cast("double"))


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _log_beta_with_half(a: np.ndarray) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + math.lgamma(0.5) - log_gamma(a + 0.5)


def _t_two_sided_p_value(t: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Compute the p-value as the incomplete beta function I_x(degrees/2, 1/2) at x = degrees/(degrees + t^2)."""
    with np.errstate(all="ignore"):
        a, ratio = degrees / 2, t * t / degrees
        x = 1 / (1 + ratio)
        one_minus_x = 1 / (1 + 1 / ratio)
        prefactor = np.exp(
            -a * np.log1p(ratio) + 0.5 * np.log(one_minus_x) - _log_beta_with_half(a)
        )
        use_direct = x < (a + 1) / (a + 2.5)
        shape_a = np.where(use_direct, a, 0.5)
        shape_b = np.where(use_direct, 0.5, a)
        ibeta = (
            prefactor
            / shape_a
            * _beta_continued_fraction(
                shape_a, shape_b, np.where(use_direct, x, one_minus_x)
            )
        )
        z = np.sqrt((degrees - 0.5) * np.log1p(ratio))
        return np.where(
            degrees > _NORMAL_APPROX_DEGREES,
            2 * normal_cdf(-z),
            np.where(use_direct, ibeta, 1 - ibeta),
        )


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by backward recurrence."""
    tail = np.ones_like(x)
    for m in reversed(range(_CONTINUED_FRACTION_TERMS)):
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        tail = 1 + odd_term / (1 + even_term / tail)
    return 1 / tail


def _invert_t_p_value(p_value: float, degrees: np.ndarray) -> np.ndarray:
    """Solve for t using Newton's method from 0, which cannot overshoot because the tail probability is convex."""
    t = np.zeros_like(degrees)
    with np.errstate(all="ignore"):
        log_peak_density = -0.5 * np.log(degrees) - _log_beta_with_half(degrees / 2)
        for _ in range(_NEWTON_STEPS):
            density = np.exp(
                log_peak_density - (degrees + 1) / 2 * np.log1p(t * t / degrees)
            )
            step = (_t_two_sided_p_value(t, degrees) - p_value) / (2 * density)
            t = t + step
            if not np.any(np.abs(step) > 1e-8 * t):
                break
    return t
