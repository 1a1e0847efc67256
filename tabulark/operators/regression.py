"""Linear and logistic regression with standard errors. Spark aggregates the rows into one small matrix per fit."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    count,
    covar_pop,
    exp,
    expr,
    inline,
    lit,
    log,
    try_divide,
    when,
)

from tabulark.frames import all_of, cached, col, cols, alias_columns, all_not_null
from tabulark.functions.arrays import double_array, from_matrix, to_matrix
from tabulark.functions.distributions import normal_cdf, t_critical, t_p_value
from tabulark.functions.numeric import sum_columns, nonzero_or_null
from tabulark.operators.fit_groups import GROUP, FitGroups

INTERCEPT = "intercept"

_COLLINEARITY_TOLERANCE = 1e-11
_PERFECT_FIT_TOLERANCE = 1e-13
_MAX_NEWTON_STEPS = 25
_CONVERGENCE_TOLERANCE = 1e-8
_LOGIT_SCHEMA = "term STRING, n BIGINT, fitted BOOLEAN, coefficient DOUBLE, std_error DOUBLE, z DOUBLE, p_value DOUBLE"


def fit_least_squares(
    df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``xs`` and an intercept, using each group's complete rows.

    Returns one row per group with ``n``, ``r2``, ``adj_r2``, ``f_statistic``, ``aic``, ``bic`` and the arrays
    ``coefficients`` and ``std_errors`` (intercept first). Only ``n`` is populated if there are too few rows, ``y`` is
    constant or ``xs`` are collinear. A perfect fit has coefficients and ``r2``, but statistics that depend on the
    residual variance are null.
    """

    @arrow_udf(
        "coefficients ARRAY<DOUBLE>, std_errors ARRAY<DOUBLE>, unexplained DOUBLE, variance DOUBLE"
    )
    def solve(
        n: pa.Array, means: pa.Array, covariances: pa.Array, can_fit: pa.Array
    ) -> pa.Array:
        return _solve_least_squares(
            np.asarray(n), to_matrix(means), to_matrix(covariances), np.asarray(can_fit)
        )

    n_terms, n = len(xs) + 1, F.col("n")
    unexplained = F.col("_fit.unexplained")
    variance = F.col("_fit.variance")
    deviance = n * (log(2 * math.pi * variance) + 1)
    metrics = {
        "r2": 1 - unexplained,
        "adj_r2": 1 - try_divide(unexplained * (n - 1), n - n_terms),
        "f_statistic": try_divide(
            (1 - unexplained) * (n - n_terms), unexplained * len(xs)
        ),
        "aic": deviance + 2 * n_terms,
        "bic": deviance + log(n) * n_terms,
    }
    moments = _compute_moments(df.where(all_not_null([*by, *xs, y])), [*xs, y], by)
    fits = moments.withColumn(
        "_fit", solve(n, "means", "covariances", F.col("vary") & (n > n_terms))
    )
    return fits.select(
        *cols(by), "n", "_fit.coefficients", "_fit.std_errors", *alias_columns(metrics)
    )


def coefficient_table(
    fits: DataFrame, xs: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Explode :func:`fit_least_squares` results into one row per ``term``, with its t-test and confidence interval."""
    terms = arrays_zip(
        lit([INTERCEPT, *xs]).alias("term"),
        F.col("coefficients").alias("coefficient"),
        F.col("std_errors").alias("std_error"),
    )
    estimate = F.col("coefficient")
    std_error = F.col("std_error")
    dof = F.col("n") - len(xs) - 1
    t = try_divide(estimate, std_error)
    margin = t_critical(dof, confidence) * std_error
    test_cols = {
        "t": t,
        "p_value": t_p_value(t, dof),
        "ci_low": estimate - margin,
        "ci_high": estimate + margin,
    }
    return (
        fits.select("*", inline(terms))
        .drop("coefficients", "std_errors")
        .withColumns(test_cols)
    )


def fit_logit(
    df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit an unpenalised logistic regression of the 0/1 column ``y``; one row per group and ``term``, with its z-test.

    Each Newton step is one aggregation over the cached rows, shared by all groups. Without a unique finite optimum (no
    complete rows, one class, collinear ``xs`` or separated classes) ``fitted`` is false and the estimates are null.
    """
    columns = [*xs, y]
    # Null out incomplete rows instead of dropping them, so groups with no complete rows are still reported.
    values = [
        when(all_not_null(columns), col(name).cast("double")).alias(name)
        for name in columns
    ]
    typed = df.where(all_not_null(by)).select(*cols(by), *values)
    groups = FitGroups.of(_compute_moments(typed, columns, by), by)
    with cached(groups.numbered(typed.where(all_not_null([y]))).drop(*by)) as rows:
        fits = _fit_logits(rows, y, xs, groups.summaries)

    def build_term_rows(
        n: int, fit: tuple[np.ndarray, np.ndarray] | None
    ) -> list[list]:
        estimates = [[None] * 4] * len(columns)
        if fit:
            z = fit[0] / fit[1]
            estimates = np.column_stack([*fit, z, 2 * normal_cdf(-np.abs(z))]).tolist()
        return [
            [term, n, fit is not None, *stats]
            for term, stats in zip([INTERCEPT, *xs], estimates)
        ]

    results = [
        build_term_rows(summary["n"], fits.get(group))
        for group, summary in enumerate(groups.summaries)
    ]
    return groups.table(results, _LOGIT_SCHEMA)


def _compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``means`` and flattened ``covariances`` per group. Each row must be complete or all null.

    ``vary`` is true if no column is constant and no variance overflows or underflows a double.
    """
    values = cols(columns)
    indices = range(len(columns))
    covariances = [
        covar_pop(values[min(i, j)], values[max(i, j)])
        for i in indices
        for j in indices
    ]
    variances = covariances[:: len(columns) + 1]
    all_vary = all_of(
        (F.max(value) > F.min(value)) & nonzero_or_null(var).isNotNull()
        for value, var in zip(values, variances)
    )
    return df.groupBy(cols(by)).agg(
        count(values[0]).alias("n"),
        array([avg(value) for value in values]).alias("means"),
        array(covariances).alias("covariances"),
        all_vary.alias("vary"),
    )


def _solve_least_squares(
    n: np.ndarray, means: np.ndarray, flat_cov: np.ndarray, can_fit: np.ndarray
) -> pa.StructArray:
    """Solve a batch of OLS fits from their correlation matrices. The last variable is the response."""
    n_vars = means.shape[1]
    covariances = np.where(
        can_fit[:, None, None], flat_cov.reshape(-1, n_vars, n_vars), np.eye(n_vars)
    )
    stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
    correlations = covariances / stddevs[:, :, None] / stddevs[:, None, :]
    corr_xx = correlations[:, :-1, :-1]
    corr_xy = correlations[:, :-1, -1]
    can_fit = can_fit & (np.linalg.eigvalsh(corr_xx)[:, 0] > _COLLINEARITY_TOLERANCE)
    inverse = np.linalg.inv(
        np.where(can_fit[:, None, None], corr_xx, np.eye(n_vars - 1))
    )
    inverse[~can_fit] = np.nan

    standardized_slopes = np.einsum("gij,gj->gi", inverse, corr_xy)
    slopes = standardized_slopes * stddevs[:, -1:] / stddevs[:, :-1]
    intercepts = means[:, -1] - np.sum(slopes * means[:, :-1], axis=1)
    unexplained = 1 - np.sum(standardized_slopes * corr_xy, axis=1)
    unexplained[unexplained < _PERFECT_FIT_TOLERANCE] = 0
    variance = np.where(unexplained > 0, unexplained * covariances[:, -1, -1], np.nan)

    scaled_means = means[:, :-1] / stddevs[:, :-1]
    intercept_factor = 1 + np.einsum(
        "gi,gij,gj->g", scaled_means, inverse, scaled_means
    )
    var_factors = np.column_stack(
        [
            intercept_factor,
            np.diagonal(inverse, axis1=1, axis2=2) / stddevs[:, :-1] ** 2,
        ]
    )
    std_errors = np.sqrt(var_factors * (variance / np.maximum(n - n_vars, 1))[:, None])
    return pa.StructArray.from_arrays(
        [
            from_matrix(np.column_stack([intercepts, slopes])),
            from_matrix(std_errors),
            pa.array(unexplained, from_pandas=True),
            pa.array(variance, from_pandas=True),
        ],
        ["coefficients", "std_errors", "unexplained", "variance"],
    )


def _fit_logits(
    df: DataFrame, y: str, xs: Sequence[str], summaries: list[dict]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return coefficients and standard errors by group. Groups with class separation never converge and are omitted."""
    n_terms, fits = len(xs) + 1, {}
    active_groups = {
        group for group, summary in enumerate(summaries) if summary["vary"]
    }
    (centres, estimates), scales = np.zeros((2, len(summaries), n_terms)), np.ones(
        (len(summaries), n_terms)
    )
    for group in active_groups:
        *means, positive_rate = summaries[group]["means"]
        centres[group, 1:], scales[group, 1:] = means, np.sqrt(
            summaries[group]["covariances"][:: n_terms + 1][:-1]
        )
        estimates[group, 0] = math.log(positive_rate / (1 - positive_rate))
    unscaled = zip(
        [lit(1.0), *cols(xs)],
        _lookup_group_values(centres),
        _lookup_group_values(scales),
    )
    features = {
        f"_x{index}": (value - centre) / scale
        for index, (value, centre, scale) in enumerate(unscaled)
    }
    design = df.select(GROUP, col(y).alias("_y"), *alias_columns(features))
    for _ in range(_MAX_NEWTON_STEPS):
        if not active_groups:
            break
        derivatives = _compute_score_and_information(design, list(features), estimates)
        for group in sorted(active_groups):
            score, information = derivatives[group]
            eigenvalues = np.linalg.eigvalsh(information)
            if not eigenvalues[0] > _COLLINEARITY_TOLERANCE * eigenvalues[-1]:
                active_groups.remove(group)
                continue
            step = np.linalg.solve(information, score)
            estimates[group] += step
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                active_groups.remove(group)
                to_original_units = np.diag(1 / scales[group])
                to_original_units[0] -= centres[group] / scales[group]
                covariance = (
                    to_original_units @ np.linalg.inv(information) @ to_original_units.T
                )
                fits[group] = to_original_units @ estimates[group], np.sqrt(
                    np.diag(covariance)
                )
    return fits


def _lookup_group_values(matrix: np.ndarray) -> list[Column]:
    """Return one expression per column of ``matrix``, using each record's group ID as the row index."""
    constants = double_array(matrix.ravel())
    width = matrix.shape[1]
    return [constants[F.col(GROUP) * width + index] for index in range(width)]


def _compute_score_and_information(
    design: DataFrame, features: list[str], estimates: np.ndarray
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    log_odds = sum_columns(
        F.col(name) * coefficient
        for name, coefficient in zip(features, _lookup_group_values(estimates))
    )
    fitted = design.withColumn("_p", 1 / (1 + exp(-log_odds)))
    score_sql = ", ".join(f"sum((_y - _p) * {x})" for x in features)
    info_sql = ", ".join(
        f"sum(_p * (1 - _p) * {min(x, z)} * {max(x, z)})"
        for x in features
        for z in features
    )
    sums = (
        fitted.groupBy(GROUP)
        .agg(expr(f"array({score_sql})"), expr(f"array({info_sql})"))
        .collect()
    )
    return {
        group: (np.array(score), np.reshape(info, (len(features), -1)))
        for group, score, info in sums
    }
