"""Single-machine reference implementations of the statistical methods, written from their definitions."""

import math
from statistics import NormalDist

import numpy as np

from tests.support import two_sided_t_p_value


def pearson(x, y):
    r = np.corrcoef(x, y)[0, 1]
    return r, two_sided_t_p_value(r * math.sqrt((len(x) - 2) / (1 - r * r)), len(x) - 2)


def welch(first, second):
    squared_se = [np.var(sample, ddof=1) / len(sample) for sample in (first, second)]
    t = (np.mean(first) - np.mean(second)) / math.sqrt(sum(squared_se))
    dof = sum(squared_se) ** 2 / (
        squared_se[0] ** 2 / (len(first) - 1) + squared_se[1] ** 2 / (len(second) - 1)
    )
    return t, dof, two_sided_t_p_value(t, dof)


def least_squares(xs, y):
    """Return the coefficients, their standard errors and the residual sum of squares."""
    design = np.column_stack([np.ones(len(y)), xs])
    inverse = np.linalg.pinv(design)
    rss = np.sum((y - design @ (inverse @ y)) ** 2)
    return (
        inverse @ y,
        np.sqrt(np.sum(inverse**2, axis=1) * rss / (len(y) - design.shape[1])),
        rss,
    )


def logit(xs, y, penalty=0.0):
    """Return the coefficients and their standard errors."""
    design = np.column_stack([np.ones(len(y)), xs])
    ridge = penalty * np.diag([0] + [1] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        covariance = np.linalg.inv(design.T * (probs * (1 - probs)) @ design + ridge)
        coefficients += covariance @ (design.T @ (y - probs) - ridge @ coefficients)
    return coefficients, np.sqrt(np.diag(covariance))


def lowess(x, y, eval_points, stride=1):
    """Evaluate robust LOWESS. Residuals use linear interpolation between fits at every ``stride``-th distinct x."""

    def fit_curve(points, robustness):
        fitted = []
        for point in points:
            distance = np.abs(x - point)
            weights = (
                np.clip(
                    1 - (distance / np.sort(distance)[2 * len(x) // 3 - 1]) ** 3, 0, 1
                )
                ** 3
                * robustness
            )
            fitted.append(np.polyfit(x - point, y, 1, w=np.sqrt(weights))[1])
        return np.array(fitted)

    knots = np.union1d(np.unique(x)[::stride], x.max())
    robustness = np.ones(len(x))
    for _ in range(3):
        residuals = np.abs(y - np.interp(x, knots, fit_curve(knots, robustness)))
        robustness = (
            np.clip(1 - (residuals / (6 * np.median(residuals))) ** 2, 0, 1) ** 2
        )
    return fit_curve(eval_points, robustness)


def dickey_fuller(values):
    """Return the lag order selected by AIC and the test statistic."""
    values, diffs = np.asarray(values), np.diff(values)

    def fit(lags, start):
        xs = [
            [values[row], *diffs[row - lags : row]] for row in range(start, len(diffs))
        ]
        return least_squares(np.array(xs), diffs[start:])

    max_lags = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    aic = [
        (len(diffs) - max_lags) * math.log(fit(lags, max_lags)[2]) + 2 * lags
        for lags in range(max_lags + 1)
    ]
    lags = int(np.argmin(aic))
    coefficients, std_errors, _ = fit(lags, lags)
    return lags, coefficients[1] / std_errors[1]


def dickey_fuller_p_value(t):
    """Return MacKinnon's (1994) approximate p-value for a regression with a constant."""
    if t <= -1.61:
        return (
            NormalDist().cdf(2.1659 + 1.4412 * t + 0.038269 * t**2)
            if t >= -18.83
            else 0.0
        )
    return (
        NormalDist().cdf(1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3)
        if t <= 2.74
        else 1.0
    )


def arima(values, ar, ma):
    """Return the sum of squared errors and the forecast. ``ar`` and ``ma`` may be parameter grids."""
    diffs, error, sse = np.diff(values), 0.0, 0.0
    for prev_diff, diff in zip(diffs, diffs[1:]):
        error = diff - ar * prev_diff - ma * error
        sse = sse + error**2
    return sse, values[-1] + ar * diffs[-1] + ma * error


def support_vector_margins(kernel, signs, box_constraints):
    """Return each row's margin under the exact soft-margin solution, using sequential minimal optimisation."""
    dual_coefs = np.zeros(len(signs))
    margins = np.zeros(len(signs))
    lower = np.minimum(signs * box_constraints, 0)
    upper = np.maximum(signs * box_constraints, 0)
    while True:
        grad = signs - margins
        i = np.where(dual_coefs < upper, grad, -np.inf).argmax()
        j = np.where(dual_coefs > lower, grad, np.inf).argmin()
        if grad[i] - grad[j] < 1e-6:
            return margins + grad[i]
        unclipped_step = (grad[i] - grad[j]) / (
            kernel[i, i] + kernel[j, j] - 2 * kernel[i, j] + 1e-12
        )
        step = min(unclipped_step, upper[i] - dual_coefs[i], dual_coefs[j] - lower[j])
        dual_coefs[[i, j]] += step, -step
        margins += step * (kernel[i] - kernel[j])


def knn_predict(points, keys, labels, query, k=5):
    """Return the predicted label, its vote count and the distance to the k-th nearest neighbour."""
    distances = np.linalg.norm(points - query, axis=1).round(9)
    nearest = np.lexsort((keys, distances))[:k]
    classes, votes = np.unique(labels[nearest], return_counts=True)
    return classes[votes.argmax()], votes.max(), distances[nearest[-1]]


def boosted_log_odds(features, labels, rounds, depth, rate):
    """Return the training rows' log odds from gradient-boosted trees grown recursively with exact greedy splits."""

    def score_node(rows):
        return residuals[rows].sum() ** 2 / (hessians[rows].sum() + 1)

    def add_tree(rows, remaining_depth):
        masks = (
            [
                column <= threshold
                for column in features[rows].T
                for threshold in np.unique(column)
            ]
            if remaining_depth
            else []
        )
        splits = [(rows[mask], rows[~mask]) for mask in masks]
        valid_splits = [
            split
            for split in splits
            if min(hessians[child].sum() for child in split) >= 1
        ]
        best_split = max(
            valid_splits,
            key=lambda split: round(sum(map(score_node, split)), 9),
            default=None,
        )
        if best_split and sum(map(score_node, best_split)) > score_node(rows):
            for child in best_split:
                add_tree(child, remaining_depth - 1)
        else:
            log_odds[rows] += rate * residuals[rows].sum() / (hessians[rows].sum() + 1)

    log_odds = np.full(
        len(labels), math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    for _ in range(rounds):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        add_tree(np.arange(len(labels)), depth)
    return log_odds
