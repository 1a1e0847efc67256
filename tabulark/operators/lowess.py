"""Robust locally weighted regression (Cleveland 1979) for tables of any size.

All rows contribute, but the local regressions are fitted to weighted sums per bin of ``x`` (the ``cell`` column).
The bins partition the distinct values of ``x``. If there are no more values than bins, as with scores on a fixed
scale, each value gets its own bin. Otherwise the rows in a bin share one distance weight, which introduces an
approximation error far smaller than the noise in the curve.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    count,
    least,
    lit,
    nanvl,
    percentile_approx,
)

from tabulark.frames import cached, col, cols, all_not_null
from tabulark.functions.arrays import double_array, double_arrays, search_sorted
from tabulark.operators.fit_groups import GROUP, FitGroups

_RESIDUAL_CUTOFF = 6
_EPSILON = 1e-12
_SCHEMA = "at DOUBLE, n BIGINT, smoothed DOUBLE"


def lowess(
    df: DataFrame,
    x: str,
    y: str,
    eval_points: Sequence[float],
    by: Sequence[str] = (),
    span: Fraction = Fraction(2, 3),
    robust_iterations: int = 3,
    n_bins: int = 2048,
    relative_error: float = 5e-5,
) -> DataFrame:
    """Return each group's ``smoothed`` curve of ``y`` on ``x`` at the ``eval_points`` within its range of ``x``.

    Each local regression applies tricube distance weights to the nearest ``span`` fraction of the rows. Each of the
    ``robust_iterations`` also downweights rows with large residuals from the previous fit, relative to the median
    absolute residual. That median is approximate: its rank may be off by ``relative_error`` times the row count.
    All groups share each pass. The curve is null where the weighted fit is singular.
    """
    typed_df = df.select(
        *cols(by), col(x).cast("double").alias("_x"), col(y).cast("double").alias("_y")
    )
    valid_df = typed_df.filter(all_not_null(typed_df.columns))
    accuracy = round(1 / relative_error)
    quantiles = percentile_approx(
        "_x", double_array((np.arange(n_bins) + 0.5) / n_bins), accuracy
    )
    bin_starts = array_distinct(array_prepend(quantiles, F.min("_x"))).alias("starts")
    x_counts_df = valid_df.groupBy(*cols(by), "_x").agg(count("*").alias("_rows"))
    summary_df = x_counts_df.groupBy(cols(by)).agg(
        F.sum("_rows").alias("n"), F.max("_x").alias("high"), bin_starts
    )
    groups = FitGroups.of(summary_df.filter(F.col("n") > 0), by)
    curves = [
        _LowessCurve(
            summary["n"], summary["starts"], summary["high"], eval_points, span
        )
        for summary in groups.summaries
    ]
    if curves:
        group_bin_starts = double_arrays(curve.starts for curve in curves)[F.col(GROUP)]
        keyed_df = groups.numbered(valid_df).select(GROUP, "_x", F.col("_y").alias("y"))
        binned_df = keyed_df.withColumn(
            "cell", search_sorted(group_bin_starts, F.col("_x"), n_bins + 1) - 1
        )
        with cached(
            binned_df.withColumn(
                "offset", F.col("_x") - group_bin_starts[F.col("cell")]
            ).drop("_x")
        ) as cached_df:
            for iteration in range(robust_iterations + 1):
                weight = (
                    _robustness_weight(cached_df, curves, accuracy)
                    if iteration
                    else lit(1.0)
                )
                for curve, sums in zip(
                    curves,
                    _compute_cell_sums(cached_df, weight, len(curves), n_bins + 1),
                ):
                    curve.fit(sums)
    return groups.table((curve.points() for curve in curves), _SCHEMA)


class _LowessCurve:
    """Local linear fits for one group, anchored at each bin start and then at each evaluation point."""

    def __init__(
        self,
        n: int,
        bin_starts: list[float],
        high: float,
        eval_points: Sequence[float],
        span: Fraction,
    ):
        self.n = n
        self.starts = np.array(bin_starts)
        self._neighbours = int(n * span)
        self._anchors = np.array(
            [
                *bin_starts,
                *(point for point in eval_points if bin_starts[0] <= point <= high),
            ],
            float,
        )
        self._kernel = self.levels = self.slopes = None

    def fit(self, sums: np.ndarray) -> None:
        """Fit the local regressions to the per-bin sums. The first call must use unweighted sums."""
        sums = sums[:, : len(self.starts)]
        if self._kernel is None:
            centroids = self.starts + sums[1] / np.maximum(sums[0], 1)
            self._kernel = _tricube_weights(
                self._anchors, centroids, sums[0], self._neighbours
            )
        self.levels, self.slopes = _fit_local_lines(
            self._anchors, self.starts, self._kernel(), sums
        )

    def points(self) -> list[tuple]:
        fitted_points = zip(
            self._anchors[len(self.starts) :].tolist(),
            self.levels[len(self.starts) :].tolist(),
        )
        return [
            (point, self.n, None if np.isnan(level) else level)
            for point, level in fitted_points
        ]


def _compute_cell_sums(
    df: DataFrame, weight: Column, n_groups: int, n_bins: int
) -> np.ndarray:
    """Return the weighted sums of 1, u, u^2, y and u*y per group and bin, where u is the offset within the bin."""
    u, y = F.col("offset"), F.col("y")
    weighted_sums = [
        F.sum(F.col("weight") * term) for term in (lit(1.0), u, u * u, y, u * y)
    ]
    aggregates = np.array(
        df.withColumn("weight", weight)
        .groupBy(GROUP, "cell")
        .agg(*weighted_sums)
        .collect()
    )
    sums = np.zeros((n_groups, 5, n_bins))
    sums[aggregates[:, 0].astype(int), :, aggregates[:, 1].astype(int)] = aggregates[
        :, 2:
    ]
    return sums


def _tricube_weights(
    anchors: np.ndarray, centroids: np.ndarray, bin_counts: np.ndarray, k: int
) -> Callable[[], np.ndarray]:
    """Return a function that computes the tricube weight of each bin for each anchor.

    An anchor's bandwidth is the distance to its ``k``-th nearest row. The weight matrix is built on demand, so only
    one group's matrix is in memory at a time.
    """
    distances = np.abs(centroids - anchors[:, None])
    sorted_idx = np.argsort(distances, axis=1, kind="stable")
    cutoff_idx = np.argmax(
        np.cumsum(bin_counts[sorted_idx], axis=1) >= k, axis=1, keepdims=True
    )
    bandwidth = np.take_along_axis(
        distances, np.take_along_axis(sorted_idx, cutoff_idx, axis=1), axis=1
    )

    def compute_weights() -> np.ndarray:
        abs_diffs = np.abs(centroids - anchors[:, None])
        scaled = np.divide(
            abs_diffs,
            bandwidth,
            out=np.ones_like(abs_diffs),
            where=abs_diffs < bandwidth * (1 - _EPSILON),
        )
        return (1 - scaled**3) ** 3

    return compute_weights


def _fit_local_lines(
    anchors: np.ndarray, bin_starts: np.ndarray, kernel: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the level and slope of the weighted least-squares line at each anchor; NaN where the fit is singular."""
    weight, u, uu, y, uy = sums
    shift = bin_starts - anchors[:, None]
    kernel_shift = kernel * shift
    kernel_shift_sq = kernel * shift**2
    s0 = kernel @ weight
    s1 = kernel @ u + kernel_shift @ weight
    s2 = kernel @ uu + 2 * kernel_shift @ u + kernel_shift_sq @ weight
    t0 = kernel @ y
    t1 = kernel @ uy + kernel_shift @ y
    determinant = s0 * s2 - s1**2
    determinant[determinant <= _EPSILON * s0 * s2] = np.nan
    return (s2 * t0 - s1 * t1) / determinant, (s0 * t1 - s1 * t0) / determinant


def _robustness_weight(
    df: DataFrame, curves: list[_LowessCurve], accuracy: int
) -> Column:
    """Return the bisquare weight of each row's residual, scaled by the median absolute residual of its group."""
    group_id, bin_idx = F.col(GROUP), F.col("cell")
    levels = double_arrays(curve.levels for curve in curves)
    slopes = double_arrays(curve.slopes for curve in curves)
    fitted = levels[group_id][bin_idx] + slopes[group_id][bin_idx] * F.col("offset")
    residual = nanvl(F.abs(F.col("y") - fitted), lit(0.0))
    median_bounds = percentile_approx(
        residual, [0.5 - _EPSILON, 0.5 + _EPSILON], accuracy
    )
    medians = [
        np.mean(bounds)
        for _, bounds in sorted(df.groupBy(group_id).agg(median_bounds).collect())
    ]
    cutoffs = double_array(
        max(_RESIDUAL_CUTOFF * median, _EPSILON) for median in medians
    )
    scaled = least(residual / cutoffs[group_id], lit(1.0))
    return (1 - scaled * scaled) ** 2
