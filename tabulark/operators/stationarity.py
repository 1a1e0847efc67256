"""The augmented Dickey-Fuller (ADF) test for many series of any length.

Every candidate regression for a series uses a submatrix of one cross-product matrix. Each series is split into
overlapping chunks of bounded length, each chunk computes a partial matrix, and Spark sums the partial results.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
)

from tabulark.frames import col, cols, alias_columns, all_not_null
from tabulark.functions.distributions import normal_cdf
from tabulark.functions.numeric import sum_columns
from tabulark.operators.ordered import CleaningFn, OrderedGroups

MIN_VALUES = 20

# MacKinnon's response surfaces for a regression with a constant, as polynomial coefficients in ascending degree.
# The p-value (1994) is the normal CDF of a polynomial in the test statistic.
_LEFT_TAIL_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_RIGHT_TAIL_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST = -18.83
_TAILS_MEET = -1.61
_HIGHEST = 2.74
# The critical values (2010) are polynomials in the reciprocal of the number of regression rows.
_CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

# A column is collinear with earlier ones if regressing them out leaves less than this fraction of its sum of squares.
_COLLINEARITY_TOLERANCE = 1e-12


def unit_root_tests(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    differences: Sequence[int] = (0,),
    significance: float = 0.05,
    chunk_rows: int = 20_000,
    cleaning: CleaningFn | None = None,
) -> DataFrame:
    """Test each series for a unit root at each differencing order in ``differences``.

    The first difference is regressed on a constant, the lagged level and ``lags`` lagged differences, with ``lags``
    chosen by minimum AIC. Returns one row per test with ``n``, ``lags``, ``statistic``, ``p_value``, ``stationary``
    and the 1%, 5% and 10% critical values. All but ``n`` are null if there are fewer than ``MIN_VALUES`` values, or
    if the fit is singular or perfect. For ``cleaning``, see :meth:`OrderedGroups.of`.
    """

    @pandas_udf("array<double>")
    def chunk_sums_udf(values: pd.Series, metadata: pd.DataFrame) -> pd.Series:
        chunks = zip(values, metadata.itertuples(index=False))
        return pd.Series(
            [_compute_chunk_sums(chunk, *params) for chunk, params in chunks]
        )

    @pandas_udf("lags INT, statistic DOUBLE, p_value DOUBLE")
    def adf_result_udf(sums: pd.Series, max_lags: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(_compute_adf_result, sums, max_lags)),
            columns=["lags", "statistic", "p_value"],
        )

    n = F.col("n")
    test_chunks = (
        _build_overlapping_chunks(
            df, value, by, order, max(differences), chunk_rows, cleaning
        )
        .withColumn("differences", explode(lit(list(differences))))
        .withColumn("n", greatest(F.col("_length") - F.col("differences"), lit(0)))
    )
    chunk_metadata = struct(
        "differences", "_mean", "_first", "_own_first", _max_lags(n).alias("_max_lags")
    )
    test_keys = [*cols(by), "differences", "n"]
    totals = (
        test_chunks.select(
            *test_keys, chunk_sums_udf("_values", chunk_metadata).alias("_sums")
        )
        .select(*test_keys, posexplode_outer("_sums").alias("_cell", "_sum"))
        .groupBy(*test_keys, "_cell")
        .agg(F.sum("_sum").alias("_sum"))
        .groupBy(test_keys)
        .agg(sort_array(collect_list(struct("_cell", "_sum")))["_sum"].alias("_sums"))
    )
    regression_rows = n - 1 - F.col("lags")
    critical_values = {
        name: sum_columns(
            coefficient * F.pow(regression_rows, -power)
            for power, coefficient in enumerate(surface)
        )
        for name, surface in _CRITICAL_VALUES.items()
    }
    results = totals.withColumn("_test", adf_result_udf("_sums", _max_lags(n))).select(
        *test_keys, "_test.*"
    )
    return results.select(
        "*",
        (F.col("p_value") <= significance).alias("stationary"),
        *alias_columns(critical_values),
    )


def _max_lags(n: Column) -> Column:
    """Return the maximum lag order by Schwert's rule, or -1 if the series is too short to test."""
    max_lags = least(ceil(12 * F.pow(n / 100, 0.25)), floor(n / 2) - 2)
    return when(n >= MIN_VALUES, max_lags).otherwise(-1)


def _build_overlapping_chunks(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    differences: int,
    chunk_rows: int,
    cleaning: CleaningFn | None,
) -> DataFrame:
    """Collect each chunk's values, prefixed with the overlap needed for lags and differencing."""

    def prepare_input(rows: DataFrame) -> DataFrame:
        valid_rows = (cleaning(rows) if cleaning else rows).where(
            all_not_null([*by, value])
        )
        return valid_rows.select(
            *cols([*by, *order]), col(value).cast("double").alias("_value")
        )

    totals = {"_length": lit(1), "_sum": F.col("_value")}
    series = (
        OrderedGroups.of(df, by, order, prepare_input)
        .numbered("_place")
        .summed(total=totals)
        .frame()
    )
    row_index = F.col("_place")
    length = F.col("_length")
    last_dependent_row = least(
        row_index + _max_lags(length) + 1 + differences, length - 1
    )
    chunk_ids = sequence(
        floor(row_index / chunk_rows), floor(last_dependent_row / chunk_rows)
    )
    chunks = series.withColumn("_chunk", explode(chunk_ids)).groupBy(
        *cols(by), "_chunk", "_length"
    )
    return chunks.agg(
        sort_array(collect_list(struct("_place", "_value")))["_value"].alias("_values"),
        first(F.col("_sum") / length).alias("_mean"),
        F.min(row_index).alias("_first"),
        (F.col("_chunk") * chunk_rows).alias("_own_first"),
    )


def _build_regression_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the columns: constant, lagged level, ``lags`` lagged differences, and the response (first difference)."""
    if len(values) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def _compute_chunk_sums(
    values: np.ndarray,
    differences: int,
    mean: float,
    overlap_start: int,
    chunk_start: int,
    max_lags: int,
) -> np.ndarray:
    """Return a chunk's contribution to the series' initial values, followed by its partial cross-product matrix.

    The matrix covers the rows common to all candidate lag orders. The initial values allow the selected model to be
    refitted with the earlier rows that its shorter lag order makes available.
    """
    if max_lags < 0:
        return np.zeros(1)
    transformed = np.diff(values, differences) if differences else values - mean
    offset = max(chunk_start - overlap_start - differences, 0)
    initial_values = np.zeros(max_lags + 1)
    initial_slice = transformed[
        offset : max(len(initial_values) - overlap_start, offset)
    ]
    initial_values[
        overlap_start + offset : overlap_start + offset + len(initial_slice)
    ] = initial_slice
    design = _build_regression_matrix(
        transformed[max(offset - max_lags - 1, 0) :], max_lags
    )
    return np.concatenate(
        [initial_values, (design.T @ design)[np.triu_indices(max_lags + 3)]]
    )


def _compute_adf_result(
    sums: np.ndarray, max_lags: int
) -> tuple[int | None, float | None, float | None]:
    if max_lags < 0:
        return None, None, None
    cross_products = np.zeros((max_lags + 3, max_lags + 3))
    cross_products[np.triu_indices(max_lags + 3)] = sums[max_lags + 1 :]
    cross_products += np.triu(cross_products, 1).T

    rss = _regress_sequentially(cross_products)[1][1:]
    with np.errstate(divide="ignore"):
        lags = int(
            np.argmin(cross_products[0, 0] * np.log(rss) + 2 * np.arange(max_lags + 1))
        )

    selected = [*range(lags + 2), -1]
    initial_rows = _build_regression_matrix(sums[: max_lags + 1], lags)
    refit = cross_products[np.ix_(selected, selected)] + initial_rows.T @ initial_rows
    # The last regressor's t-statistic is its orthogonal effect divided by the residual standard error.
    lagged_level_last = [0, *range(2, lags + 2), 1, -1]
    effects, rss = _regress_sequentially(
        refit[np.ix_(lagged_level_last, lagged_level_last)]
    )
    if np.isnan(effects).any() or rss[-1] == 0:
        return None, None, None
    statistic = effects[-1] / math.sqrt(rss[-1] / (refit[0, 0] - lags - 2))
    return lags, statistic, _p_value(statistic)


def _regress_sequentially(cross_products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Regress the last variable on the others, adding one regressor at a time by Cholesky elimination.

    Returns each regressor's orthogonal effect (NaN if collinear with earlier regressors) and the residual sum of
    squares after adding it.
    """
    remaining = cross_products.copy()
    n_regressors = len(cross_products) - 1
    effects = np.full(n_regressors, np.nan)
    rss = np.empty(n_regressors)
    for index in range(n_regressors):
        if (
            remaining[index, index]
            > _COLLINEARITY_TOLERANCE * cross_products[index, index]
        ):
            cholesky_row = remaining[index] / math.sqrt(remaining[index, index])
            remaining -= np.outer(cholesky_row, cholesky_row)
            effects[index] = cholesky_row[-1]
        rss[index] = remaining[-1, -1]
    return effects, np.where(
        rss > _COLLINEARITY_TOLERANCE * cross_products[-1, -1], rss, 0
    )


def _p_value(statistic: float) -> float:
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > _HIGHEST)
    return float(
        normal_cdf(
            polyval(
                statistic,
                (
                    _LEFT_TAIL_COEFFICIENTS
                    if statistic <= _TAILS_MEET
                    else _RIGHT_TAIL_COEFFICIENTS
                ),
            )
        )
    )
