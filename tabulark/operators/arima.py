"""ARIMA(1,1,1) without a constant for many daily series, fitted by conditional least squares (Box and Jenkins).

With ``d`` the daily differences, the first residual is 0 and each later one is ``d - ar * previous d - ma * previous
residual``. For a fixed ``ma`` the residuals are linear in ``ar``, so the optimal ``ar`` follows from three sums, and
``ma`` is found by a fine grid search. Running totals of those sums give the best fit for every prefix in one pass.
Daily refitting therefore takes linear rather than quadratic time in the series length, and no fit can get stuck in a
local optimum.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from tabulark.frames import col, with_positional_names, all_not_null, extend_schema

MIN_HISTORY = 10

_MAX_COEFFICIENT = 0.9999
# Denser near the bounds, where the error surface curves most. Sorted by magnitude so ties favor the value nearest 0.
_MA_GRID = np.array(
    sorted(_MAX_COEFFICIENT * np.sin(np.pi / 2 * np.arange(-100, 101) / 100), key=abs)
)
_DAYS_PER_STEP = 48
_OUTPUT_COLUMNS = ("ar", "ma", "sse", "forecast", "in_sample")


def fit_expanding_arima(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    order: Sequence[str],
    training: str | None = None,
) -> DataFrame:
    """Fit a model at every row on an expanding window that ends at and includes that row.

    Adds ``ar``, ``ma``, the sum of squared errors ``sse`` and the one-step-ahead ``forecast``. These are null with
    fewer than ``MIN_HISTORY`` rows, for a constant history, or on numeric overflow; other series are not affected.

    ``in_sample`` is the one-step prediction of the current row from a single model, fitted on the leading rows
    flagged in the ``training`` column or else on the whole series. Each series runs in one task, whose size is
    bounded by the number of calendar days.
    """
    valid_df = df.where(all_not_null([*by, value_col]))
    column_names = valid_df.columns
    sort_keys = [(name, "ascending") for name in order]

    def fit_series(series: pa.Table) -> pa.Table:
        series = series.rename_columns(column_names).sort_by(sort_keys)
        values = series[value_col].to_numpy().astype(float)
        n_training = int(series[training].to_numpy().sum()) if training else len(values)
        with np.errstate(all="ignore"):
            fits = _fit_every_prefix(values)
            in_sample = _one_step_predictions(
                values, n_training, *fits[:2, max(n_training - 1, 0)].tolist()
            )
        for name, column in zip(_OUTPUT_COLUMNS, [*fits, in_sample]):
            series = series.append_column(name, pa.array(column, from_pandas=True))
        return series

    schema = extend_schema(
        valid_df.schema, ", ".join(f"{name} DOUBLE" for name in _OUTPUT_COLUMNS)
    )
    return (
        with_positional_names(valid_df)
        .groupBy([f"_{column_names.index(key)}" for key in by])
        .applyInArrow(fit_series, schema)
    )


def forecast_path(fits_df: DataFrame, value_col: str, horizon: int) -> DataFrame:
    """Explode each row of :func:`fit_expanding_arima` into one ``forecast`` per ``step`` from 1 to ``horizon``.

    Future errors have an expected value of 0, so each difference after the first is ``ar`` times the previous one.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least 1.")
    ar = F.col("ar")
    steps_df = fits_df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    first_diff = F.col("forecast") - col(value_col)
    return steps_df.withColumn(
        "forecast", col(value_col) + first_diff * (1 - F.pow(ar, "step")) / (1 - ar)
    )


def _fit_every_prefix(values: np.ndarray) -> np.ndarray:
    """Return an array with rows ar, ma, sse and forecast, and one column per prefix."""
    diffs = np.diff(values)
    fits = np.full((4, len(values)), np.nan)
    prev_filtered = np.zeros((2, len(_MA_GRID)))
    prev_sums = np.zeros((3, 1, len(_MA_GRID)))
    for start in range(1, len(diffs), _DAYS_PER_STEP):
        days = np.arange(start, min(start + _DAYS_PER_STEP, len(diffs)))
        # For each ma, the residual is current - ar * lagged, using the MA-filtered current and previous differences.
        filtered = np.repeat(
            np.column_stack([diffs[days], diffs[days - 1]])[:, :, None],
            len(_MA_GRID),
            axis=2,
        )
        for day_values in filtered:
            day_values -= _MA_GRID * prev_filtered
            prev_filtered = day_values
        current, lagged = filtered[:, 0], filtered[:, 1]
        sums = prev_sums + np.cumsum(
            [current * current, current * lagged, lagged * lagged], axis=1
        )
        prev_sums = sums[:, -1:]

        ar = np.clip(
            sums[1] / (sums[2] + np.finfo(float).tiny),
            -_MAX_COEFFICIENT,
            _MAX_COEFFICIENT,
        )
        sse = np.maximum(sums[0] - ar * (2 * sums[1] - ar * sums[2]), 0)
        best_idx = np.arange(len(days)), np.argmin(sse, axis=1)
        ar, ma = ar[best_idx], _MA_GRID[best_idx[1]]
        forecast = (
            values[days + 1]
            + ar * diffs[days]
            + ma * (current[best_idx] - ar * lagged[best_idx])
        )
        fits[:, days + 1] = ar, ma, sse[best_idx], forecast
    is_non_constant = np.cumsum(values != values[0]) > 0
    fits[:, ~(is_non_constant & np.isfinite(fits).all(axis=0))] = np.nan
    fits[:, : MIN_HISTORY - 1] = np.nan
    return fits


def _one_step_predictions(
    values: np.ndarray, n_rows: int, ar: float, ma: float
) -> np.ndarray:
    """Return one-step-ahead predictions for the third through the ``n_rows``-th value."""
    predictions = np.full(len(values), np.nan)
    residual = 0.0
    observed = values.tolist()
    for day in range(2, n_rows):
        predictions[day] = predicted = (
            observed[day - 1]
            + ar * (observed[day - 1] - observed[day - 2])
            + ma * residual
        )
        residual = observed[day] - predicted
    return predictions
