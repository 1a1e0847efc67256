"""Time-series functions over an ordered window. All frames are row-based, not time-based.

Each window partition is processed by a single task. This is fine for daily series, whose length is bounded by
their date range; for series of arbitrary length, see :mod:`tabulark.operators.ordered`.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tabulark.frames import cols


def series_window(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Build a window partitioned by series and sorted in ascending order."""
    return Window.partitionBy(*cols(partition_by)).orderBy(*cols(order_by))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of the entire partition. Keeping the ordering lets Spark share one sort with ordered frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_index(window: WindowSpec) -> Column:
    """Return the zero-based index of each row within its series."""
    return row_number().over(window).cast("bigint") - 1


def length(window: WindowSpec) -> Column:
    """Return the number of rows in the current row's series."""
    return count("*").over(unbounded_frame(window))


def increased_from_previous(value: Column, window: WindowSpec) -> Column:
    """Return 1 if the value is strictly greater than the previous one, else 0; null for the first row."""
    return (value > lag(value).over(window)).cast("int")


def next_value_increases(value: Column, window: WindowSpec) -> Column:
    """Return 1 if the next value is strictly greater than the current one, else 0; null for the last row."""
    return (lead(value).over(window) > value).cast("int")


def simple_return(value: Column, previous: Column) -> Column:
    """Return the relative change from ``previous``, or null if ``previous`` is null or zero."""
    return try_divide(value, previous) - 1


def rolling_mean(value: Column, window_size: int, window: WindowSpec) -> Column:
    """Return the mean of the last ``window_size`` values, or null if any are missing."""
    frame = window.rowsBetween(1 - window_size, 0)
    return when(count(value).over(frame) == window_size, avg(value).over(frame))


def rolling_stddev(value: Column, window_size: int, window: WindowSpec) -> Column:
    """Return the sample standard deviation of the last ``window_size`` values, or null if any are missing."""
    frame = window.rowsBetween(1 - window_size, 0)
    return when(count(value).over(frame) == window_size, stddev_samp(value).over(frame))


def fill_with_first(value: Column, window: WindowSpec) -> Column:
    """Fill nulls with the first non-null value in the series. This introduces look-ahead bias for leading nulls."""
    return coalesce(value, first(value, ignorenulls=True).over(unbounded_frame(window)))


def lag_array(value: Column, n_lags: int, window: WindowSpec) -> Column:
    """Return the previous ``n_lags`` values as an array, oldest first, or null if there are too few preceding rows."""
    lags = [lag(value, offset).over(window) for offset in range(n_lags, 0, -1)]
    return when(row_index(window) >= n_lags, array(lags))


def holdout_last(test_size: int, window: WindowSpec) -> Column:
    """Label the last ``test_size`` rows of each series 'test' and the rest 'train'."""
    return when(row_index(window) < length(window) - test_size, "train").otherwise(
        "test"
    )


def training_length(fraction: float, window: WindowSpec) -> Column:
    """Return the row count of the first ``fraction`` of a series, computed in double precision and rounded down."""
    return floor(length(window) * float(fraction))


def holdout_fraction(train_fraction: float, window: WindowSpec) -> Column:
    """Label the first ``train_fraction`` of each series 'train' and the rest 'test'."""
    return when(
        row_index(window) < training_length(train_fraction, window), "train"
    ).otherwise("test")


def holdout_dates(
    date: Column, train_start: datetime.date, test_start: datetime.date
) -> Column:
    """Label rows 'old' before ``train_start``, 'test' on or after ``test_start``, and 'train' in between."""
    return (
        when(date < train_start, "old")
        .when(date < test_start, "train")
        .when(date >= test_start, "test")
    )


def validation_fold(
    n_folds: int, window: WindowSpec, row_limit: Column | None = None
) -> Column:
    """Assign each row its one-based test fold for expanding-window cross-validation. Later folds train on the row.

    Test folds are equal-sized blocks, the last of which ends on the final row of the series. Rows before the first
    block get 0, and a series too short for one row per fold gets null. If ``row_limit`` is set, the series is treated
    as ending after that many rows, and later rows get null.
    """
    n_rows = length(window) if row_limit is None else row_limit
    index = row_index(window)
    fold_size = floor(n_rows / (n_folds + 1))
    folds_after = floor(try_divide(n_rows - 1 - index, fold_size))
    return when(
        (fold_size > 0) & (folds_after >= 0), greatest(n_folds - folds_after, lit(0))
    ).cast("int")
